"""Owner export load: owners named at a known mailing address who aren't registered there yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.operators import lookup as lk
from homestead.operators.ids import with_consecutive_ids
from homestead.plans.owners import RECORD_KEY, audit_owner_records, normalize_owner_records
from homestead.sources.tables import Registry, open_registry


def exported_owners(reg: Registry) -> DataFrame:
    """Records with an owner's name and a registered mailing address: a company's name, else first and last name."""
    person = F.concat_ws(" ", *[F.nullif(F.col(c), F.lit("")) for c in ("first_name", "last_name")])
    named = normalize_owner_records(reg.owner_feed).withColumn("name", F.coalesce(F.nullif("company", F.lit("")), person))
    audited = audit_owner_records(named.where("name != ''"), reg, keep=["name"])
    return audited.where(lk.resolved(F.col("address_status"))).select(*RECORD_KEY, "name", "address_id")


def unregistered_owners(reg: Registry) -> DataFrame:
    """One row per name (ignoring case) and address, as first written, with new ids in the order of the records."""
    key = ["name_key", "address_id"]
    wanted = exported_owners(reg).groupBy(F.lower("name").alias("name_key"), "address_id").agg(lk.first_by(RECORD_KEY, "name").alias("_f"))
    known = reg.owner.select(F.lower("name").alias("name_key"), "address_id")
    missing = wanted.join(known, key, "left_anti").select("_f.*", "address_id")
    numbered = with_consecutive_ids(missing, RECORD_KEY, reg.top_id("property_owner", reg.owner))
    return numbered.select("id", "name", "address_id")


def owner_export_load(spark, folder: str) -> DataFrame:
    """The owner table with the export's new owners."""
    reg = open_registry(spark, folder)
    return reg.owner.unionByName(unregistered_owners(reg))
