"""Mailing addresses that owner and assessor exports name but the registry lacks, as new address rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.functions.parsing import split_zip_parcel
from homestead.functions.text import norm_text, strip_text
from homestead.operators import lookup as lk
from homestead.operators.ids import with_consecutive_ids
from homestead.plans.owners import distinct_records
from homestead.plans.parcels import normalize_parcel_records
from homestead.plans.registry import gazetteer
from homestead.sources.tables import Registry, open_registry


def missing_mailing_addresses(reg: Registry) -> DataFrame:
    """One row per city and text (ignoring case) with a new id: its most frequent five-digit ZIP and number of records."""
    owners = distinct_records(reg.owner_feed).select(
        norm_text("owner_city").alias("city"), strip_text("owner_state").alias("state"),
        norm_text("owner_formatted_address").alias("address_formatted"), split_zip_parcel(strip_text("owner_zip"))[0].alias("zip5"))
    parcels = normalize_parcel_records(reg.parcel_feed).select(*owners.columns)
    records = lk.resolve_city(owners.unionByName(parcels).where("address_formatted != ''"), gazetteer(reg.city, reg.county, reg.state))
    records = records.where(lk.resolved(F.col("city_status"))).withColumn("address_key", F.lower("address_formatted"))
    zip_code = F.when(F.col("zip5").rlike("^[0-9]{5}$"), F.col("zip5"))
    per_zip = records.groupBy("city_id", "address_key", zip_code.alias("zip_code")).agg(
        F.count("*").alias("n"), F.min("address_formatted").alias("address_formatted"))
    commonest = F.min(F.when(F.col("zip_code").isNotNull(), F.struct(-F.col("n"), "zip_code")))["zip_code"]
    wanted = per_zip.groupBy("city_id", "address_key").agg(
        commonest.alias("zip_code"), F.min("address_formatted").alias("address_formatted"), F.sum("n").alias("records"))
    known = reg.address.select("city_id", F.lower("address_formatted").alias("address_key"))
    missing = wanted.join(known, ["city_id", "address_key"], "left_anti")
    numbered = with_consecutive_ids(missing, ["city_id", "address_key"], reg.top_id("site_address", reg.address))
    return numbered.select("id", "city_id", "address_key", "zip_code", "address_formatted", "records")


def with_mailing_addresses(address: DataFrame, added: DataFrame) -> DataFrame:
    """The address table with the new rows, which have no other columns."""
    return address.unionByName(added.select("id", "city_id", "zip_code", "address_formatted"), allowMissingColumns=True)


def mailing_address_backfill(spark, folder: str) -> DataFrame:
    return missing_mailing_addresses(open_registry(spark, folder))
