"""Registered parcels against the assessor's latest record of each, matched by parcel id.

Parcel loads match sites by their text, so a renamed street makes a new site. The parcel id
(``vision_id``) stays, and shows what the registry and the assessor hold of the same parcel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.operators import lookup as lk
from homestead.plans.owners import RECORD_KEY
from homestead.plans.parcels import parcel_change_plan
from homestead.sources.tables import open_registry

COMPARED = [
    "actual_year_built", "address_formatted", "assessor_evaluation_id", "land_use_id", "lot", "occupancy", "plat_map", "ward",
]


def reconciled(plan: DataFrame, address: DataFrame) -> DataFrame:
    """One row per parcel id of either side: its status and the columns in which the sides differ."""
    exported = plan.where("vision_id IS NOT NULL").groupBy("vision_id").agg(
        lk.last_by(RECORD_KEY, *COMPARED).alias("export"))
    registered = address.where("vision_id IS NOT NULL").groupBy("vision_id").agg(
        F.min(F.struct("id", *COMPARED)).alias("site"), F.count("*").alias("sites"))

    def differs(column: str):
        ours, theirs = F.col(f"site.{column}"), F.col(f"export.{column}")
        if column == "address_formatted":
            ours, theirs = F.lower(ours), F.lower(theirs)
        return F.when(~ours.eqNullSafe(theirs), F.lit(column))

    both = F.col("site").isNotNull() & F.col("export").isNotNull()
    found = F.when(both, F.array_compact(F.array(*map(differs, COMPARED)))).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("site").isNull(), "export_only").when(F.col("export").isNull(), "registry_only")
        .when(F.size("differs") > 0, "differs").otherwise("same")
    )
    return exported.join(registered, "vision_id", "full").withColumn("differs", found).select(
        "vision_id", status.alias("status"), "differs", F.col("site.id").alias("site_id"),
        F.coalesce("sites", F.lit(0)).cast("long").alias("sites"), F.col("site.address_formatted").alias("registry_address"),
        F.col("export.address_formatted").alias("export_address"), *[F.col(f"export.{c}").alias(c) for c in RECORD_KEY])


def parcel_roll_reconciliation(spark, folder: str) -> DataFrame:
    return reconciled(parcel_change_plan(spark, folder), open_registry(spark, folder).address)
