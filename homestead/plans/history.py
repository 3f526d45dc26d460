"""Parcels followed through successive assessor exports.

Every export lists the parcels as they stand on its date. The history has one row
per period in which a parcel's owner and assessment stay the same, so that a
reviewer sees when something changed, and what.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestead.plans.parcels import normalize_parcel_records
from homestead.sources.tables import open_registry

#: What makes a new version when it changes, by name.
TRACKED = ["actual_year_built", "assess_desc", "land_use_code", "occupancy", "owner"]


def versions(records: DataFrame) -> DataFrame:
    """Runs of successive exports with equal tracked values, numbered per parcel.

    Exports count in the order of their file names; one that doesn't list the parcel is passed over. If an export
    lists a parcel more than once, its last record counts. Case doesn't matter in owners' names.
    """
    listed = (
        records.where(F.col("vision_id").isNotNull())
        .groupBy("vision_id", "source_file")
        .agg(F.max_by(F.struct(*TRACKED), "line_no").alias("_v"))
        .select("vision_id", "source_file", "_v.*")
    )
    exports = Window.partitionBy("vision_id").orderBy("source_file")
    value = {c: F.lower(c) if c == "owner" else F.col(c) for c in TRACKED}
    differs = [F.when(~value[c].eqNullSafe(F.lag(value[c]).over(exports)), F.lit(c)) for c in TRACKED]
    is_first = F.row_number().over(exports) == 1
    marked = listed.withColumn("_first", is_first).withColumn("_changed", F.array_compact(F.array(*differs)))
    begins = F.col("_first") | (F.size("_changed") > 0)
    runs = marked.withColumn("version", F.sum(begins.cast("int")).over(exports).cast("int"))
    start = F.min_by(F.struct(*TRACKED, "_first", "_changed"), "source_file")
    periods = runs.groupBy("vision_id", "version").agg(
        start.alias("_s"), F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"),
        F.count(F.lit(1)).alias("exports"),
    )
    later = F.lead("version").over(Window.partitionBy("vision_id").orderBy("version"))
    return periods.select(
        "vision_id", "version",
        *[F.col(f"_s.{c}").alias(c) for c in ("owner", "land_use_code", "assess_desc", "actual_year_built", "occupancy")],
        "first_file", "last_file", "exports",
        F.when(F.col("_s._first"), F.array().cast("array<string>")).otherwise(F.col("_s._changed")).alias("changed"),
        later.isNull().alias("is_current"),
    )


def parcel_history(spark, folder: str) -> DataFrame:
    return versions(normalize_parcel_records(open_registry(spark, folder).parcel_feed))
