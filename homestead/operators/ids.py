"""Consecutive surrogate ids allocated in a given order, without a single-partition sort.

A global ``row_number()`` over an unpartitioned window pulls every row into one
task. Instead rows are range-partitioned on the order, numbered within each
partition, and shifted by the row counts of the partitions before it. Only one
count per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestead.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_consecutive_ids(df: DataFrame, order: list[str], start_after: int, id_col: str = "id",
                         partitions: int | None = None) -> DataFrame:
    """Adds ``id_col`` = start_after + 1, + 2, … following ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Materialize once so the partition numbering used for the counts and for
    # the ids is the same, also after an executor loss.
    pinned = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    pinned = pinned.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    )
    counts = dict(pinned.groupBy("_part").count().collect())
    parts = sorted(counts)
    offsets = dict(zip(parts, accumulate([0] + [counts[p] for p in parts[:-1]])))
    # One row per partition: a bounded, broadcast lookup.
    offset_df = F.broadcast(spark.createDataFrame([(int(p), int(o)) for p, o in offsets.items()], "_part long, _offset long"))
    out = pinned.join(offset_df, "_part")
    return out.withColumn(id_col, F.lit(int(start_after)) + F.col("_offset") + F.col("_local") + 1).drop(
        "_mid", "_part", "_local", "_offset"
    )


def with_ids_above(events: DataFrame, given: DataFrame, start_after: int) -> tuple[DataFrame, int]:
    """Numbers ``events`` (at) so that each ``new_id`` is one above all ids until then, and returns the highest id.

    Ids count from ``start_after`` and from the values that ``given`` (at, value) lists as taken at some place.
    """
    rows = events.select("at", F.lit(None).cast("long").alias("value")).unionByName(given.select("at", "value"))
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "at").sortWithinPartitions("at", "value")
    pinned = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    pinned = pinned.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
    until = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.count(F.when(F.col("value").isNull(), 1)).over(until)
    # Above a given value, ids go on from it: so it counts as that value less the events before it.
    placed = pinned.withColumn("_place", place).withColumn("_lift", F.max(F.col("value") - F.col("_place")).over(until))
    totals = placed.groupBy("_part").agg(F.max("_place").alias("n"), F.max("_lift").alias("lift")).orderBy("_part").collect()
    starts, top = [], start_after
    for part in totals:
        starts.append((part["_part"], top))
        top = max(top, part.lift if part.lift is not None else top) + part.n
    start = F.broadcast(events.sparkSession.createDataFrame(starts, "_part long, _top long"))  # one row per partition
    numbered = placed.where("value IS NULL").join(start, "_part")
    return numbered.select("at", (F.col("_place") + F.greatest("_top", "_lift")).alias("new_id")), top


def high_water_mark(*ids: DataFrame, floor: int | None = None) -> int:
    """The highest id among the given one-column DataFrames and an optional stored mark (0 when empty)."""
    marks = [floor or 0]
    for df in ids:
        value = df.agg(F.max(F.col(df.columns[0]))).first()[0]
        marks.append(int(value) if value is not None else 0)
    return max(marks)
