"""Mixing sources over the course of training, by a weight schedule per source.

A schedule gives each source a weight at every moment of training (0 = start,
1 = end), as straight segments. The weight integrated over training is the
source's share of all words; a source too small for its share is repeated up to
a limit, and what it can't fill goes to the others. The documents of a source
are laid end to end in a fixed random order. A document is placed at the moment
at which the source's cumulative demand reaches it.

Empty input gives an empty result. Null texts count as empty, null sources are a
source of their own, and documents without words are never taken.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homestead.llm.words import lookup_side, split_words
from homestead.session import cut_lineage

ROWS_PER_BUCKET = 4096


def cycling_schedule(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), slope: float = 0.5) -> DataFrame:
    """A schedule for the distinct values of ``source``: weights in turn by name, null last.

    Every other source starts above its weight and falls; the rest start below it and rise.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    tilt = F.when(F.col("_place") % 2 == 0, slope).otherwise(-slope)
    return sources.select("source").distinct().withColumn("_place", place).select(
        "source", F.lit(0.0).alias("begins"), F.lit(1.0).alias("ends"),
        (weight * (1 + tilt)).alias("weight_begin"), (weight * (1 - tilt)).alias("weight_end"),
    )


def source_targets(sizes: DataFrame, schedule: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, target, segments).

    ``sizes`` has (source, source_size). Targets share the sum of all sizes by integrated weight. A target above
    ``max_repeats`` times its source's size is cut to that, and the rest shared again by weight until none is above.
    """
    length = F.col("ends") - F.col("begins")
    segments = schedule.where(length > 0).groupBy("source").agg(
        F.sum(length * (F.col("weight_begin") + F.col("weight_end")) / 2).alias("weight"),
        F.sort_array(F.collect_list(F.struct("begins", "ends", "weight_begin", "weight_end"))).alias("segments"),
    ).withColumnRenamed("source", "_source")
    table = cut_lineage(
        sizes.join(segments, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), "segments")
    )
    most = F.col("source_size") * F.lit(float(max_repeats))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        held = most < F.col("weight") * F.lit(share)
        n, used, weight = table.agg(
            F.count_if(held), F.coalesce(F.sum(F.when(held, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~held, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == full or not weight:
            break
        full, share = n, (total - used) / weight
    return table.select("source", "source_size", F.least(most, F.col("weight") * F.lit(share)).alias("target"), "segments")


def _moment(done, segments):
    """The moment of training at which a share ``done`` (0 to 1) of a source's integrated weight has passed."""
    area = lambda s: (s["ends"] - s["begins"]) * (s["weight_begin"] + s["weight_end"]) / 2
    whole = F.aggregate(segments, F.lit(0.0), lambda acc, s: acc + area(s))
    start = F.struct((done * whole).alias("left"), F.lit(None).cast("double").alias("at"))

    def step(acc, s):
        steep = (s["weight_end"] - s["weight_begin"]) / (s["ends"] - s["begins"])
        root = F.sqrt(F.greatest(F.lit(0.0), s["weight_begin"] * s["weight_begin"] + 2 * steep * acc["left"]))
        within = s["begins"] + F.when(acc["left"] <= 0, F.lit(0.0)).otherwise(2 * acc["left"] / (s["weight_begin"] + root))
        here = acc["at"].isNull() & (acc["left"] <= area(s)) & (area(s) > 0)
        return F.struct((acc["left"] - area(s)).alias("left"), F.when(here, within).otherwise(acc["at"]).alias("at"))

    last = F.element_at(segments, -1)["ends"]
    return F.coalesce(F.aggregate(segments, start, step)["at"], last)


def plan_mix(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """One row per document: its size, its source's size and target, and the moments at which it is trained on.

    ``docs`` has doc_id, source and text. ``positions`` is empty for documents the mix leaves out. ``taken`` counts
    the words used, repeats included. In each source one copy at most is used in part, up to its first words, so
    that the source's taken words are its target rounded down. The order within a source depends on doc_id and ``seed`` only, so reruns agree.
    """
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.size(split_words("text")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_key"),
    ))
    rows = sized.count()
    bits = max(0, math.ceil(math.log2(max(1, rows) / ROWS_PER_BUCKET)))
    sized = sized.withColumn("_bucket", F.shiftright("_key", 63 - bits) if bits else F.lit(0).cast("long"))
    sizes = cut_lineage(sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_words")))
    sources = sizes.groupBy("source").agg(F.sum("_words").alias("source_size"))
    schedule = cycling_schedule(sources) if schedule is None else schedule
    targets = source_targets(sources, schedule, max_repeats).withColumnRenamed("source", "_source")

    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .join(lookup_side(targets), F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("source").alias("_source"), F.col("_bucket").alias("_b"), "_start", "source_size", "target", "segments")
    )
    within = Window.partitionBy("source", "_bucket").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b"))
    ).withColumn("_at", F.col("_start") + F.col("_within"))
    whole = F.floor(F.col("target"))
    rest = F.least(F.greatest(whole % F.col("source_size") - F.col("_at"), F.lit(0)), F.col("size"))
    passes = F.floor(whole / F.col("source_size"))
    moments = F.transform(
        F.sequence(F.lit(1), F.col("_copies")),
        lambda k: _moment(((k - 1) * F.col("source_size") + F.col("_at")) / F.col("target"), F.col("segments")),
    )
    return (
        placed.withColumn("taken", F.when(F.col("size") > 0, passes * F.col("size") + rest).otherwise(F.lit(0)))
        .withColumn("_copies", F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int"))
        .select(
            "doc_id", "size", "source_size", "target", "taken",
            F.when(F.col("_copies") > 0, moments).otherwise(F.array().cast("array<double>")).alias("positions"),
        )
    )


def training_order(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = 3) -> DataFrame:
    """The documents as training reads them: one row per copy with its ``position``, range-sorted by position.

    Texts stay whole. A copy of which the mix needs only a part is read if that is at least half of it.
    A column ``position`` that the documents have already is replaced.
    """
    plan = plan_mix(docs, schedule, max_repeats).where("taken > 0")
    copies = plan.select(F.col("doc_id").alias("_id"), F.posexplode("positions").alias("_copy", "position"), "size", "taken")
    copies = copies.where(2 * (F.col("taken") - F.col("_copy") * F.col("size")) >= F.col("size")).select("_id", "position")
    docs = docs.drop("position")
    return docs.join(copies, docs["doc_id"] == F.col("_id")).drop("_id").orderBy("position", "doc_id")


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, in the order in which training first reads them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plan = plan_mix(docs).withColumn("position", F.get("positions", F.lit(0)))
    return plan.orderBy(F.col("position").asc_nulls_last(), "doc_id")
