"""Connected components of an edge list, as iterated DataFrame joins.

Groups of equal records are linked with *star* edges (every member to the
group's lowest id) rather than all pairs, so the edge count grows with the
rows, not with the square of a group's size. Each round of the
component search is written to the shared checkpoint folder, so the lineage
stays short and a lost executor recomputes one round only; the files of the
round before are then deleted. Joins are merge joins: a table that looks small
enough to broadcast would pass through the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.session import Scratch


def star_edges(df: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Edges (src, dst) from every member of each key group to the group's lowest id."""
    grouped = df.where(F.col(id_col).isNotNull())
    for k in keys:
        grouped = grouped.where(F.col(k).isNotNull())
    hub = grouped.groupBy(*keys).agg(F.min(id_col).alias("_hub"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (
        grouped.join(hub, keys)
        .where(F.col(id_col) != F.col("_hub"))
        .select(F.col(id_col).alias("src"), F.col("_hub").alias("dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, comp) for every node on an edge; comp = the smallest id in its component.

    Repeats a round of two steps until every component is a star around its smallest id. Each node first hands the
    smallest node around it to its larger neighbours, then to its smaller ones and itself. The number of rounds grows
    with the logarithm of a component's size; edges that are stars already take none.
    """
    scratch = Scratch(edges.sparkSession, "components")
    pairs = scratch.keep(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct(),
        "pairs",
    )
    while True:
        both = pairs.select(F.col("high").alias("at"), F.col("low").alias("to")).union(pairs.select("low", "high"))
        around = both.groupBy("at").agg(F.count_if(F.col("to") < F.col("at")).alias("lower"), F.count(F.lit(1)).alias("n"))
        if not around.agg(F.count_if(F.expr("lower > 0 and n > 1"))).first()[0]:
            break
        smallest = both.groupBy("at").agg(F.least("at", F.min("to")).alias("root"))
        outward = (
            both.where(F.col("to") > F.col("at")).join(smallest.hint("merge"), "at")
            .select(F.col("to").alias("high"), F.col("root").alias("low")).distinct()
        )
        smallest = outward.groupBy("high").agg(F.min("low").alias("root"))
        inward = outward.join(smallest.hint("merge"), "high").select(F.explode(F.array(
            F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low"))
        )).alias("pair")).select("pair.*")
        pairs = scratch.keep(inward.where("high != low").distinct(), "pairs")
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("comp")).union(pairs.select("low", "low").distinct())


def with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "comp").select("id", F.col("comp").alias("cluster_id"), "cluster_size")
