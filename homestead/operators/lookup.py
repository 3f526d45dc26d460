"""Keyed lookups that return exactly one row per input row.

Each lookup side is first reduced to one row per key holding the lowest id and
the number of matches, then left-joined. Ambiguity is therefore reported as a
count instead of multiplying input rows, and a key shared by many input rows
(a popular city, a company's mailing address) meets a single lookup row; a
skewed join partition is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED, AMBIGUOUS, MISSING, SKIPPED = "matched", "ambiguous", "missing", "skipped"
#: The columns by which records meet each index.
ADDRESS_INDEX_KEY, OWNER_INDEX_KEY = ["_a_city", "_a_key"], ["_o_key", "_o_addr"]


def status(count: Column, parent_resolved: Column | None = None) -> Column:
    """'matched' for one match, 'ambiguous' for more, 'missing' for none, 'skipped' when the parent failed."""
    s = F.when(count == 1, MATCHED).when(count > 1, AMBIGUOUS).otherwise(MISSING)
    return s if parent_resolved is None else F.when(parent_resolved, s).otherwise(SKIPPED)


def resolved(status_col: Column) -> Column:
    return status_col.isin(MATCHED, AMBIGUOUS)


def city_index(gazetteer: DataFrame) -> DataFrame:
    """(lower city name, lower state abbreviation) → lowest city id and number of cities."""
    return gazetteer.groupBy(
        F.lower("city_name").alias("_city_key"), F.lower("abbreviation").alias("_state_key")
    ).agg(F.min("city_id").alias("_city_id"), F.count(F.lit(1)).alias("_city_n"))


def address_index(address: DataFrame) -> DataFrame:
    """(city_id, lower text) → totals over all rows and per-ZIP totals in a map.

    One index answers the three address look-ups: ZIP always compared (blank
    matches only ''), ZIP compared only when given, and ZIP ignored. Rows with a
    NULL zip_code count toward the totals but match no ZIP.

    Rows are dealt by city and text first, which serves both groupings and the
    join that follows, so the table is shuffled once.
    """
    per_zip = (
        address.where(F.col("city_id").isNotNull() & F.col("address_formatted").isNotNull())
        .select(F.col("city_id").alias("_a_city"), F.lower("address_formatted").alias("_a_key"), F.col("zip_code").alias("_zip"), "id")
        .repartition("_a_city", "_a_key")
        .groupBy("_a_city", "_a_key", "_zip")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    )
    return per_zip.groupBy("_a_city", "_a_key").agg(
        F.sum("n").alias("_a_n"),
        F.min("id").alias("_a_id"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("_zip").isNotNull(), F.struct("_zip", F.struct("n", "id"))))
        ).alias("_a_zips"),
    )


def owner_index(owner: DataFrame) -> DataFrame:
    """(lower name, address id) → lowest owner id and number of owners."""
    return (
        owner.where(F.col("address_id").isNotNull())
        .groupBy(F.lower("name").alias("_o_key"), F.col("address_id").alias("_o_addr"))
        .agg(F.min("id").alias("_o_id"), F.count(F.lit(1)).alias("_o_n"))
    )


def resolve_city(records: DataFrame, gazetteer: DataFrame, city: str = "city", state: str = "state") -> DataFrame:
    """Adds city_id, city_match_count, city_status."""
    idx = city_index(gazetteer)
    keyed = records.withColumn("_city_key", F.lower(city)).withColumn("_state_key", F.lower(state))
    n = F.coalesce(F.col("_city_n"), F.lit(0)).cast("long")
    return (
        keyed.join(idx, ["_city_key", "_state_key"], "left")
        .withColumn("city_id", F.col("_city_id"))
        .withColumn("city_match_count", n)
        .withColumn("city_status", status(n))
        .drop("_city_key", "_state_key", "_city_id", "_city_n")
    )


def join_address_index(records: DataFrame, index: DataFrame, city_id: Column, text: Column) -> DataFrame:
    keyed = records.withColumn("_a_city", city_id).withColumn("_a_key", F.lower(text))
    return keyed.join(index, ["_a_city", "_a_key"], "left").drop("_a_city", "_a_key")


def zip_match(zip5: Column) -> tuple[Column, Column]:
    """(count, lowest id) among rows whose zip_code equals zip5."""
    hit = F.try_element_at(F.col("_a_zips"), zip5)
    return F.coalesce(hit.getField("n"), F.lit(0)).cast("long"), hit.getField("id")


def any_zip_match() -> tuple[Column, Column]:
    """(count, lowest id) among all rows of the (city, text) key, whatever their ZIP."""
    return F.coalesce(F.col("_a_n"), F.lit(0)).cast("long"), F.col("_a_id")


def drop_index_columns(df: DataFrame) -> DataFrame:
    return df.drop("_a_n", "_a_id", "_a_zips")


def resolve_owner(records: DataFrame, idx: DataFrame, name: str, address_id: str, parent_ok: Column) -> DataFrame:
    """Adds owner_id, owner_match_count, owner_status ('skipped' unless the address resolved), given an ``owner_index``."""
    keyed = records.withColumn("_o_key", F.lower(name)).withColumn("_o_addr", F.col(address_id))
    n = F.when(parent_ok, F.coalesce(F.col("_o_n"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return (
        keyed.join(idx, ["_o_key", "_o_addr"], "left")
        .withColumn("owner_id", F.when(parent_ok, F.col("_o_id")))
        .withColumn("owner_match_count", n)
        .withColumn("owner_status", status(n, parent_ok))
        .drop("_o_key", "_o_addr", "_o_id", "_o_n")
    )


def first_by(order: list[str], *values: str) -> Column:
    """Struct of ``values`` from the row that is first in ``order`` (ties impossible for a unique order)."""
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))


def last_by(order: list[str], *values: str) -> Column:
    return F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))
