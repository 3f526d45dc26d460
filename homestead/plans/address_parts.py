"""Street number, street, suffix and unit taken from the formatted text of an address.

Some registry addresses hold only their formatted text. The duplicate rules
compare the parts, so these rows escape them until the parts are filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.functions.text import strip_text
from homestead.sources.tables import open_registry


def missing_parts(address: DataFrame) -> DataFrame:
    """The four parts of every address without a street, PO boxes aside. Parts that a row has already are kept.

    A last word counts as a suffix if the registry uses it as one anywhere.
    """
    text = F.regexp_replace(strip_text("address_formatted"), r"(?U)[\s\x{1c}-\x{1f}]+", " ")
    site = F.regexp_extract("_text", r"(?i)^(.*?)( unit |,|$)", 1)
    rows = (
        address.where(F.col("street").isNull())
        .select("id", "street_number", "suffix", "unit", text.alias("_text"))
        .where(~F.lower("_text").startswith("po box"))
        .withColumn("_words", F.array_remove(F.split(site, " "), ""))
        .withColumn("_number", F.when(F.get("_words", F.lit(0)).rlike("^[0-9]"), F.get("_words", F.lit(0))).otherwise(""))
        .withColumn("_words", F.when(F.col("_number") != "", F.slice("_words", 2, F.size("_words"))).otherwise(F.col("_words")))
        .withColumn("_last", F.when(F.size("_words") >= 2, F.lower(F.element_at("_words", -1))))
    )
    suffixes = address.where(F.col("suffix").isNotNull()).select(F.lower("suffix").alias("_last")).distinct()
    found = rows.join(suffixes.withColumn("_is_suffix", F.lit(True)), "_last", "left")
    has_suffix = F.col("_is_suffix").isNotNull()
    street = F.when(has_suffix, F.slice("_words", 1, F.greatest(F.size("_words") - 1, F.lit(0)))).otherwise(F.col("_words"))
    return found.select(
        "id",
        F.coalesce("street_number", "_number").alias("street_number"),
        F.array_join(street, " ").alias("street"),
        F.coalesce("suffix", F.when(has_suffix, F.element_at("_words", -1)).otherwise("")).alias("suffix"),
        F.coalesce("unit", F.regexp_extract("_text", r"(?i) unit (.*)$", 1)).alias("unit"),
    )


def address_parts_backfill(spark, folder: str) -> DataFrame:
    return missing_parts(open_registry(spark, folder).address)
