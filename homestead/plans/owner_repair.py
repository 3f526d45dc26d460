"""Owners after an address clean-up: moved off deleted duplicates, and merged where registered twice.

A clean-up deletes addresses that owners still point at. The deleted row's city and text
lead to the address that survived. Owners who then share name and address are one owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.plans.cleanup import cleaned_addresses
from homestead.sources.tables import open_registry


def moved_owners(owner: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Owners with their ``previous_address_id``; those of a deleted address move to the lowest id with its city and text."""
    place = F.struct("city_id", F.lower("address_formatted").alias("text"))
    gone = before.join(after.select("id"), "id", "left_anti").groupBy("id").agg(F.min(place).alias("_place"))
    gone = gone.select(F.col("id").alias("address_id"), "_place.*")
    left = after.groupBy("city_id", F.lower("address_formatted").alias("text")).agg(F.min("id").alias("_new"))
    new = gone.join(left, ["city_id", "text"]).select("address_id", "_new")
    owner = owner.groupBy("id").agg(F.min(F.struct("name", "address_id")).alias("_o")).select("id", "_o.*")
    return owner.join(new, "address_id", "left").select(
        "id", "name", F.coalesce("_new", "address_id").alias("address_id"), F.col("address_id").alias("previous_address_id"))


def merged_owners(owner: DataFrame) -> DataFrame:
    """One row per owner, ignoring the case of names: the lowest id stays and lists the others in ``merged_ids``.

    Owners without name or address are all different.
    """
    alone = F.when(F.col("address_id").isNull() | F.col("name").isNull(), F.col("id"))
    groups = owner.groupBy(F.lower("name"), "address_id", alone).agg(
        F.min(F.struct("id", "name", "previous_address_id")).alias("first"), F.array_sort(F.collect_list("id")).alias("ids"))
    return groups.select("first.id", "first.name", "address_id", "first.previous_address_id",
                         F.array_except("ids", F.array("first.id")).alias("merged_ids"))


def with_surviving_owners(address: DataFrame, repaired: DataFrame) -> DataFrame:
    """Addresses whose merged owner is replaced by the one that stayed."""
    survivors = repaired.select(F.col("id").alias("_stayed"), F.explode("merged_ids").alias("owner_id"))
    joined = address.join(survivors, "owner_id", "left").withColumn("owner_id", F.coalesce("_stayed", "owner_id"))
    return joined.select(*address.columns)


def owner_registry_repair(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return merged_owners(moved_owners(reg.owner, reg.address, cleaned_addresses(reg)))
