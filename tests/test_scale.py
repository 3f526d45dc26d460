"""How jobs over large tables spread their work: what is shuffled, and how much lands in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from homestead.operators import lookup
from homestead.operators.lookup import address_index
from homestead.plans.city_aliases import city_aliases
from homestead.plans.parcels import apply_load
from homestead.plans.registry import key_violations
from homestead.sources.tables import open_registry
from homestead.streaming.owner_stream import audit_results, run_owner_audit_stream


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_address_index_shuffles_the_table_once(spark, sf001):
    index = address_index(open_registry(spark, sf001).address)
    assert plan_of(index).split("== Physical Plan ==")[1].count("Exchange hashpartitioning") == 1


def test_ids_are_checked_in_as_many_tasks_as_there_are_shuffle_partitions(spark):
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = spark.range(1000).select(F.when(F.col("id") < 999, F.col("id")).otherwise(5).alias("id"))
    repeated = key_violations(ids, "site_address")[0]
    assert [r.row_id for r in repeated.collect()] == [5]
    assert repeated.rdd.getNumPartitions() == n


def test_aliases_tell_apart_only_addresses_that_records_name(spark, sf001):
    plan = plan_of(city_aliases(open_registry(spark, sf001))).split("== Optimized Logical Plan ==")[1]
    assert "LeftSemi" in plan


def test_a_parcel_load_plans_its_changes_once(spark, sf001):
    changed = apply_load(open_registry(spark, sf001))[1]
    assert not [path for path in changed.inputFiles() if "parcel_feed" in path]


@pytest.mark.parametrize("feed, run, results", [
    ("owner_feed", run_owner_audit_stream, audit_results)])
def test_streams_index_the_registry_once_for_all_batches(spark, sf001, scratch, monkeypatch, feed, run, results):
    built = []
    monkeypatch.setattr(lookup, "address_index", lambda address: built.append(1) or address_index(address))
    records = open_registry(spark, sf001).table(feed).dropDuplicates(["source_file", "line_no"]).limit(60).localCheckpoint()
    for k in range(2):
        records.where(F.col("line_no") % 2 == k).coalesce(1).write.parquet(f"{scratch}/landing/part-{k}")
    run(spark, f"{scratch}/landing/*", sf001, f"{scratch}/out", f"{scratch}/checkpoint")
    assert results(spark, f"{scratch}/out").count() == 60
    assert len(built) == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("homestead_")]
