"""The owner audit as a stream over export files.

Export files land in a folder and are read in arrival order. A record already
delivered (same source_file and line_no, in an earlier batch, another file or
before a restart) is dropped by the stream's own deduplication state, which is
checkpointed with the stream. Each batch's audit rows go to their own folder;
unknown cities are reported once across batches.

The address index is built once per run, from the registry as it stands then, and
stored so that batches join it without shuffling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.operators import lookup as lk
from homestead.plans.owners import AUDIT_COLUMNS, audit_issues, audit_owner_records, normalize_owner_records
from homestead.session import Scratch
from homestead.sources.tables import open_registry
from homestead.streaming.common import batch_path, file_stream, read_batches, run_available


def run_owner_audit_stream(spark: SparkSession, landing: str, registry_folder: str, out: str, checkpoint: str,
                           files_per_batch: int = 1) -> None:
    """Audit every owner record that has arrived in ``landing``; resumable from ``checkpoint``."""
    schema = open_registry(spark, registry_folder).owner_feed.schema
    records = file_stream(spark, landing, schema, files_per_batch).dropDuplicates(["source_file", "line_no"])
    scratch = Scratch(spark, "owner-audit-stream")
    index = scratch.keep_dealt(lk.address_index(open_registry(spark, registry_folder).address), lk.ADDRESS_INDEX_KEY)

    def audit_batch(batch: DataFrame, epoch: int) -> None:
        reg = open_registry(batch.sparkSession, registry_folder)
        found = audit_owner_records(normalize_owner_records(batch), reg, address_idx=batch.sparkSession.table(index))
        audit = lk.drop_index_columns(found).select(*AUDIT_COLUMNS)
        audit.write.mode("overwrite").parquet(batch_path(out, "audit", epoch))
        saved = batch.sparkSession.read.parquet(batch_path(out, "audit", epoch))
        issues = audit_issues(saved)
        earlier = read_batches(batch.sparkSession, out, "issues", before=epoch)
        if earlier is not None:
            reported = earlier.where(F.col("kind") == "missing_city").select(
                F.lower("city").alias("_c"), F.lower("state").alias("_s")
            ).distinct()
            fresh = issues.join(
                reported, (F.lower(issues["city"]) == reported["_c"]) & (F.lower(issues["state"]) == reported["_s"]), "left_anti"
            )
            issues = issues.where(F.col("kind") != "missing_city").unionByName(fresh.where(F.col("kind") == "missing_city"))
        issues.write.mode("overwrite").parquet(batch_path(out, "issues", epoch))

    try:
        run_available(records.writeStream.foreachBatch(audit_batch), checkpoint)
    finally:
        scratch.forget(index)


def audit_results(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "audit").select(*AUDIT_COLUMNS)


def issue_results(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "issues")
