"""The current usable ZIP per address, maintained as postal responses arrive.

A streaming aggregation keeps, per address key, the latest response with a
usable first ZIP and the latest response overall, ordered by fetch time and
then lookup id. Late responses are folded into the same state, so an older
response arriving after a newer one cannot override it. Updated keys are
written per batch; the current value of a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from homestead.functions.parsing import first_zip5
from homestead.plans.zips import KEY, lookup_key
from homestead.sources.tables import open_registry
from homestead.streaming.common import batch_path, file_stream, read_batches, run_available


def run_zip_latest_stream(spark: SparkSession, landing: str, registry_folder: str, out: str, checkpoint: str,
                          files_per_batch: int = 1) -> None:
    schema = open_registry(spark, registry_folder).zip_response.schema
    rows = file_stream(spark, landing, schema, files_per_batch).select(
        *lookup_key(F.col("address1"), F.col("city"), F.col("state")),
        "lookup_id", "fetched_at", first_zip5("response").alias("first_zip5"),
    )
    state = rows.groupBy(*KEY).agg(
        F.max(F.when(F.col("first_zip5").isNotNull(), F.struct("fetched_at", "lookup_id", "first_zip5"))).alias("_u"),
        F.max(F.struct("fetched_at", "lookup_id")).alias("_l"),
    )

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch.select(
            *KEY,
            F.col("_u.first_zip5").alias("zip5"),
            F.coalesce(F.col("_u.fetched_at"), F.col("_l.fetched_at")).alias("fetched_at"),
            F.coalesce(F.col("_u.lookup_id"), F.col("_l.lookup_id")).alias("lookup_id"),
            F.lit(epoch).cast("long").alias("epoch"),
        ).write.mode("overwrite").parquet(batch_path(out, "latest", epoch))

    run_available(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def latest_results(spark: SparkSession, out: str) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    rows = read_batches(spark, out, "latest")
    newest = Window.partitionBy(*KEY).orderBy(F.col("epoch").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).select(
        *KEY, "zip5", "fetched_at", "lookup_id"
    )
