"""Session settings and shared work folders.

Jobs that cut lineage or keep streaming progress need a folder every executor
can reach. That folder is the one the cluster names in ``spark.checkpoint.dir``;
only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "homestead") -> SparkSession:
    """A session tuned for these jobs: adaptive execution, skew splitting, UTC, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one only for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="homestead-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created here)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize a DataFrame in the shared checkpoint folder and continue from it.

    Used between passes of iterative jobs so a lost executor recomputes from the
    last pass instead of from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Scratch:
    """Intermediate tables of an iterative job, written to the shared checkpoint folder.

    ``keep`` writes a DataFrame and continues from the files, so a lost executor rereads
    them. It then deletes the tables this object wrote before under the same name: each
    step of a loop leaves one copy behind, not one per step.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_dir(spark, name)
        self.written: dict[str, list[str]] = {}

    def keep(self, df, name: str = "table"):
        earlier = self.written.get(name, [])
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self.written[name] = [path]
        for old in earlier:
            self._delete(old)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_dealt(self, df, keys: list[str]) -> str:
        """Writes rows in buckets by ``keys`` and returns a table name; joins on these keys needn't shuffle the rows again.

        The table serves repeated joins in one run. ``forget`` takes it out of the catalog and deletes its files.
        """
        name = f"homestead_{uuid.uuid4().hex}"
        path = f"{self.folder}/{name}"
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").bucketBy(n, *keys).option("path", path).saveAsTable(name)
        self.written[name] = [path]
        return name

    def forget(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE {name}")
        self.drop(name)

    def drop(self, name: str) -> None:
        for path in self.written.pop(name, []):
            self._delete(path)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
