"""Publishing registry tables as checked, versioned snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from homestead.schemas import REGISTRY_SCHEMAS
from homestead.session import work_dir
from homestead.sources import snapshots
from homestead.sources.tables import open_registry


def snapshot_registry_table(source: DataFrame, root: str, table: str) -> DataFrame:
    """Publish one registry table as the next version and return the version now current."""
    snapshots.publish(source, root, table, REGISTRY_SCHEMAS[table])
    return snapshots.read_current(source.sparkSession, root, table)


def registry_snapshot_publish(spark, folder: str, root: str | None = None) -> DataFrame:
    """Copy site_address from a table folder into a new snapshot version under ``root``."""
    root = root or work_dir(spark, "registry-snapshots")
    return snapshot_registry_table(open_registry(spark, folder).address, root, "site_address")
