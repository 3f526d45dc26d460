"""Access to the registry, feeds and logs stored as one Parquet table per name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from homestead.operators.ids import high_water_mark


class Registry:
    """Lazily opened tables of one folder; each name maps to ``<folder>/<name>.parquet``.

    Reading is lazy, so a job that touches three tables plans scans of three, and
    Catalyst prunes their columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        #: Per table file name the highest id that it ever held, where more is known than the table shows.
        self.highest_ids: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def state(self) -> DataFrame:
        return self.table("geo_state")

    @cached_property
    def county(self) -> DataFrame:
        return self.table("geo_county")

    @cached_property
    def city(self) -> DataFrame:
        return self.table("geo_city")

    @cached_property
    def land_use(self) -> DataFrame:
        return self.table("land_use_code")

    @cached_property
    def assessor_class(self) -> DataFrame:
        return self.table("assessor_class")

    @cached_property
    def address(self) -> DataFrame:
        return self.table("site_address")

    @cached_property
    def owner(self) -> DataFrame:
        return self.table("property_owner")

    @cached_property
    def owner_feed(self) -> DataFrame:
        return self.table("owner_feed")

    @cached_property
    def parcel_feed(self) -> DataFrame:
        return self.table("parcel_feed")

    @cached_property
    def town_list(self) -> DataFrame:
        return self.table("town_list")

    @cached_property
    def zip_response(self) -> DataFrame:
        return self.table("zip_response")

    @cached_property
    def record_fix(self) -> DataFrame:
        return self.table("record_fix")


    def top_id(self, name: str, table: DataFrame) -> int:
        """The id above which new rows of a table are numbered: no row, deleted or not, has had a higher one."""
        return high_water_mark(table.select("id"), floor=self.highest_ids.get(name))

    def replaced(self, **tables: DataFrame) -> "Registry":
        """The same registry with some tables replaced, for example by versions a job just built."""
        view = Registry(self.spark, self.folder)
        view.__dict__.update(self.__dict__)
        view.__dict__.update(tables)
        return view


def open_registry(spark: SparkSession, folder: str, highest_ids: dict[str, int] | None = None) -> Registry:
    registry = Registry(spark, folder)
    registry.highest_ids = dict(highest_ids or {})
    return registry
