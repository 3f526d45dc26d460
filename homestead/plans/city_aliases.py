"""What unknown city names in exports mean, judged by the addresses recorded under them.

Villages and misspelled towns aren't in the registry, but their addresses often are, under
the city they belong to. Records count once per name and address before they meet the
registry, so a name that many records share stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.operators import lookup as lk
from homestead.plans.owners import normalize_owner_records
from homestead.plans.parcels import normalize_parcel_records
from homestead.plans.registry import gazetteer
from homestead.session import Scratch
from homestead.sources.tables import Registry, open_registry

NAME = ["state_key", "city_key"]


def city_aliases(reg: Registry) -> DataFrame:
    """Per unknown state and city name the registered city that most of its records point to."""
    places = gazetteer(reg.city, reg.county, reg.state)
    fields = ["state", "city", "address_formatted", "zip5"]
    records = normalize_owner_records(reg.owner_feed).select(*fields).unionByName(normalize_parcel_records(reg.parcel_feed).select(*fields))
    unknown = lk.resolve_city(records.where("city != '' AND state != ''"), places).where(F.col("city_status") == lk.MISSING)
    per_address = unknown.groupBy(
        F.lower("state").alias("state_key"), F.lower("city").alias("city_key"), F.lower("address_formatted").alias("text"),
        F.lower("zip5").alias("zip5")).agg(F.count("*").alias("n"))
    per_address = Scratch(reg.spark, "city-aliases").keep(per_address)  # few rows, read for totals and look-ups
    # Only addresses that a record names are looked up, not the whole registry.
    known = reg.address.where("zip_code != ''").select(
        F.lower("address_formatted").alias("text"), F.lower("zip_code").alias("zip5"), "city_id")
    named = known.join(per_address.select("text", "zip5"), ["text", "zip5"], "left_semi").distinct()
    named = named.join(places.select("city_id", "city_name", F.lower("abbreviation").alias("state_key")), "city_id").distinct()
    pointed = per_address.join(named, ["state_key", "text", "zip5"])
    per_city = pointed.groupBy(*NAME, "city_id", "city_name").agg(F.sum("n").alias("supporting"))
    best = per_city.groupBy(*NAME).agg(
        F.min(F.struct((-F.col("supporting")).alias("rank"), "city_id", "city_name", "supporting")).alias("b"), F.count("*").alias("candidates"))
    return best.join(per_address.groupBy(*NAME).agg(F.sum("n").alias("records")), NAME).select(
        *NAME, "b.city_id", "b.city_name", "b.supporting", "records", "candidates")


def unknown_city_aliases(spark, folder: str) -> DataFrame:
    return city_aliases(open_registry(spark, folder))
