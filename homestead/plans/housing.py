"""Housing-stock reports on the home city's parcels.

A parcel is an address row in the home city that carries an assessor parcel id
(``vision_id``). These reports summarize the stock by ward, land use and age,
measure absentee and concentrated ownership, size the registry with sketches,
and draw review samples. Aggregations are partial (map-side) so a ward or land
use holding most parcels costs no more than any other; percentiles use
mergeable summaries whose size does not grow with the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from homestead.sources.tables import open_registry

HOME_CITY_ID = 42


def parcels(address: DataFrame, home_city_id: int = HOME_CITY_ID) -> DataFrame:
    return address.where((F.col("city_id") == F.lit(home_city_id)) & F.col("vision_id").isNotNull())


def absentee_by_ward(address: DataFrame, owner: DataFrame, home_city_id: int = HOME_CITY_ID) -> DataFrame:
    """Per ward: parcels, parcels traced to an owner's mailing address, and those mailed outside the city."""
    p = parcels(address, home_city_id).select("ward", "owner_id")
    owners = owner.select(F.col("id").alias("owner_id"), F.col("address_id").alias("mail_id"))
    mail = address.select(F.col("id").alias("mail_id"), F.col("city_id").alias("mail_city_id"))
    traced = p.join(owners, "owner_id", "left").join(mail, "mail_id", "left")
    return (
        traced.groupBy("ward")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.count("mail_city_id").alias("traced"),
            F.count(F.when(F.col("mail_city_id") != F.lit(home_city_id), 1)).alias("absentee"),
        )
        .withColumn(
            "absentee_share",
            F.when(F.col("traced") > 0, F.col("absentee").cast("double") / F.col("traced")),
        )
        .select(F.col("ward").cast("int"), "parcels", "traced", "absentee", "absentee_share")
    )


def age_by_ward(address: DataFrame, home_city_id: int = HOME_CITY_ID) -> DataFrame:
    """Parcels per ward and decade of construction; unknown years (NULL, 0) form the NULL decade."""
    year = F.col("actual_year_built")
    decade = F.when(year > 0, year - F.pmod(year, F.lit(10)))
    return (
        parcels(address, home_city_id)
        .select("ward", decade.cast("int").alias("decade"))
        .groupBy("ward", "decade")
        .agg(F.count(F.lit(1)).alias("parcels"))
    )


def stock_by_land_use(address: DataFrame, land_use: DataFrame, home_city_id: int = HOME_CITY_ID) -> DataFrame:
    """Per land use: parcels, units, and the median, oldest and newest construction year.

    The exact median keeps one counter per distinct year, not per parcel, so its
    state stays small however many parcels share a land use.
    """
    year = F.when(F.col("actual_year_built") > 0, F.col("actual_year_built"))
    stats = (
        parcels(address, home_city_id)
        .select("land_use_id", "occupancy", year.alias("year"))
        .groupBy("land_use_id")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.sum("occupancy").cast("long").alias("units"),
            F.median("year").cast("double").alias("median_year_built"),
            F.min("year").alias("oldest"),
            F.max("year").alias("newest"),
        )
    )
    # The code table is a fixed list of land-use codes.
    codes = F.broadcast(land_use.select(F.col("id").alias("land_use_id"), "code"))
    return stats.join(codes, "land_use_id", "left").select(
        "land_use_id", "code", "parcels", "units", "median_year_built",
        F.col("oldest").cast("int"), F.col("newest").cast("int"),
    )


def portfolios(address: DataFrame, owner: DataFrame, home_city_id: int = HOME_CITY_ID, min_parcels: int = 2) -> DataFrame:
    """Owners holding several parcels, with their wards, mailing city and units."""
    held = (
        parcels(address, home_city_id)
        .where(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.sort_array(F.collect_set("ward")).alias("wards"),
            F.sum("occupancy").cast("long").alias("units"),
        )
        .where(F.col("parcels") >= min_parcels)
    )
    owners = owner.select(F.col("id").alias("owner_id"), "name", F.col("address_id").alias("mail_id"))
    mail = address.select(F.col("id").alias("mail_id"), F.col("city_id").alias("mailing_city_id"))
    return (
        held.join(owners, "owner_id", "left")
        .join(mail, "mail_id", "left")
        .select("owner_id", "name", "parcels", F.col("wards").cast("array<int>"), "mailing_city_id", "units")
    )


def approx_distinct_by_city(address: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """Rows and an estimate of distinct texts (case ignored) per city.

    A theta sketch per city is exact while a city has fewer distinct texts than
    its nominal size (4,096 by default) and has a relative standard error near
    1/sqrt(4,096) above it; sketches merge map-side, so no text is shuffled.
    Each text gets a leading character, as a sketch leaves out empty texts.
    """
    return (
        address.groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.theta_sketch_agg(F.concat(F.lit("="), F.lower("address_formatted")), lg_nominal_entries).alias("sketch"),
        )
        .select("city_id", "rows", F.theta_sketch_estimate("sketch").cast("long").alias("distinct_estimate"))
    )


def approx_year_quantiles(address: DataFrame, home_city_id: int = HOME_CITY_ID, accuracy: int = 10000) -> DataFrame:
    """Per ward, the 10th, 50th and 90th percentile of construction year from a mergeable summary."""
    return (
        parcels(address, home_city_id)
        .where(F.col("actual_year_built") > 0)
        .groupBy("ward")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("actual_year_built", [0.1, 0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            F.col("ward").cast("int"), "n",
            F.col("q")[0].cast("int").alias("p10"),
            F.col("q")[1].cast("int").alias("p50"),
            F.col("q")[2].cast("int").alias("p90"),
        )
    )


def sample_by_city(address: DataFrame, k: int = 20, seed: int = 7, salts: int = 32) -> DataFrame:
    """A uniform sample of min(k, n) rows per city, reproducible for a seed.

    Each row gets a seeded hash as its random key; a city's sample is its k
    smallest keys. The top-k runs in two rounds: first within (city, salt)
    slices, so a city holding a large share of rows is ranked by many tasks,
    then over at most k × salts survivors per city.
    """
    keyed = address.select(
        "id", "city_id", "address_formatted",
        F.xxhash64(F.lit(seed), F.col("id")).alias("draw"),
    ).withColumn("salt", F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 1)), F.lit(salts)))
    first = keyed.withColumn(
        "r", F.row_number().over(Window.partitionBy("city_id", "salt").orderBy("draw", "id"))
    ).where(F.col("r") <= k)
    final = first.withColumn(
        "sample_rank", F.row_number().over(Window.partitionBy("city_id").orderBy("draw", "id"))
    ).where(F.col("sample_rank") <= k)
    return final.select("id", "city_id", "address_formatted", F.col("sample_rank").cast("int"))


# ---- jobs over a table folder ---------------------------------------------

def absentee_owners(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return absentee_by_ward(reg.address, reg.owner)


def housing_age_by_ward(spark, folder: str) -> DataFrame:
    return age_by_ward(open_registry(spark, folder).address)


def housing_stock_by_land_use(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return stock_by_land_use(reg.address, reg.land_use)


def owner_portfolios(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return portfolios(reg.address, reg.owner)


def approx_distinct_addresses_by_city(spark, folder: str) -> DataFrame:
    return approx_distinct_by_city(open_registry(spark, folder).address)


def approx_year_built_quantiles(spark, folder: str) -> DataFrame:
    return approx_year_quantiles(open_registry(spark, folder).address)


def review_sample_by_city(spark, folder: str, k: int = 20, seed: int = 7) -> DataFrame:
    return sample_by_city(open_registry(spark, folder).address, k, seed)


# ---- expected-result SQL (DuckDB dialect) -----------------------------------

ABSENTEE_OWNERS_SQL = """
SELECT p.ward, count(*) AS parcels, count(m.city_id) AS traced,
       count(*) FILTER (WHERE m.city_id <> 42) AS absentee,
       CASE WHEN count(m.city_id) > 0
            THEN (count(*) FILTER (WHERE m.city_id <> 42))::DOUBLE / count(m.city_id) END AS absentee_share
FROM site_address p
LEFT JOIN property_owner o ON o.id = p.owner_id
LEFT JOIN site_address m ON m.id = o.address_id
WHERE p.city_id = 42 AND p.vision_id IS NOT NULL
GROUP BY p.ward
"""

HOUSING_AGE_BY_WARD_SQL = """
SELECT ward, CASE WHEN actual_year_built > 0 THEN actual_year_built - actual_year_built % 10 END AS decade,
       count(*) AS parcels
FROM site_address WHERE city_id = 42 AND vision_id IS NOT NULL
GROUP BY 1, 2
"""

HOUSING_STOCK_BY_LAND_USE_SQL = """
SELECT p.land_use_id, l.code, count(*) AS parcels, sum(p.occupancy)::BIGINT AS units,
       median(CASE WHEN p.actual_year_built > 0 THEN p.actual_year_built END)::DOUBLE AS median_year_built,
       min(CASE WHEN p.actual_year_built > 0 THEN p.actual_year_built END) AS oldest,
       max(CASE WHEN p.actual_year_built > 0 THEN p.actual_year_built END) AS newest
FROM site_address p LEFT JOIN land_use_code l ON l.id = p.land_use_id
WHERE p.city_id = 42 AND p.vision_id IS NOT NULL
GROUP BY p.land_use_id, l.code
"""

OWNER_PORTFOLIOS_SQL = """
WITH held AS (
  SELECT owner_id, count(*) AS parcels, list_sort(list_distinct(list(ward))) AS wards,
         sum(occupancy)::BIGINT AS units
  FROM site_address WHERE city_id = 42 AND vision_id IS NOT NULL AND owner_id IS NOT NULL
  GROUP BY owner_id HAVING count(*) >= 2
)
SELECT h.owner_id, o.name, h.parcels, h.wards, m.city_id AS mailing_city_id, h.units
FROM held h LEFT JOIN property_owner o ON o.id = h.owner_id LEFT JOIN site_address m ON m.id = o.address_id
"""
