"""The place dimension and the registry's own consistency reports.

The gazetteer denormalizes city → county → state into the one dimension every
name lookup reads. The other reports list keys that make lookups ambiguous and
rows that break the registry's key, not-null and reference rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.sources.tables import Registry, open_registry


def gazetteer(city: DataFrame, county: DataFrame, state: DataFrame) -> DataFrame:
    """One row per city whose county and state exist, with county and state attributes.

    Counties and states are fixed, bounded lists (a few thousand rows), so they
    are broadcast; the city side is never shuffled.
    """
    c = county.select(
        F.col("id").alias("county_id"), F.col("name").alias("county_name"), "fips_county",
        F.col("state_id"),
    )
    s = state.select(
        F.col("id").alias("state_id"), F.col("name").alias("state_name"), "abbreviation",
        "fips_state", "country",
    )
    places = F.broadcast(c.join(F.broadcast(s), "state_id"))
    return city.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), "county_id").join(
        places, "county_id"
    ).select(
        "city_id", "city_name", "county_id", "county_name", "fips_county", "state_id", "state_name",
        "abbreviation", "fips_state", "country",
    )


def ambiguous_city_keys_of(gaz: DataFrame) -> DataFrame:
    """(city name, state abbreviation) keys, case ignored, held by more than one city."""
    return (
        gaz.groupBy(F.lower("city_name").alias("name_key"), F.lower("abbreviation").alias("state_key"))
        .agg(
            F.min("city_name").alias("name"),
            F.min("abbreviation").alias("abbreviation"),
            F.sort_array(F.collect_list("city_id")).alias("city_ids"),
            F.count(F.lit(1)).alias("match_count"),
            F.min("city_id").alias("chosen_id"),
        )
        .where(F.col("match_count") > 1)
    )


def ambiguous_owner_keys_of(owner: DataFrame) -> DataFrame:
    """(owner name, mailing address) keys, case ignored, held by more than one owner."""
    return (
        owner.where(F.col("address_id").isNotNull())
        .groupBy(F.lower("name").alias("name_key"), "address_id")
        .agg(
            F.min("name").alias("name"),
            F.sort_array(F.collect_list("id")).alias("owner_ids"),
            F.count(F.lit(1)).alias("match_count"),
            F.min("id").alias("chosen_id"),
        )
        .where(F.col("match_count") > 1)
    )


def case_variants(gaz: DataFrame) -> DataFrame:
    """City names equal ignoring case within a state but spelled in at least two ways."""
    return (
        gaz.groupBy("state_id", F.lower("city_name").alias("name_key"))
        .agg(
            F.sort_array(F.collect_set("city_name")).alias("names"),
            F.sort_array(F.collect_list("city_id")).alias("city_ids"),
        )
        .where(F.size("names") >= 2)
    )


def fips_conflicts(county: DataFrame) -> DataFrame:
    """County FIPS codes used by more than one county of one state."""
    return (
        county.where(F.col("fips_county").isNotNull() & (F.col("fips_county") != ""))
        .groupBy("state_id", "fips_county")
        .agg(
            F.sort_array(F.collect_list("id")).alias("county_ids"),
            F.sort_array(F.collect_list("name")).alias("names"),
            F.count(F.lit(1)).alias("n"),
        )
        .where(F.col("n") > 1)
    )


_VIOLATION_COLUMNS = ["table_name", "column_name", "kind", "row_id", "value"]


def _violations(df: DataFrame, table: str, column: str, kind: str, row_id, value) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("kind"),
        F.col(row_id).cast("long").alias("row_id") if isinstance(row_id, str) else F.lit(None).cast("long").alias("row_id"),
        value.cast("long").alias("value"),
    )


#: Tables that grow with the registry; the others fit one task.
_GROWING = ("site_address", "property_owner")


def _dealt(rows: DataFrame, table: str, key: str) -> DataFrame:
    """Rows of a growing table dealt by ``key`` over all shuffle partitions.

    Ids compress so well that adaptive execution, which goes by bytes, would merge tens of millions into one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key) if table in _GROWING else rows


def _ids(df: DataFrame, table: str) -> DataFrame:
    return _dealt(df.where(F.col("id").isNotNull()).select("id"), table, "id")


def key_violations(df: DataFrame, table: str) -> list[DataFrame]:
    """Ids held by more than one row, and the count of rows with a NULL id."""
    dup = _ids(df, table).groupBy("id").count().where(F.col("count") > 1)
    nulls = df.where(F.col("id").isNull()).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    return [
        _violations(dup, table, "id", "duplicate_key", "id", F.lit(None)),
        _violations(nulls, table, "id", "null_key", None, F.col("n")),
    ]


def missing_parents(child: DataFrame, table: str, column: str, parent: DataFrame, parent_table: str = "") -> DataFrame:
    """Rows whose non-NULL reference names no parent row (an anti join on the parent key)."""
    parent_ids = _ids(parent, parent_table).select(F.col("id").alias("_parent"))
    refs = _dealt(child.select("id", F.col(column).alias("_ref")).where(F.col("_ref").isNotNull()), parent_table, "_ref")
    orphans = refs.join(parent_ids, refs["_ref"] == parent_ids["_parent"], "left_anti")
    return _violations(orphans, table, column, "missing_parent", "id", F.col("_ref"))


def null_required(df: DataFrame, table: str, column: str) -> DataFrame:
    return _violations(df.where(F.col(column).isNull()), table, column, "null_required", "id", F.lit(None))


def integrity_report(reg: Registry, address: DataFrame | None = None, county: DataFrame | None = None,
                     city: DataFrame | None = None, owner: DataFrame | None = None) -> DataFrame:
    """Every key, not-null and reference violation across the registry, as one table.

    Any table may be replaced by a new version, so a job can check what it is
    about to publish.
    """
    address = reg.address if address is None else address
    county = reg.county if county is None else county
    city = reg.city if city is None else city
    owner = reg.owner if owner is None else owner
    tables = {
        "geo_state": reg.state, "geo_county": county, "geo_city": city, "site_address": address,
        "property_owner": owner, "land_use_code": reg.land_use, "assessor_class": reg.assessor_class,
    }
    parts: list[DataFrame] = []
    for name, df in tables.items():
        parts.extend(key_violations(df, name))
    parts += [
        missing_parents(county, "geo_county", "state_id", reg.state),
        missing_parents(city, "geo_city", "county_id", county),
        missing_parents(address, "site_address", "city_id", city),
        missing_parents(address, "site_address", "owner_id", owner, "property_owner"),
        missing_parents(address, "site_address", "land_use_id", reg.land_use),
        missing_parents(address, "site_address", "assessor_evaluation_id", reg.assessor_class),
        missing_parents(owner, "property_owner", "address_id", address, "site_address"),
        null_required(county, "geo_county", "state_id"),
        null_required(address, "site_address", "city_id"),
    ]
    return reduce(DataFrame.unionByName, parts).select(*_VIOLATION_COLUMNS)


# ---- jobs over a table folder ---------------------------------------------

def registry_gazetteer(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return gazetteer(reg.city, reg.county, reg.state)


def ambiguous_city_keys(spark, folder: str) -> DataFrame:
    return ambiguous_city_keys_of(registry_gazetteer(spark, folder))


def ambiguous_owner_keys(spark, folder: str) -> DataFrame:
    return ambiguous_owner_keys_of(open_registry(spark, folder).owner)


def city_name_case_variants(spark, folder: str) -> DataFrame:
    return case_variants(registry_gazetteer(spark, folder))


def county_fips_conflicts(spark, folder: str) -> DataFrame:
    return fips_conflicts(open_registry(spark, folder).county)


def registry_integrity_report(spark, folder: str) -> DataFrame:
    return integrity_report(open_registry(spark, folder))


# ---- expected-result SQL (DuckDB dialect) -----------------------------------

GAZETTEER_SQL = """
SELECT ci.id AS city_id, ci.name AS city_name, co.id AS county_id, co.name AS county_name, co.fips_county,
       st.id AS state_id, st.name AS state_name, st.abbreviation, st.fips_state, st.country
FROM geo_city ci JOIN geo_county co ON co.id = ci.county_id JOIN geo_state st ON st.id = co.state_id
"""

AMBIGUOUS_CITY_KEYS_SQL = f"""
SELECT lower(city_name) AS name_key, lower(abbreviation) AS state_key, min(city_name) AS name,
       min(abbreviation) AS abbreviation, list_sort(list(city_id)) AS city_ids, count(*) AS match_count,
       min(city_id) AS chosen_id
FROM ({GAZETTEER_SQL}) g GROUP BY 1, 2 HAVING count(*) > 1
"""

AMBIGUOUS_OWNER_KEYS_SQL = """
SELECT lower(name) AS name_key, address_id, min(name) AS name, list_sort(list(id)) AS owner_ids,
       count(*) AS match_count, min(id) AS chosen_id
FROM property_owner WHERE address_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

CASE_VARIANTS_SQL = f"""
SELECT state_id, lower(city_name) AS name_key, list_sort(list_distinct(list(city_name))) AS names,
       list_sort(list(city_id)) AS city_ids
FROM ({GAZETTEER_SQL}) g GROUP BY 1, 2 HAVING count(DISTINCT city_name) >= 2
"""

FIPS_CONFLICTS_SQL = """
SELECT state_id, fips_county, list_sort(list(id)) AS county_ids, list_sort(list(name)) AS names, count(*) AS n
FROM geo_county WHERE fips_county IS NOT NULL AND fips_county <> ''
GROUP BY 1, 2 HAVING count(*) > 1
"""

INTEGRITY_REPORT_SQL = """
WITH t AS (
  SELECT 'geo_state' AS tn, id FROM geo_state UNION ALL SELECT 'geo_county', id FROM geo_county
  UNION ALL SELECT 'geo_city', id FROM geo_city UNION ALL SELECT 'site_address', id FROM site_address
  UNION ALL SELECT 'property_owner', id FROM property_owner UNION ALL SELECT 'land_use_code', id FROM land_use_code
  UNION ALL SELECT 'assessor_class', id FROM assessor_class
)
SELECT tn, 'id', 'duplicate_key', id, NULL::BIGINT FROM t WHERE id IS NOT NULL GROUP BY tn, id HAVING count(*) > 1
UNION ALL SELECT tn, 'id', 'null_key', NULL, count(*) FROM t WHERE id IS NULL GROUP BY tn
UNION ALL SELECT 'geo_county', 'state_id', 'missing_parent', id, state_id FROM geo_county
  WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT id FROM geo_state WHERE id IS NOT NULL)
UNION ALL SELECT 'geo_city', 'county_id', 'missing_parent', id, county_id FROM geo_city
  WHERE county_id IS NOT NULL AND county_id NOT IN (SELECT id FROM geo_county WHERE id IS NOT NULL)
UNION ALL SELECT 'site_address', 'city_id', 'missing_parent', id, city_id FROM site_address
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM geo_city WHERE id IS NOT NULL)
UNION ALL SELECT 'site_address', 'owner_id', 'missing_parent', id, owner_id FROM site_address
  WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM property_owner WHERE id IS NOT NULL)
UNION ALL SELECT 'site_address', 'land_use_id', 'missing_parent', id, land_use_id FROM site_address
  WHERE land_use_id IS NOT NULL AND land_use_id NOT IN (SELECT id FROM land_use_code WHERE id IS NOT NULL)
UNION ALL SELECT 'site_address', 'assessor_evaluation_id', 'missing_parent', id, assessor_evaluation_id
  FROM site_address WHERE assessor_evaluation_id IS NOT NULL
  AND assessor_evaluation_id NOT IN (SELECT id FROM assessor_class WHERE id IS NOT NULL)
UNION ALL SELECT 'property_owner', 'address_id', 'missing_parent', id, address_id FROM property_owner
  WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM site_address WHERE id IS NOT NULL)
UNION ALL SELECT 'geo_county', 'state_id', 'null_required', id, NULL FROM geo_county WHERE state_id IS NULL
UNION ALL SELECT 'site_address', 'city_id', 'null_required', id, NULL FROM site_address WHERE city_id IS NULL
"""
