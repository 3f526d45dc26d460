"""Declared schemas of the registry tables, feeds and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATE = _schema(
    ("id", L), ("name", S), ("abbreviation", S), ("country", S), ("type", S), ("sort", I),
    ("status", S), ("occupied", S), ("notes", S), ("fips_state", S), ("assoc_press", S),
    ("standard_federal_region", S), ("census_region", S), ("census_region_name", S),
    ("census_division", S), ("census_division_name", S), ("circuit_court", S),
    ("numeric_state_code", I),
)
COUNTY = _schema(("id", L), ("name", S), ("fips_county", S), ("state_id", L))
CITY = _schema(("id", L), ("name", S), ("county_id", L))
CODE = _schema(("id", L), ("code", S), ("description", S))
ADDRESS = _schema(
    ("id", L), ("street_number", S), ("street", S), ("suffix", S), ("unit", S), ("zip_code", S),
    ("zip_code_ext", S), ("address_formatted", S), ("city_id", L), ("vision_id", L),
    ("plat_map", I), ("lot", I), ("ward", I), ("actual_year_built", I), ("land_use_id", L),
    ("assessor_evaluation_id", L), ("occupancy", I), ("owner_id", L),
)
OWNER = _schema(("id", L), ("name", S), ("address_id", L))

#: Registry tables by file name, with the schema a published version must have.
REGISTRY_SCHEMAS: dict[str, T.StructType] = {
    "geo_state": STATE,
    "geo_county": COUNTY,
    "geo_city": CITY,
    "land_use_code": CODE,
    "assessor_class": CODE,
    "site_address": ADDRESS,
    "property_owner": OWNER,
}

#: Correction-log targets and the table each one edits.
CORRECTION_TARGETS: dict[str, T.StructType] = {"address": ADDRESS, "county": COUNTY, "city": CITY}

OWNER_FEED_COLUMNS = [
    "owner_state", "owner_city", "owner_first_name", "owner_last_name", "owner_company",
    "owner_formatted_address", "owner_number", "owner_street", "owner_suffix", "owner_unit",
    "owner_zip",
]
PARCEL_FEED_COLUMNS = [
    "state", "city", "owner", "address1", "zip", "map", "lot", "unit", "street_num",
    "street_name", "vision_id", "land_use_code", "assess_desc_1", "actual_year_built",
    "occupancy", "ward",
]

#: Header names of an assessor export in the order of PARCEL_FEED_COLUMNS.
PARCEL_EXPORT_HEADERS = dict(zip(PARCEL_FEED_COLUMNS, [
    ("STATE",), ("CITY",), ("OWNER",), ("ADDRESS1",), ("ZIP",), ("Map",), ("Lot",), ("Unit",), ("STREET NUM",),
    ("STREET NAME",), ("VISION ID",), ("Land Use Code",), ("ASSESS DESC 1",), ("ACTUAL YEAR BUILT",), ("Occupancy",), ("Ward",),
]))

#: Columns of an address row a parcel load overwrites, in statement order.
PARCEL_COLUMNS = [
    "vision_id", "plat_map", "lot", "ward", "actual_year_built", "land_use_id",
    "assessor_evaluation_id", "occupancy", "owner_id",
]
