"""Assessor (parcel) export: ingest, owner resolution, upsert plan, review outputs and apply.

Each assessor record describes one parcel site in the home city and its owner
with a mailing address. The load resolves the owner (city, then mailing
address with an optional ZIP, then owner name at that address), encodes the
land-use and assessor class, and plans for every record an update of the
matching site, an insert of a new site, or holding it back. Applying a plan
registers new owners, then writes a new address table version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestead.functions.parsing import split_zip_parcel, whole_number
from homestead.functions.text import norm_text, sql_literal, sql_number, strip_text
from homestead.operators import lookup as lk
from homestead.operators.corrections import diff_tables
from homestead.operators.ids import with_consecutive_ids
from homestead.plans.owners import RECORD_KEY, company_address, company_flagged, distinct_records
from homestead.plans.registry import gazetteer
from homestead.schemas import PARCEL_COLUMNS
from homestead.session import Scratch
from homestead.sources.tables import Registry, open_registry

HOME_CITY_ID = 42

# Numeric fields of the export: (source column, output column, type).
NUMBER_FIELDS = [
    ("vision_id", "vision_id", "bigint"),
    ("map", "plat_map", "int"),
    ("lot", "lot", "int"),
    ("ward", "ward", "int"),
    ("actual_year_built", "actual_year_built", "int"),
    ("occupancy", "occupancy", "int"),
]

RESOLUTION_COLUMNS = [
    "source_file", "line_no", "city_id", "city_match_count", "city_status", "address_id",
    "address_match_count", "address_status", "owner_id", "owner_match_count", "owner_status",
]

PLAN_COLUMNS = [
    "source_file", "line_no", "op", "site_id", "site_match_count", "street_number", "unit",
    "address_formatted", "city_id", *PARCEL_COLUMNS,
]


def normalize_parcel_records(feed: DataFrame) -> DataFrame:
    """Distinct records with text normalized, ZIP split, the site text built and numbers typed."""
    z = strip_text("zip")
    zip5, zip4 = split_zip_parcel(z)
    numbers, bad = [], []
    for src, out, type_ in NUMBER_FIELDS:
        value, malformed = whole_number(strip_text(src), type_)
        numbers.append(value.alias(out))
        bad.append(F.when(malformed, F.lit(src)))
    unit = strip_text("unit")
    number = strip_text("street_num")
    street = norm_text("street_name")
    site = F.concat(number, F.lit(" "), street, F.when(unit != "", F.concat(F.lit(", Unit "), unit)).otherwise(F.lit("")))
    return distinct_records(feed).select(
        "source_file", "line_no",
        strip_text("state").alias("state"),
        norm_text("city").alias("city"),
        norm_text("owner").alias("owner"),
        norm_text("address1").alias("address_formatted"),
        zip5.alias("zip5"), zip4.alias("zip4"),
        number.alias("street_number"),
        street.alias("street_name"),
        unit.alias("unit"),
        site.alias("site_formatted"),
        *numbers,
        F.coalesce(F.col("land_use_code"), F.lit("")).alias("land_use_code"),
        F.coalesce(F.col("assess_desc_1"), F.lit("")).alias("assess_desc"),
        F.array_sort(F.array_compact(F.array(*bad))).alias("malformed"),
    )


def resolve_parcel_owners(records: DataFrame, reg: Registry, owner: DataFrame | None = None,
                          address_idx: DataFrame | None = None, owner_idx: DataFrame | None = None) -> DataFrame:
    """City by name and state; mailing address by city, text and ZIP when given; owner by name at it."""
    owner_idx = lk.owner_index(reg.owner if owner is None else owner) if owner_idx is None else owner_idx
    idx = lk.address_index(reg.address) if address_idx is None else address_idx
    with_city = lk.resolve_city(records, gazetteer(reg.city, reg.county, reg.state))
    joined = lk.join_address_index(with_city, idx, F.col("city_id"), F.col("address_formatted"))
    by_zip_n, by_zip_id = lk.zip_match(F.col("zip5"))
    any_n, any_id = lk.any_zip_match()
    has_zip = F.col("zip5") != ""
    city_ok = lk.resolved(F.col("city_status"))
    n = F.when(city_ok, F.when(has_zip, by_zip_n).otherwise(any_n)).otherwise(F.lit(0)).cast("long")
    first = F.when(has_zip, by_zip_id).otherwise(any_id)
    with_address = lk.drop_index_columns(
        joined.withColumn("address_match_count", n)
        .withColumn("address_id", F.when(city_ok & (F.col("address_match_count") > 0), first))
        .withColumn("address_status", lk.status(F.col("address_match_count"), city_ok))
    )
    return lk.resolve_owner(with_address, owner_idx, "owner", "address_id", lk.resolved(F.col("address_status")))


def _code_ids(codes: DataFrame, key: str, alias: str) -> DataFrame:
    # Code tables are short fixed lists; reduced to one id per code, then broadcast.
    return F.broadcast(codes.groupBy(F.col(key).alias(f"_{alias}_key")).agg(F.min("id").alias(alias)))


def plan_changes(resolved_records: DataFrame, reg: Registry, site_city_id: int = HOME_CITY_ID,
                 address_idx: DataFrame | None = None) -> DataFrame:
    """Per record: update the matching home-city site, insert a new site, or hold it back."""
    idx = lk.address_index(reg.address) if address_idx is None else address_idx
    coded = resolved_records.join(
        _code_ids(reg.land_use, "code", "land_use_id"), F.col("land_use_code") == F.col("_land_use_id_key"), "left"
    ).join(
        _code_ids(reg.assessor_class, "description", "assessor_evaluation_id"),
        F.col("assess_desc") == F.col("_assessor_evaluation_id_key"), "left",
    )
    sited = lk.join_address_index(coded, idx, F.lit(site_city_id).cast("long"), F.col("site_formatted"))
    site_n, site_id = lk.any_zip_match()
    held = F.col("land_use_id").isNull() | F.col("assessor_evaluation_id").isNull()
    op = F.when(held, "held").when(F.col("site_match_count") > 0, "update").otherwise("insert")
    return (
        sited.withColumn("site_match_count", site_n)
        .withColumn("site_id", site_id)
        .withColumn("op", op)
        .withColumn("address_formatted", F.col("site_formatted"))
        .withColumn("city_id", F.lit(site_city_id).cast("long"))
        .withColumn("owner_id", F.when(lk.resolved(F.col("owner_status")), F.col("owner_id")))
    )


def parcel_pipeline(reg: Registry, site_city_id: int = HOME_CITY_ID) -> DataFrame:
    """Records with resolution, codes and plan columns, sharing one address index."""
    idx = lk.address_index(reg.address)
    records = normalize_parcel_records(reg.parcel_feed)
    resolved_records = resolve_parcel_owners(records, reg, address_idx=idx)
    return lk.drop_index_columns(plan_changes(resolved_records, reg, site_city_id, idx))


def new_owners(resolution: DataFrame) -> DataFrame:
    """Owners to create: resolved mailing address, owner not yet registered there, one per (name, address)."""
    wanted = resolution.where(lk.resolved(F.col("address_status")) & (F.col("owner_status") == lk.MISSING))
    return (
        wanted.groupBy(F.lower("owner").alias("name_key"), "address_id")
        .agg(lk.first_by(RECORD_KEY, "owner").alias("_f"), F.count(F.lit(1)).alias("parcels"))
        .select(
            "name_key", "address_id", F.col("_f.owner").alias("name"), "parcels",
            F.col("_f.source_file").alias("first_source_file"), F.col("_f.line_no").alias("first_line_no"),
        )
    )


def load_issues(pipeline: DataFrame) -> DataFrame:
    """One row per record and problem the load could not resolve or parse; a missing city once, on its first record.

    Every record lists its own problems, so the pipeline is read once.
    """
    record = F.concat_ws(" ", F.lit("record"), F.col("source_file"), F.col("line_no").cast("string"))
    status = lambda level, value: F.col(f"{level}_status") == value
    checks = [
        ("missing_city", status("city", lk.MISSING), F.concat(F.lit("no registry city "), F.col("city"), F.lit(", "), F.col("state"))),
        ("ambiguous_city", status("city", lk.AMBIGUOUS), record),
        ("missing_address", status("address", lk.MISSING), record),
        ("ambiguous_address", status("address", lk.AMBIGUOUS), record),
        ("missing_owner", status("owner", lk.MISSING), record),
        ("ambiguous_owner", status("owner", lk.AMBIGUOUS), record),
        ("unknown_land_use", F.col("land_use_id").isNull(), record),
        ("unknown_assessor_class", F.col("assessor_evaluation_id").isNull(), record),
        ("company_address", company_address(), F.concat(F.lit("company marker in mailing address '"), F.col("address_formatted"), F.lit("'"))),
    ]
    issue = lambda kind, field, detail: F.struct(F.lit(kind).alias("kind"), field.alias("field"), detail.alias("detail"))
    found = F.array(*[F.when(condition, issue(kind, F.lit(""), detail)) for kind, condition, detail in checks])
    unread = F.transform("malformed", lambda name: issue("malformed_number", name, F.concat(F.lit("unreadable number in "), name)))
    rows = pipeline.select(*RECORD_KEY, "city", "state", F.explode(F.concat(found, unread)).alias("i")).where("i IS NOT NULL")
    once = F.when(F.col("i.kind") == "missing_city", F.struct(F.lower("city").alias("c"), F.lower("state").alias("s")))
    own = F.when(once.isNull(), F.struct(*RECORD_KEY, "i.field"))
    first = rows.groupBy("i.kind", once.alias("_once"), own.alias("_own")).agg(F.min(F.struct(*RECORD_KEY, "i.field", "i.detail")).alias("f"))
    return first.select("kind", "f.*")


def change_statements(pipeline: DataFrame, owners_to_add: DataFrame) -> DataFrame:
    """SQL text of every planned owner insert and address update or insert."""
    owner_sql = owners_to_add.select(
        F.lit("owner_insert").alias("kind"),
        F.col("first_source_file").alias("source_file"), F.col("first_line_no").alias("line_no"),
        F.concat(F.lit("INSERT INTO owner (name, address_id) VALUES ("), sql_literal("name"), F.lit(", "),
                 sql_number("address_id"), F.lit(");")).alias("statement"),
    )
    sets = F.concat_ws(", ", *[F.concat(F.lit(f"{c} = "), sql_number(c)) for c in PARCEL_COLUMNS])
    update_sql = F.concat(F.lit("UPDATE address SET "), sets, F.lit(" WHERE id = "), sql_number("site_id"), F.lit(";"))
    insert_cols = ["street_number", "unit", "zip_code", "address_formatted", "city_id", *PARCEL_COLUMNS]
    insert_vals = F.concat_ws(
        ", ", sql_literal("street_number"), sql_literal("unit"), F.lit("NULL"), sql_literal("address_formatted"),
        *[sql_number(c) for c in ["city_id", *PARCEL_COLUMNS]],
    )
    insert_sql = F.concat(F.lit(f"INSERT INTO address ({', '.join(insert_cols)}) VALUES ("), insert_vals, F.lit(");"))
    parcels = pipeline.where(F.col("op") != "held").select(
        F.concat(F.lit("address_"), F.col("op")).alias("kind"), *RECORD_KEY,
        F.when(F.col("op") == "update", update_sql).otherwise(insert_sql).alias("statement"),
    )
    return owner_sql.unionByName(parcels)


def owner_transfers(pipeline: DataFrame, address: DataFrame, owner: DataFrame) -> DataFrame:
    """Updates whose resolved owner differs from the owner the registry holds for the site."""
    sites = address.select(F.col("id").alias("site_id"), F.col("owner_id").alias("previous_owner_id"))
    names = owner.select("id", "name")
    prev = names.select(F.col("id").alias("previous_owner_id"), F.col("name").alias("previous_owner_name"))
    new = names.select(F.col("id").alias("new_owner_id"), F.col("name").alias("new_owner_name"))
    changed = (
        pipeline.where((F.col("op") == "update") & F.col("owner_id").isNotNull())
        .select(*RECORD_KEY, "site_id", "vision_id", F.col("owner_id").alias("new_owner_id"))
        .join(sites, "site_id", "left")
        .where(F.col("previous_owner_id").isNull() | (F.col("previous_owner_id") != F.col("new_owner_id")))
    )
    return changed.join(prev, "previous_owner_id", "left").join(new, "new_owner_id", "left").select(
        *RECORD_KEY, "site_id", "vision_id", "previous_owner_id", "new_owner_id", "previous_owner_name", "new_owner_name"
    )


def site_candidates(pipeline: DataFrame) -> DataFrame:
    """Distinct new sites of the plan, with the last record naming each and every vision id seen."""
    return (
        pipeline.where(F.col("op") == "insert")
        .groupBy(F.lower("address_formatted").alias("site_key"))
        .agg(
            lk.last_by(RECORD_KEY, "address_formatted", "vision_id").alias("_l"),
            F.count(F.lit(1)).alias("records"),
            F.sort_array(F.collect_set("vision_id")).alias("vision_ids"),
        )
        .select(
            "site_key", F.col("_l.address_formatted").alias("address_formatted"), F.col("_l.vision_id").alias("vision_id"),
            "records", "vision_ids", F.col("_l.source_file").alias("last_source_file"),
            F.col("_l.line_no").alias("last_line_no"),
        )
    )


def deletion_variants(c: Column, k: int = 2) -> Column:
    """Every string reachable from ``c`` by deleting at most ``k`` characters (``c`` included).

    Two strings within edit distance k share at least one such variant, so an
    equi-join on variants finds every close pair without comparing all pairs.
    """
    variants = F.array(c)
    for _ in range(k):
        variants = F.array_distinct(F.flatten(F.transform(
            variants,
            lambda s: F.concat(
                F.array(s),
                F.when(
                    F.length(s) > 0,
                    F.transform(
                        F.sequence(F.lit(1), F.length(s)),
                        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))),
                    ),
                ).otherwise(F.array().cast("array<string>")),
            ),
        )))
    return variants


def owner_near_matches(resolution: DataFrame, owner: DataFrame, max_distance: int = 2) -> DataFrame:
    """Registered owners at the record's mailing address whose name is within a small edit distance."""
    wanted = resolution.where(F.col("owner_status") == lk.MISSING).select(
        *RECORD_KEY, "owner", "address_id", F.lower("owner").alias("_key")
    )
    at_addresses = owner.where(F.col("address_id").isNotNull()).join(
        wanted.select("address_id").distinct(), "address_id", "left_semi"
    ).select(F.col("id").alias("owner_id"), "address_id", F.lower("name").alias("_okey"))
    left = wanted.select(*RECORD_KEY, "address_id", "_key", F.explode(deletion_variants(F.col("_key"), max_distance)).alias("_v"))
    right = at_addresses.select("owner_id", "address_id", "_okey", F.explode(deletion_variants(F.col("_okey"), max_distance)).alias("_v"))
    pairs = left.join(right, ["address_id", "_v"]).select(*RECORD_KEY, "owner_id", "_key", "_okey").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("_key", "_okey", max_distance)).where(
        (F.col("distance") >= 0) & (F.col("distance") <= max_distance)
    )
    best = scored.groupBy(*RECORD_KEY).agg(
        F.min(F.struct("distance", "owner_id")).alias("_b"), F.count(F.lit(1)).alias("candidates")
    )
    return best.join(wanted.select(*RECORD_KEY, "owner"), RECORD_KEY).select(
        *RECORD_KEY, "owner", F.col("_b.owner_id").alias("owner_id"), F.col("_b.distance").cast("int").alias("distance"),
        "candidates",
    )


def apply_load(reg: Registry, site_city_id: int = HOME_CITY_ID) -> tuple[DataFrame, DataFrame]:
    """(new property_owner, new site_address) after a parcel load.

    New owners are appended first, with ids after the highest owner id in order
    of their first record; owners are then resolved again, so the sites they own
    point at them. Of several records for one site the last one wins.
    """
    spark = reg.spark
    records = normalize_parcel_records(reg.parcel_feed)
    idx = lk.address_index(reg.address)
    first_pass = resolve_parcel_owners(records, reg, address_idx=idx)
    additions = new_owners(first_pass)
    start = reg.top_id("property_owner", reg.owner)
    added = with_consecutive_ids(additions, ["first_source_file", "first_line_no", "name_key", "address_id"], start)
    owners = reg.owner.unionByName(added.select("id", "name", "address_id"))

    second = resolve_parcel_owners(records, reg, owner=owners, address_idx=idx)
    plan = lk.drop_index_columns(plan_changes(second, reg, site_city_id, idx)).where(F.col("op") != "held")
    last = plan.groupBy(F.lower("address_formatted").alias("_k")).agg(
        lk.last_by(RECORD_KEY, *PLAN_COLUMNS[2:]).alias("_l")
    ).select("_l.*")
    last = Scratch(spark, "parcel-load").keep(last, "plan")  # read for updates, inserts and their ids

    updates = last.where(F.col("op") == "update").select(
        F.col("site_id").alias("id"), *[F.col(c).alias(f"_new_{c}") for c in PARCEL_COLUMNS]
    )
    address = _overwrite(reg.address, updates)

    inserts = last.where(F.col("op") == "insert")
    start_address = reg.top_id("site_address", reg.address)
    inserted = with_consecutive_ids(inserts, RECORD_KEY, start_address).select(
        *[
            F.col(c) if c in ("id", "street_number", "unit", "address_formatted", "city_id", *PARCEL_COLUMNS)
            else F.lit(None).cast(t).alias(c)
            for c, t in [(f.name, f.dataType.simpleString()) for f in reg.address.schema.fields]
        ]
    )
    new_address = address.unionByName(inserted)
    return owners, new_address


def load_change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per address that a load added or changed: its parcel columns on both sides."""
    place = ["address_formatted", "city_id"]  # a load never changes these, so they don't count as changed
    changes = diff_tables(before, after, [*PARCEL_COLUMNS, *place])
    return changes.select(
        "id", "change", *[F.col(f"after_{c}").alias(c) for c in place],
        F.array_except("changed", F.array(*map(F.lit, place))).alias("changed"),
        *[f"{side}_{c}" for c in PARCEL_COLUMNS for side in ("before", "after")],
    )


def _overwrite(address: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows with an update take all nine parcel columns from it, NULLs included."""
    marked = updates.withColumn("_hit", F.lit(True))
    joined = address.join(marked, "id", "left")
    cols = []
    for f in address.schema.fields:
        if f.name in PARCEL_COLUMNS:
            cols.append(F.when(F.col("_hit"), F.col(f"_new_{f.name}")).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return joined.select(*cols)


# ---- jobs over a table folder ---------------------------------------------

def parcel_feed_ingest(spark, folder: str) -> DataFrame:
    return normalize_parcel_records(open_registry(spark, folder).parcel_feed)


def parcel_owner_resolution(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return resolve_parcel_owners(normalize_parcel_records(reg.parcel_feed), reg).select(*RESOLUTION_COLUMNS)


def parcel_change_plan(spark, folder: str) -> DataFrame:
    return parcel_pipeline(open_registry(spark, folder)).select(*PLAN_COLUMNS)


def parcel_new_owners(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return new_owners(resolve_parcel_owners(normalize_parcel_records(reg.parcel_feed), reg))


def parcel_load_issues(spark, folder: str) -> DataFrame:
    return load_issues(parcel_pipeline(open_registry(spark, folder)))


def parcel_change_sql(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    pipeline = parcel_pipeline(reg)
    return change_statements(pipeline, new_owners(pipeline))


def site_owner_transfers(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return owner_transfers(parcel_pipeline(reg), reg.address, reg.owner)


def new_site_candidates(spark, folder: str) -> DataFrame:
    return site_candidates(parcel_pipeline(open_registry(spark, folder)))


def parcel_owner_near_matches(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return owner_near_matches(resolve_parcel_owners(normalize_parcel_records(reg.parcel_feed), reg), reg.owner)


def parcel_load_apply(spark, folder: str) -> DataFrame:
    return apply_load(open_registry(spark, folder))[1]


def parcel_load_change_set(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return load_change_set(reg.address, apply_load(reg)[1])


def company_mailing_addresses(spark, folder: str) -> DataFrame:
    """Unmatched mailing addresses with a company marker, from both the owner and the assessor export."""
    from homestead.plans.owners import owner_audit

    reg = open_registry(spark, folder)
    owners = company_flagged(owner_audit(reg), "owner")
    parcels = company_flagged(parcel_pipeline(reg), "parcel")
    return owners.unionByName(parcels)
