"""Owner export: ingest, mailing-address audit, issue report and feed-quality figures.

Each owner record names a mailing address by city, state, street text and ZIP.
The audit resolves the city by name and state, then the address by city, text
and ZIP, and reports what it could not resolve. All three steps are joins
against lookup indexes reduced to one row per key, so a record never turns
into several rows and a city shared by many records meets one index row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestead.functions.parsing import split_zip_hyphen
from homestead.functions.text import has_word, norm_text, strip_text
from homestead.operators import lookup as lk
from homestead.plans.registry import gazetteer
from homestead.schemas import OWNER_FEED_COLUMNS
from homestead.sources.tables import Registry, open_registry

RECORD_KEY = ["source_file", "line_no"]

AUDIT_COLUMNS = [
    "source_file", "line_no", "city", "state", "address_formatted", "zip5", "city_id",
    "city_match_count", "city_status", "address_id", "address_match_count", "address_status",
]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); rows equal in that key are copies of one record."""
    return feed.dropDuplicates(RECORD_KEY)


def normalize_owner_records(feed: DataFrame) -> DataFrame:
    """Stripped and title-cased fields, ZIP split at the hyphen, and a validity flag."""
    zip_text = strip_text("owner_zip")
    zip5, zip4 = split_zip_hyphen(zip_text)
    out = distinct_records(feed).select(
        "source_file",
        "line_no",
        strip_text("owner_state").alias("state"),
        norm_text("owner_city").alias("city"),
        norm_text("owner_first_name").alias("first_name"),
        norm_text("owner_last_name").alias("last_name"),
        norm_text("owner_company").alias("company"),
        norm_text("owner_formatted_address").alias("address_formatted"),
        strip_text("owner_number").alias("number"),
        norm_text("owner_street").alias("street"),
        norm_text("owner_suffix").alias("suffix"),
        strip_text("owner_unit").alias("unit"),
        zip5.alias("zip5"),
        zip4.alias("zip4"),
    )
    valid = (F.col("city") != "") & (F.col("state") != "") & (F.col("address_formatted") != "")
    return out.withColumn("valid", valid)


def blank_records(feeds: dict[str, DataFrame]) -> DataFrame:
    """Records of the named exports that can't be audited, as delivered, with what each one lacks."""
    fields = {"blank_address": "owner_formatted_address", "blank_city": "owner_city", "blank_state": "owner_state"}
    reasons = F.array_compact(F.array(*[F.when(strip_text(c) == "", F.lit(reason)) for reason, c in fields.items()]))
    parts = [
        distinct_records(feed).select(F.lit(name).alias("feed"), *RECORD_KEY, reasons.alias("reasons"), *OWNER_FEED_COLUMNS)
        for name, feed in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts).where(F.size("reasons") > 0)


def audit_owner_records(records: DataFrame, reg: Registry, keep: list[str] | None = None,
                        address_idx: DataFrame | None = None) -> DataFrame:
    """Resolve each record's city, then its address with the ZIP always compared; ``keep`` names further columns to return."""
    with_city = lk.resolve_city(records, gazetteer(reg.city, reg.county, reg.state))
    idx = lk.address_index(reg.address) if address_idx is None else address_idx
    joined = lk.join_address_index(with_city, idx, F.col("city_id"), F.col("address_formatted"))
    n, first = lk.zip_match(F.col("zip5"))
    city_ok = lk.resolved(F.col("city_status"))
    n = F.when(city_ok, n).otherwise(F.lit(0))
    return (
        joined.withColumn("address_match_count", n)
        .withColumn("address_id", F.when(F.col("address_match_count") > 0, F.when(city_ok, first)))
        .withColumn("address_status", lk.status(F.col("address_match_count")))
        .select(*AUDIT_COLUMNS, *(keep or []), "_a_n", "_a_zips")
    )


def owner_audit(reg: Registry) -> DataFrame:
    return lk.drop_index_columns(audit_owner_records(normalize_owner_records(reg.owner_feed), reg))


def first_missing_cities(audit: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records with an unresolved city, one per (lower city, lower state): the first in file order."""
    extra = extra or []
    cols = ["city", "state", "address_formatted", *extra]
    return (
        audit.where(F.col("city_status") == lk.MISSING)
        .groupBy(F.lower("city").alias("_ck"), F.lower("state").alias("_sk"))
        .agg(lk.first_by(RECORD_KEY, *cols).alias("_f"))
        .select(*[F.col(f"_f.{c}").alias(c) for c in [*RECORD_KEY, *cols]])
    )


def audit_issues(audit: DataFrame) -> DataFrame:
    """missing_city once per city and state; missing_address and ambiguous_address per record."""
    cities = first_missing_cities(audit).select(
        F.lit("missing_city").alias("kind"), *RECORD_KEY, "city", "state", "address_formatted",
        F.lit(0).cast("long").alias("extra_matches"),
        F.concat(F.lit("no registry city "), F.col("city"), F.lit(", "), F.col("state")).alias("detail"),
    )
    addresses = audit.where(F.col("address_status").isin(lk.MISSING, lk.AMBIGUOUS)).select(
        F.concat(F.col("address_status"), F.lit("_address")).alias("kind"),
        *RECORD_KEY, "city", "state", "address_formatted",
        F.when(F.col("address_status") == lk.AMBIGUOUS, F.col("address_match_count") - 1)
        .otherwise(F.lit(0)).cast("long").alias("extra_matches"),
        F.concat(F.col("address_match_count").cast("string"), F.lit(" registry rows for '"),
                 F.col("address_formatted"), F.lit("' ZIP '"), F.col("zip5"), F.lit("'")).alias("detail"),
    )
    return cities.unionByName(addresses)


def match_rates(audit: DataFrame) -> DataFrame:
    """Per export file, records by city and address status and the share of matched addresses."""
    def n(col: str, value: str):
        return F.count(F.when(F.col(col) == value, 1)).alias(f"{col.split('_')[0]}_{value}")

    return (
        audit.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("records"),
            n("city_status", lk.MATCHED), n("city_status", lk.AMBIGUOUS), n("city_status", lk.MISSING),
            n("address_status", lk.MATCHED), n("address_status", lk.AMBIGUOUS), n("address_status", lk.MISSING),
        )
        .withColumn("match_rate", F.col("address_matched").cast("double") / F.col("records"))
    )


def zip_conflicts(audit_with_index: DataFrame) -> DataFrame:
    """Records whose address exists in the resolved city only under other ZIPs."""
    return audit_with_index.where(
        lk.resolved(F.col("city_status")) & (F.col("address_status") == lk.MISSING)
        & (F.coalesce(F.col("_a_n"), F.lit(0)) > 0)
    ).select(
        *RECORD_KEY, "city_id", "address_formatted", F.col("zip5").alias("feed_zip5"),
        F.array_sort(F.map_keys("_a_zips")).alias("registry_zips"),
        F.col("_a_n").cast("long").alias("candidate_count"),
    )


def company_address(marker: str = "LLC") -> Column:
    """An unmatched mailing address that holds a company marker as a whole word, ignoring case."""
    return (F.col("address_status") == lk.MISSING) & has_word(F.col("address_formatted"), marker)


def company_flagged(audit: DataFrame, feed_name: str, marker: str = "LLC") -> DataFrame:
    """Records with such an address."""
    return audit.where(company_address(marker)).select(F.lit(feed_name).alias("feed"), *RECORD_KEY, "address_formatted")


# ---- jobs over a table folder ---------------------------------------------

def owner_feed_ingest(spark, folder: str) -> DataFrame:
    return normalize_owner_records(open_registry(spark, folder).owner_feed)


def owner_feed_quarantine(spark, folder: str) -> DataFrame:
    """Records to mend and deliver again, from the export and from hand-keyed forms."""
    reg = open_registry(spark, folder)
    return blank_records({"owner_feed": reg.owner_feed, "owner_form": reg.table("owner_form")})


def owner_address_audit(spark, folder: str) -> DataFrame:
    return owner_audit(open_registry(spark, folder))


def owner_audit_issues(spark, folder: str) -> DataFrame:
    return audit_issues(owner_address_audit(spark, folder))


def owner_match_rates(spark, folder: str) -> DataFrame:
    return match_rates(owner_address_audit(spark, folder))


def owner_zip_conflicts(spark, folder: str) -> DataFrame:
    reg = open_registry(spark, folder)
    return zip_conflicts(audit_owner_records(normalize_owner_records(reg.owner_feed), reg))


def write_owner_audit(reg: Registry, out: str) -> None:
    """Write the normalized records, their quarantine, the audit and its issues as tables."""
    records = normalize_owner_records(reg.owner_feed)
    records.write.mode("errorifexists").parquet(f"{out}/owner_records")
    feeds = {"owner_feed": reg.owner_feed, "owner_form": reg.table("owner_form")}
    blank_records(feeds).write.mode("errorifexists").parquet(f"{out}/owner_quarantine")
    audit = lk.drop_index_columns(audit_owner_records(records, reg))
    audit.write.mode("errorifexists").parquet(f"{out}/owner_audit")
    saved = reg.spark.read.parquet(f"{out}/owner_audit")
    audit_issues(saved).write.mode("errorifexists").parquet(f"{out}/owner_audit_issues")
