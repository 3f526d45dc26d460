"""Runnable jobs that write their results: tables, change sets, quarantines, SQL text and new versions.

The query functions elsewhere return DataFrames; these wrap them the way a
scheduled run uses them. Each writes into an output root (review tables) and
publishes registry tables into a snapshot store, never over the version it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.plans import address_parts, city_aliases, cleanup, history, mailing, merging, owner_load, owner_repair, owners
from homestead.plans import parcels, registry, towns, zips
from homestead.schemas import OWNER_FEED_COLUMNS, PARCEL_EXPORT_HEADERS, REGISTRY_SCHEMAS
from homestead.sources import exports, snapshots
from homestead.sources.tables import Registry, open_registry


def _open(spark: SparkSession, folder: str, store: str) -> tuple[Registry, snapshots.Publication]:
    """The registry with the highest ids that the store knows of, and a publication to write new versions with.

    The publication begins first, so its commit fails if another one gives out ids meanwhile.
    """
    publication = snapshots.Publication(spark, store)
    return open_registry(spark, folder, snapshots.highest_ids(spark, store)), publication


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_export_ingest(spark: SparkSession, owner_files: str, parcel_files: str, out: str) -> None:
    """Owner and assessor exports, as delivered in CSV files, each as a table."""
    _write(exports.read_export(spark, owner_files, OWNER_FEED_COLUMNS), f"{out}/owner_feed.parquet")
    _write(exports.read_export(spark, parcel_files, PARCEL_EXPORT_HEADERS), f"{out}/parcel_feed.parquet")


def run_seed_load(spark: SparkSession, seeds: dict[str, DataFrame], out: str, store: str) -> dict[str, int]:
    """Registry tables from their seed rows, made current together; rows with bad ids are set aside."""
    publication = snapshots.Publication(spark, store)
    for name, rows in seeds.items():
        table, aside = exports.load_seed(rows, REGISTRY_SCHEMAS[name])
        publication.write(table, name, REGISTRY_SCHEMAS[name])
        _write(aside, f"{out}/{name}_quarantine")
    return publication.commit()


def run_owner_audit(spark: SparkSession, folder: str, out: str) -> None:
    """Normalized records, their quarantine, the audit and its issue report."""
    owners.write_owner_audit(open_registry(spark, folder), out)


def run_parcel_plan(spark: SparkSession, folder: str, out: str) -> None:
    """The plan as a change set split by op, held records with reasons, new owners, issues and SQL text."""
    reg = open_registry(spark, folder)
    pipeline = parcels.parcel_pipeline(reg)
    pipeline.write.mode("errorifexists").parquet(f"{out}/parcel_pipeline")
    saved = spark.read.parquet(f"{out}/parcel_pipeline")
    saved.select(*parcels.PLAN_COLUMNS).write.partitionBy("op").mode("errorifexists").parquet(f"{out}/parcel_changes")
    issues = parcels.load_issues(saved)
    issues.write.mode("errorifexists").parquet(f"{out}/parcel_issues")
    additions = parcels.new_owners(saved)
    additions.withColumn("op", F.lit("insert")).write.mode("errorifexists").parquet(f"{out}/owner_changes")
    statements = parcels.change_statements(saved, spark.read.parquet(f"{out}/owner_changes"))
    statements.select("kind", "statement").write.partitionBy("kind").mode("errorifexists").text(f"{out}/parcel_sql")


def run_parcel_apply(spark: SparkSession, folder: str, store: str) -> dict[str, int]:
    """New owners and sites as new versions, with the change set of the load beside them."""
    reg, publication = _open(spark, folder, store)
    owner, address = parcels.apply_load(reg)
    publication.write(owner, "property_owner", REGISTRY_SCHEMAS["property_owner"])
    address = publication.write(address, "site_address", REGISTRY_SCHEMAS["site_address"])
    publication.write(parcels.load_change_set(reg.address, address), "parcel_load_changes", key=None)
    return publication.commit()


def run_parcel_history(spark: SparkSession, folder: str, out: str) -> None:
    """The periods of each parcel in which owner and assessment stay the same."""
    _write(history.parcel_history(spark, folder), f"{out}/parcel_history")


def run_town_backfill(spark: SparkSession, folder: str, out: str, store: str) -> int:
    """Merged places, the insert change set, its SQL text, and the next city version."""
    reg, publication = _open(spark, folder, store)
    places = _write(towns.ingest_towns(reg.town_list), f"{out}/places")
    added = _write(towns.backfill(places, reg).withColumn("op", F.lit("insert")), f"{out}/city_changes").drop("op")
    towns.backfill_statements(added).select("statement").coalesce(1).write.mode("errorifexists").text(f"{out}/city_sql")
    publication.write(towns.append_cities(reg, added), "geo_city", REGISTRY_SCHEMAS["geo_city"])
    return publication.commit()["geo_city"]


def run_city_corrections(spark: SparkSession, folder: str, store: str) -> int:
    reg, publication = _open(spark, folder, store)
    cities, top = cleanup.replayed(reg, "city")
    publication.write(cities, "geo_city", REGISTRY_SCHEMAS["geo_city"], top_id=top)
    return publication.commit()["geo_city"]


def run_county_build(spark: SparkSession, folder: str, out: str, store: str) -> int:
    """Quarantined entries, the new county version and the constraint violations it leaves."""
    reg, publication = _open(spark, folder, store)
    _write(cleanup.log_validation(reg.record_fix), f"{out}/county_quarantine")
    counties, top = cleanup.replayed(reg, "county", cleanup.with_fips_column(reg.county))
    counties = publication.write(counties, "geo_county", REGISTRY_SCHEMAS["geo_county"], top_id=top)
    _write(registry.integrity_report(reg, county=counties), f"{out}/county_violations")
    return publication.commit()["geo_county"]


def run_address_cleanup(spark: SparkSession, folder: str, out: str, store: str) -> dict[str, int]:
    """The cleaned addresses and the owners moved and merged after them, made current together.

    Beside them come the quarantined entries, remaining duplicate groups, owners without an address and violations.
    """
    reg, publication = _open(spark, folder, store)
    _write(cleanup.log_validation(reg.record_fix), f"{out}/address_quarantine")
    cleaned, top = cleanup.clean(reg)
    repaired = _write(owner_repair.merged_owners(owner_repair.moved_owners(reg.owner, reg.address, cleaned)), f"{out}/owner_repairs")
    owner = publication.write(repaired, "property_owner", REGISTRY_SCHEMAS["property_owner"])
    cleaned = owner_repair.with_surviving_owners(cleaned, repaired)
    cleaned = publication.write(cleaned, "site_address", REGISTRY_SCHEMAS["site_address"], top_id=top)
    _write(cleanup.duplicate_ids(cleaned), f"{out}/remaining_duplicates")
    _write(cleanup.orphans(owner, reg.address, cleaned), f"{out}/orphan_owners")
    _write(registry.integrity_report(reg, address=cleaned), f"{out}/address_violations")
    return publication.commit()


def run_mailing_backfill(spark: SparkSession, folder: str, out: str, store: str) -> int:
    """Missing mailing addresses as an insert change set, and the address version that has them."""
    reg, publication = _open(spark, folder, store)
    added = _write(mailing.missing_mailing_addresses(reg).withColumn("op", F.lit("insert")), f"{out}/mailing_changes")
    publication.write(mailing.with_mailing_addresses(reg.address, added), "site_address", REGISTRY_SCHEMAS["site_address"])
    return publication.commit()["site_address"]


def run_owner_load(spark: SparkSession, folder: str, out: str, store: str) -> int:
    """New owners of the owner export as an insert change set, and the owner version that has them."""
    reg, publication = _open(spark, folder, store)
    added = _write(owner_load.unregistered_owners(reg).withColumn("op", F.lit("insert")), f"{out}/exported_owner_changes")
    publication.write(reg.owner.unionByName(added.drop("op")), "property_owner", REGISTRY_SCHEMAS["property_owner"])
    return publication.commit()["property_owner"]


def run_city_merge(spark: SparkSession, folder: str, out: str, store: str) -> dict[str, int]:
    """Cities without those registered twice and addresses moved to the ones that stay, made current together."""
    reg, publication = _open(spark, folder, store)
    merged = _write(merging.merged_cities(reg.city), f"{out}/city_merges")
    _write(merging.moved_addresses(reg.address, merged), f"{out}/city_move_changes")
    publication.write(merged.drop("merged_ids"), "geo_city", REGISTRY_SCHEMAS["geo_city"])
    publication.write(merging.with_survivors(reg.address, merged, "city_id"), "site_address", REGISTRY_SCHEMAS["site_address"])
    return publication.commit()


def run_duplicate_merge(spark: SparkSession, folder: str, out: str, store: str) -> dict[str, int]:
    """Cleaned addresses merged where duplicates agree and owners moved along; contradictory groups are left for review."""
    reg, publication = _open(spark, folder, store)
    cleaned, top = cleanup.clean(reg)
    cleaned = _write(cleaned, f"{out}/cleaned_addresses")
    groups = _write(merging.address_groups(cleaned), f"{out}/address_groups")
    _write(merging.contradictory_groups(groups), f"{out}/contradictory_addresses")
    merged = _write(merging.merged_addresses(cleaned, groups), f"{out}/address_merges")
    publication.write(merged.drop("merged_ids"), "site_address", REGISTRY_SCHEMAS["site_address"], top_id=top)
    publication.write(merging.with_survivors(reg.owner, merged, "address_id"), "property_owner", REGISTRY_SCHEMAS["property_owner"])
    return publication.commit()


def run_city_aliases(spark: SparkSession, folder: str, out: str) -> None:
    """The registered city that each unknown city name stands for."""
    _write(city_aliases.unknown_city_aliases(spark, folder), f"{out}/city_aliases")


def run_address_parts(spark: SparkSession, folder: str, out: str) -> None:
    """Parts of addresses that hold only their text, as an update change set."""
    parts = address_parts.address_parts_backfill(spark, folder)
    _write(parts.withColumn("op", F.lit("update")), f"{out}/address_part_changes")


def run_zip_enrichment(spark: SparkSession, folder: str, out: str) -> None:
    """Filled ZIPs as an update change set keyed by id."""
    reg = open_registry(spark, folder)
    filled = zips.enrich(reg.address, reg.zip_response, reg).where(F.col("zip5").isNotNull())
    filled.select("id", F.col("zip5").alias("zip_code"), "lookup_id", F.lit("update").alias("op")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/zip_changes")


def run_zip_apply(spark: SparkSession, folder: str, out: str, store: str) -> int:
    """The ZIPs found by lookups as a change set, then written into a new address version."""
    reg = open_registry(spark, folder)
    found = zips.enrich(reg.address, reg.zip_response, reg)
    zips.zip_changes(reg.address, found).write.mode("errorifexists").parquet(f"{out}/zip_change_set")
    return snapshots.publish(zips.with_found_zips(reg.address, found), store, "site_address", REGISTRY_SCHEMAS["site_address"])


def run_gazetteer(spark: SparkSession, folder: str, out: str) -> None:
    reg = open_registry(spark, folder)
    registry.gazetteer(reg.city, reg.county, reg.state).write.mode("errorifexists").parquet(f"{out}/gazetteer")
