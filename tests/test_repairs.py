"""Owner repair and mailing-address backfill against plain Python versions over whole tables."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from homestead.operators import lookup as lk
from homestead.plans import mailing
from homestead.plans.owners import audit_owner_records, normalize_owner_records
from homestead.plans.parcels import normalize_parcel_records
from homestead.session import cut_lineage
from homestead.sources.tables import open_registry


def test_mailing_backfill(spark, sf001):
    reg = open_registry(spark, sf001)
    added = cut_lineage(mailing.missing_mailing_addresses(reg))
    parcels = normalize_parcel_records(reg.parcel_feed).select("source_file", "line_no", "state", "city", "address_formatted", "zip5")
    known = {(r.city_id, r.address_formatted.lower()) for r in reg.address.select("city_id", "address_formatted").collect()}
    texts, zips = defaultdict(list), defaultdict(Counter)
    owners = normalize_owner_records(reg.owner_feed).withColumn("zip5", F.when(F.col("zip5").rlike("^[0-9]{9}$"), F.left("zip5", F.lit(5))).otherwise(F.col("zip5")))
    for records in (owners, parcels):
        for r in audit_owner_records(records, reg).where(lk.resolved(F.col("city_status"))).collect():
            key = (r.city_id, r.address_formatted.lower())
            if r.address_formatted and key not in known:
                texts[key].append(r.address_formatted)
                if len(r.zip5) == 5 and r.zip5.isascii() and r.zip5.isdigit():
                    zips[key][r.zip5] += 1
    top = reg.address.agg(F.max("id")).first()[0]
    want = [(top + i + 1, *k, min(zips[k], key=lambda z: (-zips[k][z], z), default=None), min(texts[k]), len(texts[k])) for i, k in enumerate(sorted(texts))]
    assert [tuple(r) for r in added.orderBy("id").collect()] == want and len(want) > 5
    registered = mailing.with_mailing_addresses(reg.address, added)
    assert registered.schema.fieldNames() == reg.address.schema.fieldNames()
    assert mailing.missing_mailing_addresses(reg.replaced(address=registered)).count() == 0
