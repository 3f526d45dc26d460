"""Applying loads and clean-ups: idempotence, id allocation, brute-force clean-up, snapshot rules."""

import pytest

from homestead.plans import parcels
from homestead.sources.tables import open_registry
from tests.test_resolution import rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(df):
    return {r["id"]: tuple(r) for r in df.collect()}


def test_parcel_load_twice_changes_nothing(spark, folder):
    reg = open_registry(spark, folder)
    owners1, address1 = parcels.apply_load(reg)
    o1, a1 = _rows(owners1), _rows(address1)
    before_owner = {r["id"] for r in rows(folder, "property_owner")}
    before_address = {r["id"] for r in rows(folder, "site_address")}
    added = sorted(set(o1) - before_owner)
    assert added == list(range(max(before_owner) + 1, max(before_owner) + 1 + len(added)))
    assert len(added) == parcels.new_owners(
        parcels.resolve_parcel_owners(parcels.normalize_parcel_records(reg.parcel_feed), reg)
    ).count()
    inserted = sorted(set(a1) - before_address)
    assert inserted == list(range(max(before_address) + 1, max(before_address) + 1 + len(inserted)))
    assert before_address <= set(a1)
    owners2, address2 = parcels.apply_load(reg.replaced(owner=owners1, address=address1))
    assert _rows(owners2) == o1
    assert _rows(address2) == a1


def _twins_missing_zip4(table):
    carrying = set()
    for r in table.values():
        key = (r["city_id"], *(None if r[c] is None else r[c].lower() for c in ("street_number", "street", "suffix", "address_formatted")))
        if r["zip_code_ext"] is not None and len(r["zip_code_ext"]) == 4 and None not in key:
            carrying.add(key)
    out = set()
    for r in table.values():
        key = (r["city_id"], *(None if r[c] is None else r[c].lower() for c in ("street_number", "street", "suffix", "address_formatted")))
        if r["zip_code_ext"] == "" and None not in key and key in carrying:
            out.add(r["id"])
    return out


def _extra_suffix(table):
    bare = set()
    for r in table.values():
        key = (r["city_id"], None if r["address_formatted"] is None else r["address_formatted"].lower(),
               None if r["zip_code"] is None else r["zip_code"].lower())
        if r["suffix"] == "" and None not in key:
            bare.add(key)
    out = set()
    for r in table.values():
        key = (r["city_id"], None if r["address_formatted"] is None else r["address_formatted"].lower(),
               None if r["zip_code"] is None else r["zip_code"].lower())
        if r["suffix"] not in (None, "") and None not in key and key in bare:
            out.add(r["id"])
    return out
