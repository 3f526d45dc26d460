"""Owner audit and parcel planning against plain Python re-implementations over the same tables."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from homestead.plans import owners, parcels

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def py_strip(x):
    return (x or "").strip()


def py_norm(x):
    return py_strip(x).title()


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def status(n):
    return "matched" if n == 1 else "ambiguous" if n > 1 else "missing"


def registry_indexes(folder):
    states = {s["id"]: s for s in rows(folder, "geo_state")}
    counties = {c["id"]: c for c in rows(folder, "geo_county")}
    city_idx = defaultdict(list)
    for c in rows(folder, "geo_city"):
        county = counties.get(c["county_id"])
        state = states.get(county["state_id"]) if county else None
        if state is not None and c["name"] is not None and state["abbreviation"] is not None:
            city_idx[(c["name"].lower(), state["abbreviation"].lower())].append(c["id"])
    by_zip, by_text = defaultdict(list), defaultdict(list)
    for a in rows(folder, "site_address"):
        if a["city_id"] is None or a["address_formatted"] is None:
            continue
        key = (a["city_id"], a["address_formatted"].lower())
        by_text[key].append(a["id"])
        if a["zip_code"] is not None:
            by_zip[key + (a["zip_code"],)].append(a["id"])
    owner_idx = defaultdict(list)
    for o in rows(folder, "property_owner"):
        if o["address_id"] is not None and o["name"] is not None:
            owner_idx[(o["name"].lower(), o["address_id"])].append(o["id"])
    return city_idx, by_zip, by_text, owner_idx


def distinct_records(folder, name):
    seen = {}
    for r in rows(folder, name):
        seen.setdefault((r["source_file"], r["line_no"]), r)
    return seen


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_owner_audit(spark, folder):
    city_idx, by_zip, _, _ = registry_indexes(folder)
    want = set()
    for key, r in distinct_records(folder, "owner_feed").items():
        city, state, text = py_norm(r["owner_city"]), py_strip(r["owner_state"]), py_norm(r["owner_formatted_address"])
        z = py_strip(r["owner_zip"])
        zip5 = z.split("-")[0] if re.match(r"[0-9]{5}-[0-9]{4}", z) else z
        cities = city_idx.get((city.lower(), state.lower()), [])
        cid = min(cities) if cities else None
        addrs = by_zip.get((cid, text.lower(), zip5), []) if cid is not None else []
        want.add((*key, city, state, text, zip5, cid, len(cities), status(len(cities)),
                  min(addrs) if addrs else None, len(addrs), status(len(addrs))))
    got = {tuple(r) for r in owners.owner_address_audit(spark, folder).collect()}
    assert got == want


def parcel_expectations(folder, site_city_id=42):
    city_idx, by_zip, by_text, owner_idx = registry_indexes(folder)
    land = defaultdict(list)
    for c in rows(folder, "land_use_code"):
        land[c["code"]].append(c["id"])
    klass = defaultdict(list)
    for c in rows(folder, "assessor_class"):
        klass[c["description"]].append(c["id"])
    out = {}
    for key, r in distinct_records(folder, "parcel_feed").items():
        city, state, owner, text = py_norm(r["city"]), py_strip(r["state"]), py_norm(r["owner"]), py_norm(r["address1"])
        z = py_strip(r["zip"])
        if re.match(r"[0-9]{5}-[0-9]{4}", z):
            zip5 = z.split("-")[0]
        elif re.match(r"[0-9]{9}", z):
            zip5 = z[:5]
        else:
            zip5 = z
        cities = city_idx.get((city.lower(), state.lower()), [])
        cid = min(cities) if cities else None
        if cid is None:
            addrs, a_status = [], "skipped"
        else:
            addrs = by_zip.get((cid, text.lower(), zip5), []) if zip5 else by_text.get((cid, text.lower()), [])
            a_status = status(len(addrs))
        aid = min(addrs) if addrs else None
        if aid is None:
            owns, o_status = [], "skipped"
        else:
            owns = owner_idx.get((owner.lower(), aid), [])
            o_status = status(len(owns))
        oid = min(owns) if owns else None
        unit, number = py_strip(r["unit"]), py_strip(r["street_num"])
        site = f"{number} {py_norm(r['street_name'])}" + (f", Unit {unit}" if unit else "")
        sites = by_text.get((site_city_id, site.lower()), [])
        lu = min(land[r["land_use_code"] or ""]) if land.get(r["land_use_code"] or "") else None
        ac = min(klass[r["assess_desc_1"] or ""]) if klass.get(r["assess_desc_1"] or "") else None
        op = "held" if lu is None or ac is None else "update" if sites else "insert"
        out[key] = dict(
            resolution=(*key, cid, len(cities), status(len(cities)), aid, len(addrs), a_status, oid, len(owns), o_status),
            plan=(op, min(sites) if sites else None, len(sites), site, lu, ac, oid),
            owner=owner, addr_ok=a_status in ("matched", "ambiguous"), owner_status=o_status,
        )
    return out


def test_parcel_resolution_and_plan(spark, folder):
    want = parcel_expectations(folder)
    got = {tuple(r) for r in parcels.parcel_owner_resolution(spark, folder).collect()}
    assert got == {v["resolution"] for v in want.values()}
    plan = {
        (r.source_file, r.line_no): (r.op, r.site_id, r.site_match_count, r.address_formatted, r.land_use_id,
                                     r.assessor_evaluation_id, r.owner_id)
        for r in parcels.parcel_change_plan(spark, folder).collect()
    }
    assert plan == {k: v["plan"] for k, v in want.items()}
    new = {(r.name_key, r.address_id): (r.name, r.parcels, r.first_source_file, r.first_line_no)
           for r in parcels.parcel_new_owners(spark, folder).collect()}
    expected = {}
    for key in sorted(want):
        v = want[key]
        if v["addr_ok"] and v["owner_status"] == "missing":
            k = (v["owner"].lower(), v["resolution"][5])
            name, n, f, l = expected.get(k, (v["owner"], 0, key[0], key[1]))
            expected[k] = (name, n + 1, f, l)
    assert new == expected


def test_owner_issues(spark, folder):
    audit = [r.asDict() for r in owners.owner_address_audit(spark, folder).collect()]
    want = set()
    first_city = {}
    for r in sorted(audit, key=lambda r: (r["source_file"], r["line_no"])):
        if r["city_status"] == "missing":
            first_city.setdefault((r["city"].lower(), r["state"].lower()), r)
        if r["address_status"] in ("missing", "ambiguous"):
            extra = r["address_match_count"] - 1 if r["address_status"] == "ambiguous" else 0
            want.add((f"{r['address_status']}_address", r["source_file"], r["line_no"], r["city"], r["state"],
                      r["address_formatted"], extra))
    for r in first_city.values():
        want.add(("missing_city", r["source_file"], r["line_no"], r["city"], r["state"], r["address_formatted"], 0))
    got = {tuple(r)[:7] for r in owners.owner_audit_issues(spark, folder).collect()}
    assert got == want


def _malformed(r):
    names = {"vision_id": "vision_id", "map": "map", "lot": "lot", "ward": "ward",
             "actual_year_built": "actual_year_built", "occupancy": "occupancy"}
    out = []
    for src, name in names.items():
        text = py_strip(r[src])
        if text == "":
            continue
        limit = 2**63 - 1 if name == "vision_id" else 2**31 - 1
        if not re.fullmatch(r"[0-9]+(\.0*)?", text) or int(text.split(".")[0]) > limit:
            out.append(name)
    return sorted(out)


def test_parcel_issues(spark, folder):
    want_plan = parcel_expectations(folder)
    records = distinct_records(folder, "parcel_feed")
    want = set()
    first_city = {}
    for key in sorted(records):
        r, v = records[key], want_plan[key]
        city_status, addr_status, owner_status = v["resolution"][4], v["resolution"][7], v["resolution"][10]
        if city_status == "missing":
            first_city.setdefault((py_norm(r["city"]).lower(), py_strip(r["state"]).lower()), key)
        for kind, status in (("city", city_status), ("address", addr_status), ("owner", owner_status)):
            if status in ("missing", "ambiguous") and not (kind == "city" and status == "missing"):
                want.add((f"{status}_{kind}", *key, ""))
        if v["plan"][4] is None:
            want.add(("unknown_land_use", *key, ""))
        if v["plan"][5] is None:
            want.add(("unknown_assessor_class", *key, ""))
        for name in _malformed(r):
            want.add(("malformed_number", *key, name))
        text = py_norm(r["address1"])
        if addr_status == "missing" and re.search(r"(^|[^\w]|_)llc($|[^\w]|_)", text, re.I):
            want.add(("company_address", *key, ""))
    for key in first_city.values():
        want.add(("missing_city", *key, ""))
    got = {(r.kind, r.source_file, r.line_no, r.field) for r in parcels.parcel_load_issues(spark, folder).collect()}
    assert got == want


def _number(text, limit):
    t = py_strip(text)
    if re.fullmatch(r"[0-9]+(\.0*)?", t) and int(t.split(".")[0]) <= limit:
        return int(t.split(".")[0])
    return None


def test_feed_ingest(spark, folder):
    want = set()
    for key, r in distinct_records(folder, "owner_feed").items():
        z = py_strip(r["owner_zip"])
        if re.match(r"[0-9]{5}-[0-9]{4}", z):
            parts = z.split("-")
            zip5, zip4 = parts[0], parts[1]
        else:
            zip5, zip4 = z, ""
        city, state, text = py_norm(r["owner_city"]), py_strip(r["owner_state"]), py_norm(r["owner_formatted_address"])
        want.add((*key, state, city, py_norm(r["owner_first_name"]), py_norm(r["owner_last_name"]),
                  py_norm(r["owner_company"]), text, py_strip(r["owner_number"]), py_norm(r["owner_street"]),
                  py_norm(r["owner_suffix"]), py_strip(r["owner_unit"]), zip5, zip4, bool(city and state and text)))
    assert {tuple(r) for r in owners.owner_feed_ingest(spark, folder).collect()} == want

    want = set()
    big, small = 2**63 - 1, 2**31 - 1
    for key, r in distinct_records(folder, "parcel_feed").items():
        z = py_strip(r["zip"])
        if re.match(r"[0-9]{5}-[0-9]{4}", z):
            zip5, zip4 = z.split("-")[0], z.split("-")[1]
        elif re.match(r"[0-9]{9}", z):
            zip5, zip4 = z[:5], z[-4:]
        else:
            zip5, zip4 = z, ""
        unit, number, street = py_strip(r["unit"]), py_strip(r["street_num"]), py_norm(r["street_name"])
        site = f"{number} {street}" + (f", Unit {unit}" if unit else "")
        want.add((*key, py_strip(r["state"]), py_norm(r["city"]), py_norm(r["owner"]), py_norm(r["address1"]),
                  zip5, zip4, number, street, unit, site, _number(r["vision_id"], big), _number(r["map"], small),
                  _number(r["lot"], small), _number(r["ward"], small), _number(r["actual_year_built"], small),
                  _number(r["occupancy"], small), r["land_use_code"] or "", r["assess_desc_1"] or "",
                  tuple(_malformed(r))))
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in parcels.parcel_feed_ingest(spark, folder).collect()}
    assert got == want


def test_site_candidates_and_transfers(spark, folder):
    plan = parcel_expectations(folder)
    records = distinct_records(folder, "parcel_feed")
    groups = defaultdict(list)
    for key in sorted(plan):
        if plan[key]["plan"][0] == "insert":
            groups[plan[key]["plan"][3].lower()].append(key)
    want = set()
    for site_key, keys in groups.items():
        last = keys[-1]
        vids = sorted({_number(records[k]["vision_id"], 2**63 - 1) for k in keys} - {None})
        want.add((site_key, plan[last]["plan"][3], _number(records[last]["vision_id"], 2**63 - 1), len(keys),
                  tuple(vids), *last))
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in parcels.new_site_candidates(spark, folder).collect()}
    assert got == want

    owners_by_id = {o["id"]: o["name"] for o in rows(folder, "property_owner")}
    site_owner = {a["id"]: a["owner_id"] for a in rows(folder, "site_address")}
    want = set()
    for key, v in plan.items():
        op, site_id, _, _, _, _, new = v["plan"]
        if op == "update" and new is not None and site_owner.get(site_id) != new:
            prev = site_owner.get(site_id)
            want.add((*key, site_id, _number(records[key]["vision_id"], 2**63 - 1), prev, new,
                      owners_by_id.get(prev), owners_by_id.get(new)))
    assert {tuple(r) for r in parcels.site_owner_transfers(spark, folder).collect()} == want


def test_zip_conflicts_and_match_rates(spark, folder):
    audit = [r.asDict() for r in owners.owner_address_audit(spark, folder).collect()]
    _, _, by_text, _ = registry_indexes(folder)
    zips_by_text = defaultdict(set)
    for a in rows(folder, "site_address"):
        if a["city_id"] is not None and a["address_formatted"] is not None and a["zip_code"] is not None:
            zips_by_text[(a["city_id"], a["address_formatted"].lower())].add(a["zip_code"])
    want = set()
    for r in audit:
        ids = by_text.get((r["city_id"], r["address_formatted"].lower()), []) if r["city_id"] is not None else []
        if r["city_status"] in ("matched", "ambiguous") and r["address_status"] == "missing" and ids:
            zs = tuple(sorted(zips_by_text.get((r["city_id"], r["address_formatted"].lower()), set())))
            want.add((r["source_file"], r["line_no"], r["city_id"], r["address_formatted"], r["zip5"], zs, len(ids)))
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in owners.owner_zip_conflicts(spark, folder).collect()}
    assert got == want

    files = defaultdict(lambda: defaultdict(int))
    for r in audit:
        f = files[r["source_file"]]
        f["records"] += 1
        f[f"city_{r['city_status']}"] += 1
        f[f"address_{r['address_status']}"] += 1
    rates = {r.source_file: r for r in owners.owner_match_rates(spark, folder).collect()}
    assert set(rates) == set(files)
    for name, f in files.items():
        r = rates[name]
        assert (r.records, r.city_matched, r.city_ambiguous, r.city_missing, r.address_matched, r.address_ambiguous,
                r.address_missing) == (f["records"], f["city_matched"], f["city_ambiguous"], f["city_missing"],
                                       f["address_matched"], f["address_ambiguous"], f["address_missing"])
        assert abs(r.match_rate - f["address_matched"] / f["records"]) < 1e-12
