"""Merged cities and addresses, exported owners, parcel reconciliation and city aliases against plain Python versions."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from homestead.plans import city_aliases, owner_load, parcel_roll
from homestead.plans.owners import normalize_owner_records, owner_audit
from homestead.plans.parcels import normalize_parcel_records, parcel_change_plan
from homestead.plans.registry import gazetteer
from homestead.session import cut_lineage
from homestead.sources.tables import open_registry


def _merged_in_python(rows):
    groups, out = defaultdict(list), []
    for r in sorted(rows, key=lambda r: r["id"]):
        placed = r["city_id"] is not None and r["address_formatted"] is not None
        groups[(r["city_id"], r["address_formatted"].lower()) if placed else r["id"]].append(r)
    for group in groups.values():
        columns = [c for c in group[0] if c not in ("id", "address_formatted")]
        filled = {c: [r[c] for r in group if r[c] not in (None, "")] for c in columns}
        if any(len({str(v).lower() for v in values}) > 1 for values in filled.values()):
            out += [{**r, "merged_ids": []} for r in group]
            continue
        row = group[0] | {c: values[0] for c, values in filled.items() if values}
        if any(r["suffix"] == "" for r in group):
            row["suffix"] = ""
        out.append({**row, "merged_ids": [r["id"] for r in group[1:]]})
    return sorted(map(repr, out))


def test_exported_owners(spark, sf001):
    reg = open_registry(spark, sf001)
    where = {(r.source_file, r.line_no): r.address_id for r in owner_audit(reg).where("address_status IN ('matched', 'ambiguous')").collect()}
    known = {(r.name.lower(), r.address_id) for r in reg.owner.collect()}
    want, top = [], reg.owner.agg(F.max("id")).first()[0]
    for r in normalize_owner_records(reg.owner_feed).orderBy("source_file", "line_no").collect():
        name = r.company or " ".join(x for x in (r.first_name, r.last_name) if x)
        address = where.get((r.source_file, r.line_no))
        if name and address is not None and (name.lower(), address) not in known:
            known.add((name.lower(), address))
            want.append((top + len(want) + 1, name, address))
    loaded = cut_lineage(owner_load.owner_export_load(spark, sf001))
    assert [tuple(r) for r in loaded.where(F.col("id") > top).orderBy("id").collect()] == want and want
    assert loaded.where(F.col("id") <= top).exceptAll(reg.owner).count() == 0 and loaded.count() == reg.owner.count() + len(want)
    assert owner_load.unregistered_owners(reg.replaced(owner=loaded)).count() == 0


def test_parcel_reconciliation(spark, sf001):
    exported, sites = {}, defaultdict(list)
    for r in parcel_change_plan(spark, sf001).where("vision_id IS NOT NULL").orderBy("source_file", "line_no").collect():
        exported[r.vision_id] = r
    for r in open_registry(spark, sf001).address.where("vision_id IS NOT NULL").orderBy("id").collect():
        sites[r.vision_id].append(r)
    same = lambda a, b: (a.lower() if isinstance(a, str) else a) == (b.lower() if isinstance(b, str) else b)
    want = set()
    for v in exported.keys() | sites.keys():
        e, s = exported.get(v), sites[v][0] if v in sites else None
        differs = tuple(c for c in sorted(parcel_roll.COMPARED) if e and s and not same(e[c], s[c]))
        status = "export_only" if not s else "registry_only" if not e else "differs" if differs else "same"
        want.add((v, status, differs, s and s.id, len(sites.get(v, [])), s and s.address_formatted, e and e.address_formatted, e and e.source_file, e and e.line_no))
    rows = parcel_roll.parcel_roll_reconciliation(spark, sf001).collect()
    assert {(*r[:2], tuple(r[2]), *r[3:]) for r in rows} == want and len(rows) == len(want)
    assert {r.status for r in rows} == {"export_only", "registry_only", "differs", "same"}


def test_city_aliases(spark, sf001):
    reg = open_registry(spark, sf001)
    places = {r.city_id: r for r in gazetteer(reg.city, reg.county, reg.state).collect()}
    names = {(p.abbreviation.lower(), p.city_name.lower()) for p in places.values()}
    at = defaultdict(set)
    for a in reg.address.where("zip_code != '' AND address_formatted IS NOT NULL").collect():
        if a.city_id in places:
            at[places[a.city_id].abbreviation.lower(), a.address_formatted.lower(), a.zip_code].add(a.city_id)
    records, votes = Counter(), defaultdict(Counter)
    for table in (normalize_owner_records(reg.owner_feed), normalize_parcel_records(reg.parcel_feed)):
        for r in table.collect():
            key = (r.state.lower(), r.city.lower())
            if all(key) and key not in names:
                records[key] += 1
                votes[key].update(at[key[0], r.address_formatted.lower(), r.zip5])
    want = set()
    for key, pointed in votes.items():
        if pointed:
            best = min(pointed, key=lambda c: (-pointed[c], c))
            want.add((*key, best, places[best].city_name, pointed[best], records[key], len(pointed)))
    assert {tuple(r) for r in city_aliases.unknown_city_aliases(spark, sf001).collect()} == want and want
