"""Parcel history, address parts, ZIPs written back, quarantined owners and load changes against plain Python."""

from homestead.plans import address_parts, history, owners, parcels
from homestead.schemas import ADDRESS, PARCEL_COLUMNS
from homestead.sources.tables import open_registry


def test_parcel_history(spark, odd):
    latest = {}
    for r in sorted(parcels.parcel_feed_ingest(spark, odd).collect(), key=lambda r: r.line_no):
        if r.vision_id is not None:
            latest.setdefault(r.vision_id, {})[r.source_file] = r
    want = {}
    for parcel, files in latest.items():
        runs = []
        for name in sorted(files):
            values = {c: files[name][c] for c in history.TRACKED}
            values["owner"] = values["owner"].lower()
            if runs and runs[-1][0] == values:
                runs[-1][1].append(name)
            else:
                runs.append((values, [name], sorted(c for c in values if runs and runs[-1][0][c] != values[c])))
        for i, (_, names, changed) in enumerate(runs, 1):
            want[parcel, i] = (files[names[0]].owner, names[0], names[-1], len(names), changed, i == len(runs))
    got = history.parcel_history(spark, odd).collect()
    assert {(r.vision_id, r.version): (r.owner, r.first_file, r.last_file, r.exports, r.changed, r.is_current) for r in got} == want
    assert len(got) == len(want) > 0


def _addresses(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in ADDRESS.fieldNames()) for r in rows], ADDRESS)


def test_address_parts(spark):
    texts = ["1 West Elm St, Unit 2802", "Po Box 7", "12B  Oak\tst unit 4", "St", "7 St", "Broad Way", "Main St, Rear", "9", " 5 A St Unit "]
    rows = [{"id": i, "address_formatted": t, "city_id": 1} for i, t in enumerate(texts)]
    rows += [{"id": 50, "address_formatted": "3 Elm St", "suffix": "", "unit": "x"}, {"id": 51, "address_formatted": "4 Elm St", "street": "Elm", "suffix": "St"}]
    got = {r.id: tuple(r)[1:] for r in address_parts.missing_parts(_addresses(spark, rows)).collect()}
    assert got == {
        0: ("1", "West Elm", "St", "2802"), 2: ("12B", "Oak", "st", "4"), 3: ("", "St", "", ""), 4: ("7", "St", "", ""),
        5: ("", "Broad Way", "", ""), 6: ("", "Main", "St", ""), 7: ("9", "", "", ""), 8: ("5", "A St Unit", "", ""), 50: ("3", "Elm", "", "x"),
    }


def test_blank_owner_records(spark, odd):
    got = owners.owner_feed_quarantine(spark, odd).collect()
    reg = open_registry(spark, odd)
    for feed in ("owner_feed", "owner_form"):
        invalid = owners.normalize_owner_records(reg.table(feed)).where("not valid").collect()
        assert sorted((r.source_file, r.line_no) for r in got if r.feed == feed) == sorted((r.source_file, r.line_no) for r in invalid)
    for r in got:
        blank = {"blank_address": r.owner_formatted_address, "blank_city": r.owner_city, "blank_state": r.owner_state}
        assert r.reasons == [k for k, v in blank.items() if not (v or "").strip()]


def test_load_changes(spark):
    old = [{"id": 1, "address_formatted": "a", "city_id": 42, "lot": 1}, {"id": 2, "address_formatted": "b", "city_id": 42}]
    new = [old[0] | {"lot": None, "ward": 3}, old[1], {"id": 3, "address_formatted": "c", "city_id": 42, "lot": 5}]
    got = {r.id: r for r in parcels.load_change_set(_addresses(spark, old), _addresses(spark, new)).collect()}
    assert set(got) == {1, 3} and (got[1].change, got[1].changed, got[1].before_lot, got[1].after_lot) == ("update", ["lot", "ward"], 1, None)
    assert (got[3].change, got[3].changed, got[3].address_formatted, got[3].after_lot) == ("insert", sorted(PARCEL_COLUMNS), "c", 5)
