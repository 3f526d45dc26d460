from collections import defaultdict

import duckdb

from homestead.plans import housing as h
from homestead.plans import registry as r
from tests.oracle import assert_same_rows


def test_housing_reports_match_expected_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same_rows(h.absentee_owners(spark, folder), folder, h.ABSENTEE_OWNERS_SQL)
        assert_same_rows(h.housing_age_by_ward(spark, folder), folder, h.HOUSING_AGE_BY_WARD_SQL)
        assert_same_rows(h.housing_stock_by_land_use(spark, folder), folder, h.HOUSING_STOCK_BY_LAND_USE_SQL)
        assert_same_rows(h.owner_portfolios(spark, folder), folder, h.OWNER_PORTFOLIOS_SQL)


def test_registry_reports_match_expected_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same_rows(r.registry_gazetteer(spark, folder), folder, r.GAZETTEER_SQL)
        assert_same_rows(r.ambiguous_city_keys(spark, folder), folder, r.AMBIGUOUS_CITY_KEYS_SQL)
        assert_same_rows(r.ambiguous_owner_keys(spark, folder), folder, r.AMBIGUOUS_OWNER_KEYS_SQL)
        assert_same_rows(r.city_name_case_variants(spark, folder), folder, r.CASE_VARIANTS_SQL)
        assert_same_rows(r.county_fips_conflicts(spark, folder), folder, r.FIPS_CONFLICTS_SQL)
        assert_same_rows(r.registry_integrity_report(spark, folder), folder, r.INTEGRITY_REPORT_SQL)


def test_distinct_estimates_within_bounds(spark, sf01):
    got = {row.city_id: row for row in h.approx_distinct_addresses_by_city(spark, sf01).collect()}
    exact = dict(duckdb.sql(
        f"SELECT city_id, count(DISTINCT lower(address_formatted)) FROM '{sf01}/site_address.parquet' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for city_id, n in exact.items():
        est = got[city_id].distinct_estimate
        if n <= 1000:
            assert est == n
        else:
            assert abs(est - n) <= 0.1 * n


def test_year_quantiles_rank_within_tolerance(spark, sf01):
    got = {row.ward: row for row in h.approx_year_built_quantiles(spark, sf01).collect()}
    years = defaultdict(list)
    for ward, year in duckdb.sql(
        f"SELECT ward, actual_year_built FROM '{sf01}/site_address.parquet' "
        "WHERE city_id = 42 AND vision_id IS NOT NULL AND actual_year_built > 0"
    ).fetchall():
        years[ward].append(year)
    assert set(got) == set(years)
    import math
    for ward, vals in years.items():
        vals.sort()
        n = len(vals)
        assert got[ward].n == n
        for q, v in ((0.1, got[ward].p10), (0.5, got[ward].p50), (0.9, got[ward].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - target) <= 0.01 * n + 1e-9 for rk in ranks), (ward, q, v)


def test_sample_sizes_and_inclusion(spark, sf001):
    from homestead.sources.tables import open_registry
    address = open_registry(spark, sf001).address
    sizes = dict(address.groupBy("city_id").count().collect())
    hits = defaultdict(int)
    seeds = 30
    for seed in range(seeds):
        rows = h.sample_by_city(address, k=20, seed=seed).collect()
        per_city = defaultdict(int)
        for row in rows:
            per_city[row.city_id] += 1
            hits[row.id] += 1
        assert all(per_city[c] == min(20, n) for c, n in sizes.items())
        assert len({row.id for row in rows}) == len(rows)
    # Mean inclusion per city should track min(k, n) / n.
    by_city = defaultdict(list)
    for row in address.select("id", "city_id").collect():
        by_city[row.city_id].append(hits[row.id] / seeds)
    for city_id, freqs in by_city.items():
        p = min(20, sizes[city_id]) / sizes[city_id]
        assert abs(sum(freqs) / len(freqs) - p) < 1e-9
