"""Approximate jobs within their stated error against exact answers."""

from __future__ import annotations

import duckdb

from shiftlens import jobs


def test_daily_active_users_within_five_percent(spark, small_tables):
    got = {r["day"]: r["active_users"] for r in jobs.approx_daily_active_users(spark, small_tables).collect()}
    exact = dict(duckdb.sql(f"SELECT client_event_time::DATE, count(DISTINCT user_id) FROM "
                            f"read_parquet('{small_tables}/app_events.parquet') GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_rate_percentiles_within_one_percent_rank(spark, small_tables):
    rows = jobs.approx_rate_percentiles(spark, small_tables).collect()
    con = duckdb.connect()
    rates = con.execute(f"""
        SELECT b.regionmapping_id, s.applicant_rate_usd FROM read_parquet('{small_tables}/shifts.parquet') s
        LEFT JOIN read_parquet('{small_tables}/gig_templates.parquet') t ON t.id = s.gig_id
        LEFT JOIN read_parquet('{small_tables}/businesses.parquet') b ON b.id = t.business_id
        WHERE s.applicant_rate_usd IS NOT NULL""").fetchall()
    by_region = {}
    for region, rate in rates:
        by_region.setdefault(region, []).append(rate)
    assert {r["region_id"] for r in rows} == set(by_region)
    for r in rows:
        values = sorted(by_region[r["region_id"]])
        n = len(values)
        assert r["n_shifts"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["region_id"], q)
