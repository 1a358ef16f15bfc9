"""Queries whose result SQL cannot state exactly: approximations within
their error bounds, learned models against simple baselines, and the flow
rank against a brute-force power iteration on the same edges."""

import numpy as np
from helpers import data_dir, duck_rows
from farebox.plans import analytics_jobs as A
from farebox.plans.fact_sql import TRIP_FACT_CTES

SCALE = "sf0.01"


def test_approx_distinct_routes_within_five_percent(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in A.approx_distinct_routes_by_month(spark, data_dir(SCALE)).collect()}
    _, exact = duck_rows(A.EXACT_DISTINCT_ROUTES_SQL, SCALE)
    assert len(got) == len(exact)
    for month, service, trips, routes in exact:
        g_trips, g_routes = got[(month, service)]
        assert g_trips == trips
        assert abs(g_routes - routes) <= 0.05 * routes


def test_approx_top_zones_cover_heavy_hitters(spark):
    got = {(r[0], r[1]): r[2] for r in A.approx_top_pickup_zones(spark, data_dir(SCALE)).collect()}
    _, shares = duck_rows(A.ZONE_MONTH_SHARES_SQL, SCALE)
    totals = {}
    for month, _, trips, _ in shares:
        totals[month] = totals.get(month, 0) + trips
    for month, zone, trips, share in shares:
        if share >= 0.05:
            assert (month, zone) in got
            assert abs(got[(month, zone)] - trips) <= 0.01 * totals[month]
        if share < 0.04:
            assert (month, zone) not in got


def test_approx_quartiles_rank_within_one_percent(spark):
    out = A.approx_duration_quantiles_by_borough(spark, data_dir(SCALE)).collect()
    sql = TRIP_FACT_CTES + """
    SELECT pickup_month, pickup_borough, list(date_sub('second', pickup_datetime, dropoff_datetime) / 60.0)
    FROM fact WHERE dropoff_datetime IS NOT NULL GROUP BY 1, 2"""
    _, groups = duck_rows(sql, SCALE)
    values = {(m, b): np.sort(np.array(v)) for m, b, v in groups}
    for row in out:
        v = values[(row[0], row[1])]
        n = len(v)
        assert row[2] == n
        for p, q in zip((0.25, 0.5, 0.75, 0.9), row[3:]):
            lo = np.searchsorted(v, q, side="left") + 1
            hi = np.searchsorted(v, q, side="right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
