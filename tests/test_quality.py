"""Quality and sizing reports against DuckDB statements and exact counts."""

from __future__ import annotations

import os

import duckdb
import pytest

from cabwise.plans import quality as q
from tests.conftest import TABLES
from tests.oracle import OracleDB, assert_same_rows

CASES = [
    (q.trip_null_profile_job, q.TRIP_NULL_PROFILE_SQL),
    (q.fare_total_mismatch_job, q.FARE_TOTAL_MISMATCH_SQL),
    (q.trip_duration_anomalies_job, q.TRIP_DURATION_ANOMALIES_SQL),
    (q.late_row_report_job, q.LATE_ROW_REPORT_SQL),
    (q.unmatched_location_report_job, q.UNMATCHED_LOCATION_REPORT_SQL),
    (q.zone_name_collisions_job, q.ZONE_NAME_COLLISIONS_SQL),
    (q.trip_speed_outliers_job, q.TRIP_SPEED_OUTLIERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), OracleDB(folder, TABLES), sql)


def test_distance_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = q.approx_distance_quantiles_job(spark, folder).collect()
    con = duckdb.connect()
    path = os.path.join(folder, "yellow_trips.parquet")
    for r in got:
        dists = [x[0] for x in con.execute(
            f"SELECT trip_distance FROM read_parquet('{path}') WHERE tpep_pickup_datetime IS NOT NULL "
            f"AND trip_distance IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') = ? ORDER BY 1", [r.pickup_month]).fetchall()]
        assert r.n == len(dists)
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for d in dists if d < v)
            hi = sum(1 for d in dists if d <= v)
            target = qq * len(dists)
            assert lo - 0.01 * len(dists) - 1 <= target <= hi + 0.01 * len(dists) + 1


def test_heavy_pickup_zones(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.PULocationID: r.share_est for r in q.approx_heavy_pickup_zones_job(spark, folder).collect()}
    con = duckdb.connect()
    path = os.path.join(folder, "yellow_trips.parquet")
    rows = con.execute(f"SELECT PULocationID, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM read_parquet('{path}')) "
                       f"FROM read_parquet('{path}') WHERE PULocationID IS NOT NULL GROUP BY 1").fetchall()
    for loc, share in rows:
        if share >= 0.05:
            assert loc in got and abs(got[loc] - share) <= 0.005
        if share < 0.04:
            assert loc not in got
