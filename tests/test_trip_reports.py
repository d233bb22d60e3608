"""Trip reports against DuckDB statements of their expected results."""

from __future__ import annotations

import pytest

from cabwise.plans import trip_reports as tr
from tests.oracle import assert_same_rows

CASES = [
    (tr.short_trip_count_job, tr.SHORT_TRIP_COUNT_SQL),
    (tr.monthly_distance_buckets_job, tr.MONTHLY_DISTANCE_BUCKETS_SQL),
    (tr.daily_longest_trip_job, tr.DAILY_LONGEST_TRIP_SQL),
    (tr.daily_zone_revenue_job, tr.DAILY_ZONE_REVENUE_SQL),
    (tr.zone_pair_summary_job, tr.ZONE_PAIR_SUMMARY_SQL),
    (tr.top_pickup_zones_monthly_job, tr.TOP_PICKUP_ZONES_MONTHLY_SQL),
    (tr.borough_revenue_rollup_job, tr.BOROUGH_REVENUE_ROLLUP_SQL),
    (tr.vendor_month_summary_job, tr.VENDOR_MONTH_SUMMARY_SQL),
    (tr.payment_type_tip_summary_job, tr.PAYMENT_TYPE_TIP_SUMMARY_SQL),
    (tr.service_trip_union_job, tr.SERVICE_TRIP_UNION_SQL),
    (tr.pickup_hour_profile_job, tr.PICKUP_HOUR_PROFILE_SQL),
    (tr.service_monthly_comparison_job, tr.SERVICE_MONTHLY_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_sf001(spark, sf001, oracle_sf001, job, sql):
    assert_same_rows(job(spark, sf001), oracle_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.conftest import TABLES
    from tests.oracle import OracleDB

    assert_same_rows(job(spark, odd_dir), OracleDB(odd_dir, TABLES), sql)
