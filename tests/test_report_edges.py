"""Hand-made edge cases for the trip reports: band edges, empty ranges, NULL-only days, thresholds."""

from __future__ import annotations

import datetime as dt

import pytest

from cabwise.plans import trip_reports as tr
from cabwise.schemas import GREEN, ZONES_SCHEMA


def _trips(spark, rows):
    """Green trips from (pickup, distance, PULocationID, DOLocationID, tip, total) tuples."""
    full = []
    for pu, dist, pul, dol, tip, total in rows:
        r = dict.fromkeys(GREEN.trips_schema.fieldNames())
        r.update(source_file="green_tripdata_2019-10.csv.gz", lpep_pickup_datetime=pu, trip_distance=dist,
                 PULocationID=pul, DOLocationID=dol, tip_amount=tip, total_amount=total)
        full.append(tuple(r[c] for c in GREEN.trips_schema.fieldNames()))
    return spark.createDataFrame(full, GREEN.trips_schema)


@pytest.fixture(scope="module")
def zones(spark):
    # Made-up zones for the test: ids 1 and 2 share a name; id 3 has no name.
    return spark.createDataFrame(
        [(1, "B", "Alpha", "x"), (2, "B", "Alpha", "x"), (3, None, None, None), (74, "M", "Harlem", "x"), (5, "Q", "Beta", "x")],
        ZONES_SCHEMA,
    )


OCT = dt.datetime(2019, 10, 5, 12, 0)


def test_distance_bands_edges(spark):
    trips = _trips(spark, [(OCT, d, "1", "1", 0.0, 1.0) for d in (-1.0, 1.0, 3.0, 7.0, 10.0, 10.01, None, 0.0)])
    row = tr.distance_bucket_counts(trips).first()
    assert tuple(row) == (3, 1, 1, 1, 1)


def test_month_range_is_half_open(spark):
    rows = [(dt.datetime(2019, 10, 1), 0.5, "1", "1", 0.0, 1.0), (dt.datetime(2019, 10, 31, 23, 59, 59), 0.5, "1", "1", 0.0, 1.0),
            (dt.datetime(2019, 11, 1), 0.5, "1", "1", 0.0, 1.0)]
    assert tr.distance_bucket_counts(_trips(spark, rows)).first().up_to_1_mile == 2


def test_empty_range_gives_nulls_and_no_rows(spark, zones):
    trips = _trips(spark, [(dt.datetime(2019, 9, 5), 2.0, "1", "1", 1.0, 5.0)])
    assert tuple(tr.distance_bucket_counts(trips).first()) == (None,) * 5
    assert tr.longest_trip_day(trips).count() == 0
    assert tr.pickup_zone_revenue(trips, zones, threshold=0).count() == 0
    assert tr.largest_tip_dropoff_zone(trips, zones).count() == 0
    assert tr.short_trip_count(trips.limit(0)).first().trips == 0


def test_null_only_day_wins_longest_trip(spark):
    rows = [(dt.datetime(2019, 10, 3, 1), 500.0, "1", "1", 0.0, 1.0), (dt.datetime(2019, 10, 9, 1), None, "1", "1", 0.0, 1.0)]
    r = tr.longest_trip_day(_trips(spark, rows)).first()
    assert (r.pickup_day, r.max_distance) == (dt.date(2019, 10, 9), None)


def test_longest_trip_ties_go_to_earliest_day(spark):
    rows = [(dt.datetime(2019, 10, 9, 1), 5.0, "1", "1", 0.0, 1.0), (dt.datetime(2019, 10, 3, 1), 5.0, "1", "1", 0.0, 1.0)]
    assert tr.longest_trip_day(_trips(spark, rows)).first().pickup_day == dt.date(2019, 10, 3)


def test_zone_revenue_groups_by_name_and_excludes_the_threshold(spark, zones):
    day = dt.datetime(2019, 10, 18, 8)
    rows = [(day, 1.0, "1", "1", 0.0, 30.0), (day, 1.0, "2", "1", 0.0, 30.0),  # Alpha: 60 over two ids
            (day, 1.0, "5", "1", 0.0, 50.0),  # Beta: exactly the threshold
            (day, 1.0, "3", "1", 0.0, 70.0),  # unnamed zone
            (day, 1.0, "x7", "1", 0.0, 99.0), (day, 1.0, None, "1", 0.0, 99.0),  # no zone
            (dt.datetime(2019, 10, 19), 1.0, "1", "1", 0.0, 500.0)]
    got = {r.Zone: r.total_revenue for r in tr.pickup_zone_revenue(_trips(spark, rows), zones, "2019-10-18", 50).collect()}
    assert got == {"Alpha": 60.0, None: 70.0}


def test_largest_tip_null_ranks_first_then_smallest_name(spark, zones):
    pu = dt.datetime(2019, 10, 2)
    rows = [(pu, 1.0, "74", "1", 3.0, 1.0), (pu, 1.0, "74", "5", 3.0, 1.0), (pu, 1.0, "1", "5", 9.0, 1.0)]
    r = tr.largest_tip_dropoff_zone(_trips(spark, rows), zones).first()
    assert (r.dropoff_zone, r.max_tip) == ("Alpha", 3.0)
    rows.append((pu, 1.0, "74", "3", None, 1.0))
    r = tr.largest_tip_dropoff_zone(_trips(spark, rows), zones).first()
    assert (r.dropoff_zone, r.max_tip) == (None, None)


def test_zone_join_is_broadcast_after_a_size_check(spark, sf001):
    plan = tr.daily_zone_revenue_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hours_of_the_week_start_on_monday(spark):
    import datetime as dt

    from cabwise.plans.trip_reports import zone_hour_heatmap
    from cabwise.schemas import GREEN, ZONES_SCHEMA

    blank = dict.fromkeys(GREEN.column_names)
    trips = spark.createDataFrame([
        ("f",) + tuple((blank | {"lpep_pickup_datetime": at, "PULocationID": zone, "total_amount": total}).values())
        for at, zone, total in [(dt.datetime(2019, 10, 7, 0, 59, 59), "1", 2.125), (dt.datetime(2019, 10, 14), "2", None),
                                (dt.datetime(2019, 10, 13, 23), "1", None), (dt.datetime(2019, 10, 13, 23), "9", 1.0), (None, "1", 1.0)]], GREEN.trips_schema)
    zones = spark.createDataFrame([{"LocationID": 1, "Zone": "A"}, {"LocationID": 2, "Zone": "A"}], ZONES_SCHEMA)
    got = {tuple(r) for r in zone_hour_heatmap(trips, zones, GREEN).collect()}
    assert got == {("green", "A", 0, 2, 2.125), ("green", "A", 167, 1, None)}
