"""Fleet reports against DuckDB statements and hand-made trips with the expected values written out."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cabwise.plans import fleet
from cabwise.schemas import GREEN, YELLOW, ZONES_SCHEMA
from tests.conftest import TABLES
from tests.oracle import OracleDB, assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (fleet.peak_trips_under_way_job, fleet.PEAK_TRIPS_UNDER_WAY_SQL),
    (fleet.zone_wait_times_job, fleet.ZONE_WAIT_TIMES_SQL),
    (fleet.pickup_bursts_job, fleet.PICKUP_BURSTS_SQL),
])
def test_equals_statement(spark, data_root, folder, job, sql):
    folder = os.path.join(data_root, folder)
    assert_same_rows(job(spark, folder), OracleDB(folder, TABLES), sql)


def _at(text):
    return dt.datetime.strptime(text, "%d %H:%M").replace(year=2021)


def _trips(spark, spec, rows):
    full = []
    for start, end, pickup, dropoff in rows:
        r = dict.fromkeys(spec.trips_schema.fieldNames()) | {"PULocationID": pickup, "DOLocationID": dropoff}
        r |= {spec.pickup: start and _at(start), spec.dropoff: end and _at(end)}
        full.append(tuple(r.values()))
    return spark.createDataFrame(full, spec.trips_schema)


@pytest.fixture(scope="module")
def trips(spark):
    # Made-up trips: one of three days, one delivered twice, one that begins as another ends, and odd ones.
    yellow = [("01 23:00", "04 01:00", "1", "2"), ("02 10:00", "02 10:05", "1", "2"), ("02 10:00", "02 10:05", "1", "2"),
              ("02 10:05", "02 10:20", "2", "1"), ("03 09:00", "03 09:00", "2", "1"), ("03 09:10", None, "2", "1"), (None, "03 09:05", "2", "2")]
    return {"yellow": _trips(spark, YELLOW, yellow), "green": _trips(spark, GREEN, [("02 10:15", "02 10:30", "1", "x")])}


def test_peaks(spark, trips):
    got = {(r.service, r.day.day): (r.peak_trips, r.peak_at) for r in fleet.peak_trips_under_way(trips).collect()}
    assert got == {("yellow", 1): (1, _at("01 23:00")), ("yellow", 2): (2, _at("02 10:00")), ("green", 2): (1, _at("02 10:15"))}


def test_waits_and_bursts(spark, trips):
    zones = spark.createDataFrame([(1, "B", None, None), (2, "B", "Beta", None)], ZONES_SCHEMA)
    waits = {(r.service, r.LocationID, r.hour): (r.pickups, r.waits, r.median_wait) for r in fleet.zone_wait_times(trips, zones).collect()}
    assert waits == {("yellow", 1, 23): (1, 0, None), ("yellow", 1, 10): (2, 0, None), ("yellow", 2, 10): (1, 0, None),
                     ("yellow", 2, 9): (2, 2, (82500 + 83100) / 2), ("green", 1, 10): (1, 0, None)}
    bursts = {(r.LocationID, r.first_pickup): (r.last_pickup, r.trips) for r in fleet.pickup_bursts(trips, zones, "15 minutes").collect()}
    assert bursts == {(1, _at("01 23:00")): (_at("01 23:00"), 1), (1, _at("02 10:00")): (_at("02 10:00"), 2), (1, _at("02 10:15")): (_at("02 10:15"), 1),
                      (2, _at("02 10:05")): (_at("02 10:05"), 1), (2, _at("03 09:00")): (_at("03 09:10"), 2)}
