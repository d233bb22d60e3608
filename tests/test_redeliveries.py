"""Differences of loads, stored key sketches, monthly summaries and overdue files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cabwise.plans import redeliveries as rd
from cabwise.plans import report_pack
from cabwise.schemas import YELLOW
from cabwise.session import new_work_dir
from cabwise.sources.tables import LANDED_FILES_SCHEMA, read_trips
from cabwise.streaming.overdue_files import report_overdue_files
from tests.conftest import TABLES
from tests.oracle import OracleDB, as_multiset, assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (rd.redelivery_difference_job, rd.REDELIVERY_DIFFERENCE_SQL),
    (report_pack.monthly_report_pack_job, report_pack.MONTHLY_REPORT_PACK_SQL),
])
def test_equals_statement(spark, data_root, folder, job, sql):
    folder = os.path.join(data_root, folder)
    assert_same_rows(job(spark, folder), OracleDB(folder, TABLES), sql)


def test_difference_equals_except_all_in_both_directions(spark):
    schema = "k string, a int, b double"
    first = spark.createDataFrame([("x", 1, None), ("x", 1, None), ("y", 2, 1.0), (None, 3, 1.0), ("z", 1, 1.0), ("w", 1, 1.0), ("w", 2, 1.0)], schema)
    latest = spark.createDataFrame([("x", 1, None), ("y", 2, 2.0), (None, 3, 1.0), ("v", None, None), ("w", 2, 1.0), ("w", 1, 1.0)], schema)
    got = {(r.side, r.copies, r.k, r.a, r.b) for r in rd.table_difference(first, latest, "k").collect()}
    want = {("first", 1, *r) for r in first.exceptAll(latest).collect()} | {("latest", 1, *r) for r in latest.exceptAll(first).collect()}
    assert got == want and len(got) == 5


def test_difference_sees_a_value_that_moved_to_another_column(spark):
    first, latest = (spark.createDataFrame([row], "k string, a int, b int") for row in (("x", 5, None), ("x", None, 5)))
    got = {tuple(r) for r in rd.table_difference(first, latest, "k").collect()}
    assert got == {("first", 1, "x", 5, None), ("latest", 1, "x", None, 5)}


def test_sketches_answer_every_range_and_are_stored_once(spark, sf01):
    trips, path = read_trips(spark, sf01, YELLOW), new_work_dir(spark, "test-sketches")
    rd.store_key_sketches(trips.where("source_file < 'yellow_tripdata_2019-04'"), YELLOW, path)
    early = {tuple(r) for r in rd.distinct_trips_by_range(spark.read.parquet(path)).collect()}
    sketches = rd.store_key_sketches(trips, YELLOW, path)
    got = {tuple(r) for r in rd.distinct_trips_by_range(sketches).collect()}
    assert sketches.count() == 24 and len(early) == 6 and early < got
    exact = OracleDB(sf01, TABLES).rows(f"""
        WITH k AS (SELECT source_file[17:23] AS month, unique_row_id AS key FROM ({rd._keyed_sql(YELLOW)})), m AS (SELECT DISTINCT month FROM k)
        SELECT a.month, b.month, count(*), count(DISTINCT key) FROM m a JOIN m b ON a.month <= b.month JOIN k ON k.month BETWEEN a.month AND b.month GROUP BY 1, 2""")[1]
    estimates = {r[1:3]: r[3:] for r in got}
    assert len(estimates) == len(exact) == 300
    for first, last, rows, distinct in exact:
        assert estimates[first, last][0] == rows and abs(estimates[first, last][1] - distinct) <= 0.05 * distinct


def test_overdue_files_are_reported_once(spark):
    def at(text):
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")

    # Made-up landings.  Yellow is due on the 3rd at 10:00, green an hour earlier; modification times say nothing.
    landings = [("yellow_tripdata_2019-01.csv.gz", "2019-02-03 10:00"), ("green_tripdata_2019-01.csv.gz", "2019-02-03 10:00"),
                ("green_tripdata_2019-03.csv.gz", "2019-02-20 00:00"), ("yellow_tripdata_2019-03.csv.gz", "2019-04-03 10:00"),
                ("yellow_tripdata_2019-02.csv.gz", "2019-04-03 10:01")]
    want = {("green", "2019-01", at("2019-02-03 09:00")), ("yellow", "2019-02", at("2019-03-03 10:00")), ("green", "2019-02", at("2019-03-03 09:00"))}
    whole, steps = new_work_dir(spark, "test-overdue"), new_work_dir(spark, "test-overdue")
    rows = [(name, name.split("_")[0], at(when), at("2000-01-01 00:00")) for name, when in landings]
    spark.createDataFrame(rows[::-1], LANDED_FILES_SCHEMA).write.parquet(f"{whole}/log")
    assert as_multiset(report_overdue_files(spark, f"{whole}/log", whole).collect()) == as_multiset(want)
    for part in (rows[:2], rows[2:4], [], rows[4:]):
        spark.createDataFrame(part, LANDED_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{steps}/log")
        got = report_overdue_files(spark, f"{steps}/log", steps)
    assert as_multiset(got.collect()) == as_multiset(want)
