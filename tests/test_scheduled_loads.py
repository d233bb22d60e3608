"""Scheduled loads of landed files: what each load did, stops at the worst moments, late and failed files."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException

from cabwise.schemas import GREEN, YELLOW
from cabwise.session import new_work_dir
from cabwise.sources.tables import LANDED_FILES_SCHEMA
from cabwise.streaming import scheduled_loads as sl

DAY = dt.datetime(2021, 2, 1)


def _line(vendor, minute, count="1"):
    return f"{vendor},2021-01-05 10:{minute:02d}:00,2021-01-05 11:00:00,{count},1.5,1,N,1,2,1,5.0,0.0,0.5,0.0,0.0,0.3,6.3,2.5"


# Made-up files for the test, in order of arrival; modification times run the other way.
YELLOW_FILES = [
    ("yellow_tripdata_2021-01.csv.gz", [_line(1, 1), _line(1, 1), _line(1, 2)], ("loaded", 3, 3, 0)),
    ("yellow_tripdata_2021-03.csv.gz", [_line(1, 2), _line(1, 3), ""], ("loaded", 2, 1, 1)),
    ("yellow_tripdata_2021-04.csv.gz", [_line(1, 8), _line(1, 9, "1.0")], ("failed", 2, 0, 0)),
    ("yellow_tripdata_2021-05.csv.gz", None, ("loaded", 0, 0, 0)),
    ("yellow_tripdata_2021-06.csv.gz", [], ("loaded", 0, 0, 0)),
    ("yellow_tripdata_2021-02.csv.gz", [_line(1, 3), _line(1, 8), _line(1, 8)], ("loaded", 3, 2, 1)),
]


def _land(spark, landing, log, files, first):
    local = landing.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    rows = []
    for k, (name, lines, _) in enumerate(files, first):
        if lines is not None:
            with gzip.open(f"{local}/{name}", "wt", newline="") as out:
                out.write("\r\n".join([YELLOW.header, *lines]) + "\r\n")
        rows.append((name, "yellow", DAY + dt.timedelta(days=k), DAY - dt.timedelta(days=k)))
    spark.createDataFrame(rows, LANDED_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def _check(spark, log, work):
    assert {r.file_name: (r.status, r.delivered, r.appended, r.ignored) for r in log.collect()} == {n: want for n, _, want in YELLOW_FILES}
    assert log.count() == len(YELLOW_FILES)
    minutes = sorted(r.tpep_pickup_datetime.minute for r in sl.loaded_trips(spark, work, YELLOW).collect())
    assert minutes == [1, 1, 2, 3, 8, 8]


@pytest.mark.parametrize("stop", ["between files", "before the log entry"])
def test_a_stop_changes_neither_log_nor_table(spark, monkeypatch, stop):
    work = new_work_dir(spark, "test-scheduled")
    landing, arrivals = f"{work}/landing", f"{work}/arrivals"
    _land(spark, landing, arrivals, YELLOW_FILES[:4], 0)
    write = sl.write_text

    def failing(session, path, text):
        if "2021-03" in path:
            if stop == "between files":
                write(session, path, text)
            raise OSError("stopped for the test")
        write(session, path, text)

    monkeypatch.setattr(sl, "write_text", failing)
    with pytest.raises(StreamingQueryException):
        sl.load_arrivals(spark, arrivals, landing, work)
    assert sl.read_load_log(spark, work).count() == (2 if stop == "between files" else 1)
    monkeypatch.setattr(sl, "write_text", write)
    sl.load_arrivals(spark, arrivals, landing, work)
    _land(spark, landing, arrivals, YELLOW_FILES[4:], 4)
    _check(spark, sl.load_arrivals(spark, arrivals, landing, work), work)
    _check(spark, sl.load_arrivals(spark, arrivals, landing, work), work)


def test_nothing_landed(spark):
    work = new_work_dir(spark, "test-scheduled")
    _land(spark, f"{work}/landing", f"{work}/arrivals", [], 0)
    assert sl.load_arrivals(spark, f"{work}/arrivals", f"{work}/landing", work).collect() == []
    assert sl.loaded_trips(spark, work, GREEN).collect() == []
