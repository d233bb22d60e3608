"""Reading monthly CSV files and feed documents straight from storage."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from cabwise.schemas import GREEN, YELLOW
from cabwise.session import new_work_dir
from cabwise.sinks.files import write_csv
from cabwise.sources.landed_files import read_month_csv
from cabwise.sources.tables import read_trips
from tests.oracle import as_multiset


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _gzip_folder(folder: str, name: str) -> str:
    """Concatenate the CSV parts Spark wrote into one gzipped monthly file."""
    folder = _local(folder)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    out = os.path.join(folder + "-landed", name)
    os.makedirs(os.path.dirname(out), exist_ok=True)
    header_done = False
    with gzip.open(out, "wt", encoding="utf-8", newline="") as gz:
        for p in parts:
            with open(os.path.join(folder, p), encoding="utf-8", newline="") as f:
                lines = f.read().splitlines(keepends=True)
            if not lines:
                continue
            gz.writelines(lines if not header_done else lines[1:])
            header_done = True
    return out


@pytest.mark.parametrize("spec", [YELLOW, GREEN], ids=["yellow", "green"])
def test_gzipped_month_file_reads_back_with_its_name(spark, odd_dir, spec):
    trips = read_trips(spark, odd_dir, spec)
    name = trips.select("source_file").orderBy("source_file").first().source_file
    month = trips.where(F.col("source_file") == name)
    folder = new_work_dir(spark, "test-month-csv")
    write_csv(month.select(*spec.column_names).coalesce(1), folder)
    landed = _gzip_folder(folder, name)
    back = read_month_csv(spark, landed, spec)
    assert back.columns == ["source_file"] + spec.column_names
    assert as_multiset(back.collect(), 9) == as_multiset(month.collect(), 9)


def test_bad_value_fails_the_read(spark):
    folder = _local(new_work_dir(spark, "test-bad-csv"))
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "yellow_tripdata_2021-09.csv")
    row = "1,2021-09-01 00:00:00,2021-09-01 00:10:00,1.0,1.5,1,N,1,2,1,5.0,0.0,0.5,0.0,0.0,0.3,6.3,2.5"
    with open(path, "w") as f:  # made-up file for the test: passenger count printed as 1.0
        f.write(YELLOW.header + "\n" + row + "\n")
    with pytest.raises(Exception):
        read_month_csv(spark, path, YELLOW).collect()


def test_month_file_load_is_repeatable(spark, sf001):
    from cabwise.plans import loads

    trips = read_trips(spark, sf001, YELLOW)
    name = YELLOW.file_name(2019, 10)
    folder = new_work_dir(spark, "test-month-load-file")
    write_csv(trips.where(F.col("source_file") == name).select(*YELLOW.column_names).coalesce(1), folder)
    landed = _gzip_folder(folder, name)
    target = new_work_dir(spark, "test-month-load-target")
    first = loads.load_month_files(spark, landed, YELLOW, target)
    expected = loads.month_load(trips.where(F.col("source_file") == name), YELLOW, "2019-10", new_work_dir(spark, "t2"))
    assert as_multiset(first.collect(), 9) == as_multiset(expected.collect(), 9)
    assert loads.load_month_files(spark, landed, YELLOW, target).count() == 0
