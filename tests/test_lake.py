"""The lake of monthly loads: appended once, compacted without losing a row, readable after a stop."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabwise.session import new_work_dir
from cabwise.sinks import lake as lakes

SCHEMA = "source_file string, n long, note string, month string"


@pytest.fixture
def rows(spark):
    # Made-up rows: five loads with repeats, late rows, and rows without a month or a load name.
    many = spark.range(6_000).select(
        F.concat(F.lit("load "), F.col("id") % 5).alias("source_file"), (F.col("id") % 2_000).alias("n"),
        F.sha2(F.col("id").cast("string"), 256).alias("note"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("2019-0"), 1 + F.col("id") % 3)).alias("month"))
    return many.union(spark.createDataFrame([(None, 1, None, "2020-01"), (None, 1, None, "2020-01")], SCHEMA))


def new_lake(spark, rows):
    return lakes.Lake(spark, new_work_dir(spark, "lake"), rows.schema, "month")


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_small_files_become_one(spark, rows):
    lake = new_lake(spark, rows)
    lake.append(rows, "source_file")
    lake.append(rows, "source_file")  # repeats nothing
    assert counted(lake.read()) == counted(rows)
    report = {r.month: tuple(r)[1:] for r in lake.compact().collect()}
    assert report == {None: (858, 5, 1), "2019-01": (1714, 5, 1), "2019-02": (1714, 5, 1), "2019-03": (1714, 5, 1), "2020-01": (2, 1, 1)}
    assert counted(lake.read()) == counted(rows)
    versions = lake._versions()
    assert {(r.files_before, r.files_after) for r in lake.compact().collect()} == {(1, 1)}
    assert lake._versions() == versions


def test_large_partitions_get_files_of_the_wanted_size(spark, rows):
    lake, target = new_lake(spark, rows), 60_000
    lake.append(rows, "source_file")
    lake.compact(target)
    files = lake._files().collect()
    for month in {f.month for f in files}:
        sizes = [f.bytes for f in files if f.month == month]
        assert len(sizes) == 1 or sum(sizes) / len(sizes) >= target / 4
        assert max(sizes) <= 2 * target
    assert len(files) > 5
    assert counted(lake.read()) == counted(rows)


def test_a_stop_before_the_new_version_leaves_every_row_once(spark, rows, monkeypatch):
    lake = new_lake(spark, rows)
    lake.append(rows, "source_file")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(lakes, "write_text", stop)
        with pytest.raises(InterruptedError):
            lake.compact()
    assert counted(lake.read()) == counted(rows)
    lake.compact()
    assert counted(lake.read()) == counted(rows)


def test_empty_lake(spark, rows):
    lake = new_lake(spark, rows)
    lake.append(rows.limit(0), "source_file")
    assert lake.read().collect() == [] and lake.compact().collect() == []
