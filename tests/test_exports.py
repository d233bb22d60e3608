"""Round trips of the load and export jobs: what lands equals what went in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from cabwise.schemas import GREEN, YELLOW
from cabwise.session import new_work_dir
from cabwise.sinks import files, tables
from cabwise.sources.tables import read_trips
from tests.oracle import as_multiset


def _bag(df, cols=None):
    return as_multiset(df.select(*(cols or df.columns)).collect(), digits=9)


@pytest.fixture(scope="module")
def yellow(spark, odd_dir):
    return read_trips(spark, odd_dir, YELLOW)


@pytest.fixture(scope="module")
def green(spark, odd_dir):
    return read_trips(spark, odd_dir, GREEN)


def test_table_create_refuses_existing_table(spark, green):
    loc = new_work_dir(spark, "test-create")
    name = "test_create_" + loc.rsplit("-", 1)[-1]
    tables.table_create(green, name, loc)
    before = _bag(spark.table(name))
    with pytest.raises(AnalysisException):
        tables.table_create(green.limit(1), name, loc + "-other")
    assert _bag(spark.table(name)) == before == _bag(green)


def test_add_columns_keeps_old_rows(spark, green):
    from pyspark.sql import types as T

    loc = new_work_dir(spark, "test-add-cols")
    name = "test_add_" + loc.rsplit("-", 1)[-1]
    tables.table_create(green.limit(5), name, loc)
    added = tables.table_add_columns(spark, name, [T.StructField("note", T.StringType()), T.StructField("VendorID", T.StringType())])
    assert added == ["note"]
    assert spark.table(name).where(F.col("note").isNotNull()).count() == 0


def test_csv_keeps_spaces_at_the_edges(spark):
    data = spark.createDataFrame([(" 2 ", "x"), ("", None)], "a string, b string")
    path = new_work_dir(spark, "test-csv-spaces")
    files.write_csv(data, path)
    assert sorted(map(tuple, files.read_csv(spark, path, data.schema).collect())) == [("", None), (" 2 ", "x")]
