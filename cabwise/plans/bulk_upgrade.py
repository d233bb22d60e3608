"""Bring a table that was filled in bulk under the repeatable monthly loads.

The table gets the row key and file name columns, filled for the rows that it has.  The filled rows are
written beside the old ones and the table is switched over in one step, so readers see all of them or none.
Later months are then merged insert-only.  All copies of a key land in one file; if a merge stops halfway,
a key is therefore there with all its copies or not at all, and repeating the job completes the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.keys import row_key
from cabwise.operators.merge import FILE, KEY, earliest_file_rows
from cabwise.plans.loads import _keyed_sql
from cabwise.schemas import YELLOW, ServiceSpec
from cabwise.session import new_work_dir, version_name
from cabwise.sinks import tables
from cabwise.sources.tables import read_trips


def _keyed(trips: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Trips with their source file first, and the key and file name last."""
    name = F.regexp_replace("source_file", r"\.gz$", "")
    return trips.select("source_file", *spec.column_names, row_key(trips, spec).alias(KEY), name.alias(FILE))


def add_row_keys(spark: SparkSession, name: str, spec: ServiceSpec, location: str) -> bool:
    """Add and fill the key columns of table ``name``; False if it has them for every row already.

    The new version is written under ``location``; the old version's files stay where they are.
    """
    tables.table_add_columns(spark, name, spec.keyed_schema.fields[:2])
    if spark.table(name).where(F.col(KEY).isNull()).isEmpty():
        return False
    version = f"{location.rstrip('/')}/{version_name()}"
    _keyed(spark.table(name), spec).write.parquet(version)
    tables.table_switch(spark, name, version)
    return True


def merge_later_files(trips: DataFrame, name: str, spec: ServiceSpec, after: str) -> None:
    """Append the rows of files named after ``after`` whose key neither the table nor an earlier file has."""
    later = _keyed(trips.where(F.col("source_file") > after), spec)
    new = earliest_file_rows(later).join(trips.sparkSession.table(name).select(KEY), KEY, "left_anti")
    new = new.repartition(KEY)
    if not new.isEmpty():
        tables.table_append(new, name)


def upgrade_bulk_table(trips: DataFrame, name: str, spec: ServiceSpec, month: str, location: str) -> DataFrame:
    """The table ``name``, which holds the files up to ``month``, with row keys and all later files merged.

    Running it again changes nothing.
    """
    add_row_keys(trips.sparkSession, name, spec, location)
    year, mon = (int(x) for x in month.split("-"))
    merge_later_files(trips, name, spec, spec.file_name(year, mon))
    return trips.sparkSession.table(name)


def bulk_table_monthly_upgrade_job(spark: SparkSession, tables_dir: str, month: str = "2019-12") -> DataFrame:
    location, name = new_work_dir(spark, "bulk-upgrade"), f"yellow_bulk_{uuid.uuid4().hex[:10]}"
    trips = read_trips(spark, tables_dir, YELLOW)
    year, mon = (int(x) for x in month.split("-"))
    tables.table_create(trips.where(F.col("source_file") <= YELLOW.file_name(year, mon)), name, f"{location}/bulk")
    return upgrade_bulk_table(trips, name, YELLOW, month, location)


BULK_TABLE_MONTHLY_UPGRADE_SQL = f"""
WITH k AS ({_keyed_sql(YELLOW)}),
f AS (SELECT *, min(source_file) OVER (PARTITION BY unique_row_id) AS first_file FROM k)
SELECT source_file, {", ".join(YELLOW.column_names)}, unique_row_id, filename FROM f
WHERE source_file <= 'yellow_tripdata_2019-12.csv.gz' OR source_file = first_file
"""
