"""Readers for the stored trip, zone, file-log and feed tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers pass an
explicit schema, so a scan never samples files to infer one and timestamps are
read as wall-clock ``timestamp_ntz`` values whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabwise.schemas import GREEN, YELLOW, ZONES_SCHEMA, ServiceSpec

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("modified_at", T.TimestampNTZType(), True),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

PRODUCT_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), True),
        T.StructField("request_uri", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_trips(spark: SparkSession, folder: str, spec: ServiceSpec) -> DataFrame:
    """``yellow_trips`` or ``green_trips``: ``source_file`` then the layout."""
    return read_table(spark, folder, f"{spec.name}_trips", spec.trips_schema)


def read_yellow(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, folder, YELLOW)


def read_green(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, folder, GREEN)


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones", ZONES_SCHEMA)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files", LANDED_FILES_SCHEMA)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_csv_lines", CSV_LINES_SCHEMA)


def read_product_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_docs", PRODUCT_DOCS_SCHEMA)
