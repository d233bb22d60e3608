"""File sinks and their matching readers.

CSV is written with a header, no index column, ``""`` for a quote inside a
field, empty unquoted fields for NULL and ``""`` for the empty string.  The
reader uses a NULL marker that never occurs in data, so an empty quoted field
reads back as the empty string while an empty unquoted field reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
_NULL_MARKER = "\u0000null\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any RFC 4180 file with a header) with a fixed schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("nullValue", _NULL_MARKER)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .csv(path)
    )


def write_lake(df: DataFrame, path: str, partition_column: str, mode: str = "errorifexists") -> None:
    """Parquet files under one folder per value of ``partition_column`` (NULL has its own folder).

    Rows are rebalanced by the partition column first, so each folder gets a
    few files of the advisory size rather than one small file per task.
    """
    df.hint("rebalance", partition_column).write.mode(mode).partitionBy(partition_column).parquet(path)
