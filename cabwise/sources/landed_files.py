"""Readers for monthly files and feed documents as they land on storage.

* ``read_month_csv``: gzipped (or plain) CSV monthly files, header skipped,
  fields bound by position to the service layout, any bad value failing the
  read, an empty field NULL and a quoted empty field the empty string; each row carries the name of the file it came from (``source_file``),
  taken from the scan's file metadata.  Gzip files are not splittable, so a
  folder of monthly files is read in parallel by file.
* ``read_feed_documents``: one JSON document per file, read whole, in the
  shape of the stored feed pages so ``product_feed.records`` applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.schemas import ServiceSpec

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
_NULL_MARKER = "\u0000null\u0000"


def read_month_csv(spark: SparkSession, paths: str | list[str], spec: ServiceSpec) -> DataFrame:
    """Trip rows of monthly CSV files in ``spec``'s layout, with ``source_file`` first."""
    df = (
        spark.read.schema(spec.layout_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", _NULL_MARKER)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .csv(paths)
    )
    return df.select(F.col("_metadata.file_name").alias("source_file"), *spec.column_names)


def read_feed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Feed documents, one per file: ``doc_id`` (hash of the path), ``request_uri``, ``fetched_at``, ``body``."""
    docs = spark.read.option("wholetext", True).text(path)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_path").alias("request_uri"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )
