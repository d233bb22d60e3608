"""Streams of arriving trip files and feed pages.

Files landing in a folder are read with Spark's file source.  Its checkpoint
records which files were processed, so a restarted stream skips them and
picks up the rest.  ``maxFileAge`` is set far out, so a file that lands late
with an old modification time is still read.  No watermark is used: a month
can be re-delivered or back-filled years later, so state is never dropped.

``daily_zone_revenue_stream``, ``file_audit_stream`` and
``brand_average_stream`` keep running aggregates in the state store and
write their (small) full result as a new version after every micro-batch.
Merging arriving files is the work of ``scheduled_loads``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabwise.functions.money import exact_sum
from cabwise.operators.joins import with_zone
from cabwise.plans.product_reports import brand_average_from_sums, brand_price_sums
from cabwise.schemas import ServiceSpec
from cabwise.sources import product_feed as pf
from cabwise.session import latest_version, write_version
from cabwise.sources.tables import PRODUCT_DOCS_SCHEMA

NO_AGE_LIMIT = "36500d"


def read_landing(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land in ``landing``, oldest first, whatever their age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(agg: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep a running aggregate, its full result handed to ``sink`` after every micro-batch.

    Each part of the state costs a task and several small files in every micro-batch, however few rows
    arrive.  The state is small, so it gets no more parts than there are cores.
    """
    conf, parts = agg.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(parts)
    writer = agg.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    conf.set(parts, min(int(usual), agg.sparkSession.sparkContext.defaultParallelism))
    try:  # a stream keeps the settings that it started with
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        conf.set(parts, usual)
    if available_now:
        query.awaitTermination()
    return query


def _versioned_result(path: str, finish=None):
    """A ``foreachBatch`` sink that writes each micro-batch's full result as a new version.

    Nothing is overwritten: a batch re-run after a restart writes another
    complete version, and readers take the newest complete one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        write_version(out, path, f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return write


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by a streaming aggregate."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no complete result under {path}")
    return spark.read.parquet(latest)


def daily_zone_revenue_stream(
    spark: SparkSession, landing: str, spec: ServiceSpec, zones: DataFrame, checkpoint: str, output: str,
    available_now: bool = True,
) -> DataFrame:
    """Trips and revenue per pickup day and zone name, updated with every file that arrives."""
    trips = read_landing(spark, landing, spec.trips_schema, max_files_per_trigger=1).where(F.col(spec.pickup).isNotNull())
    named = with_zone(trips.select(spec.pickup, "PULocationID", "total_amount"), zones, "PULocationID", {"Zone": "Zone"})
    agg = named.groupBy(F.to_date(spec.pickup).alias("pickup_day"), "Zone").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("total_revenue")
    )
    _run(agg, _versioned_result(output), checkpoint, available_now)
    return read_result(spark, output)


def file_audit_stream(
    spark: SparkSession, sources: list[tuple[str, ServiceSpec]], checkpoint: str, output: str, available_now: bool = True
) -> DataFrame:
    """Rows and pickup span per arriving file, over the landing folders of several services."""
    streams = [
        read_landing(spark, landing, spec.trips_schema).select("source_file", F.col(spec.pickup).alias("pickup"))
        for landing, spec in sources
    ]
    trips = streams[0]
    for s in streams[1:]:
        trips = trips.unionByName(s)
    agg = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("pickup").alias("first_pickup"), F.max("pickup").alias("last_pickup")
    )
    _run(agg, _versioned_result(output), checkpoint, available_now)
    return read_result(spark, output)


def brand_average_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str, available_now: bool = True
) -> DataFrame:
    """Mean price per brand over every feed page landed so far; unusable pages add nothing."""
    pages = read_landing(spark, landing, PRODUCT_DOCS_SCHEMA)
    sums = brand_price_sums(pf.records(pages))
    _run(sums, _versioned_result(output, brand_average_from_sums), checkpoint, available_now)
    return read_result(spark, output)
