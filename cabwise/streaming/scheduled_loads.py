"""Scheduled monthly loads: each file of either service is merged as it lands, and every load is logged.

The log of landed files is read as a stream, so arrivals are taken in the order in which the lander
recorded them; modification times play no part.  A service's files are merged one at a time, each against
all that came before, while the services run side by side.  A file whose data has a bad line is logged as
failed, adds no row, and holds up nothing.

A stop may come at any point.  A merge counts once its mark stands in the table, and the mark names the
file.  After a restart, files with a log entry are skipped, and a file that has its mark but no entry gets
the entry without being merged again.

A landed file is ``<landing>/<file name>`` (CSV as delivered, gzipped or not) or, if another tool has
converted it, ``<landing>/<file name without .csv.gz>.parquet``.  A listed file with neither has no rows.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.keys import with_row_key
from cabwise.operators.merge import KEY_MONTH, committed_loads, key_month, merge_insert_only, read_target
from cabwise.plans.csv_loads import keyed_rows
from cabwise.schemas import SERVICES, ServiceSpec, service_of_file
from cabwise.session import new_work_dir, path_exists, write_text
from cabwise.sources import csv_text
from cabwise.sources.tables import LANDED_FILES_SCHEMA

LOAD_LOG = "file_name string, service string, status string, delivered bigint, appended bigint, ignored bigint"


def _checked_lines(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """The data lines of a CSV file with their verdicts.

    A gzipped file is read by one task, which only numbers the lines and deals them out to all others.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.lit(file_name).alias("file_name"), (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line"))
    return csv_text.classify_lines(lines.repartition(spark.sparkContext.defaultParallelism), new_work_dir(spark, "landed-csv"))


def load_landed_file(spark: SparkSession, landing: str, file_name: str, target: str) -> dict:
    """Merge one landed file into the table at ``target``, unless it has been; returns its log entry."""
    spec = service_of_file(file_name)
    entry = {"file_name": file_name, "service": spec.name, "status": "loaded", "delivered": 0, "appended": 0, "ignored": 0}
    delivered, converted = f"{landing}/{file_name}", f"{landing}/{file_name.removesuffix('.gz').removesuffix('.csv')}.parquet"
    if path_exists(spark, delivered):
        checked = _checked_lines(spark, delivered, file_name)
        n, bad = checked.agg(F.count(F.lit(1)), F.count("reason")).first()
        if bad:
            return entry | {"status": "failed", "delivered": n}
        rows = keyed_rows(checked, spec)
    elif path_exists(spark, converted):
        stored = spark.read.schema(spec.trips_schema).parquet(converted)
        rows = with_row_key(stored.withColumn("source_file", F.lit(file_name)), spec)
    else:
        return entry
    months = {r[0]: r["count"] for r in rows.groupBy(key_month(spec).alias(KEY_MONTH)).count().collect()}
    if not months:
        return entry
    done = [load for load in committed_loads(spark, target) if load.startswith(f"{file_name}~")]
    added = read_target(spark, target, spec, done[0]) if done else merge_insert_only(rows, target, spec, months=set(months), name=file_name)
    n, appended = sum(months.values()), added.count()
    return entry | {"delivered": n, "appended": appended, "ignored": n - appended}


def load_arrivals(spark: SparkSession, arrivals: str, landing: str, work: str, available_now: bool = True) -> DataFrame:
    """Load every file that the log of landed files at ``arrivals`` lists, now or (if not ``available_now``) from now on.

    ``work`` holds the tables (one folder for each service), the load log and the stream's progress; a later
    call with the same folders goes on where this one stopped.  Returns the load log.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # One row for each monthly file that landed since the last batch.
        names = [r.file_name for r in batch.orderBy("landed_at", "file_name").select("file_name").collect()]

        def load_service(name: str) -> None:
            for file_name in names:
                entry = f"{work}/log/{file_name}.json"
                if file_name.startswith(f"{name}_") and not path_exists(session, entry):
                    write_text(session, entry, json.dumps(load_landed_file(session, landing, file_name, f"{work}/{name}")))

        with ThreadPoolExecutor(len(SERVICES)) as pool:
            list(pool.map(load_service, SERVICES))

    stream = spark.readStream.schema(LANDED_FILES_SCHEMA).option("maxFileAge", "36500d").parquet(arrivals)
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{work}/progress")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return read_load_log(spark, work)


def read_load_log(spark: SparkSession, work: str) -> DataFrame:
    """What each load did: one row for each file, loaded or failed."""
    if not path_exists(spark, f"{work}/log"):
        return spark.createDataFrame([], LOAD_LOG)
    return spark.read.schema(LOAD_LOG).json(f"{work}/log")


def loaded_trips(spark: SparkSession, work: str, spec: ServiceSpec) -> DataFrame:
    """A service's table, as the loads have left it."""
    return read_target(spark, f"{work}/{spec.name}", spec)
