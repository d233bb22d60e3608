"""What later deliveries change, and how many distinct trips any range of months holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.keys import row_key
from cabwise.operators.merge import FILE, KEY
from cabwise.plans.loads import _backfill_sql, _keyed_sql, backfill, backfill_corrected
from cabwise.schemas import SERVICES, YELLOW, ServiceSpec
from cabwise.session import materialize, new_work_dir, path_exists
from cabwise.sources.tables import read_trips

# ---------------------------------------------------------------- difference of two loads


BROADCAST_KEYS = 5_000_000  # differing keys, of 8 bytes each, that are sent to every executor


def table_difference(first: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Rows that one table holds more often than the other, with ``side`` (first or latest) and ``copies``.

    Each key's rows are summed up to one number first, a hash of every column.  Only keys whose sums differ
    are compared in full, so the wide rows of all others are never shuffled.
    """
    spark, columns, sign = first.sparkSession, first.columns, F.col("_sign")
    both = first.withColumn("_sign", F.lit(1)).union(latest.select(columns).withColumn("_sign", F.lit(-1)))
    both = both.withColumn("_k", F.xxhash64(key))
    # Hashes pass over nulls, so which columns are null counts too.  Halves of a hash can be summed without overflow.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    sums = both.groupBy("_k").agg(F.sum(F.shiftright(row, 32) * sign).alias("a"), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF)) * sign).alias("b"))
    keys = materialize(sums.where("a != 0 OR b != 0").select("_k"), new_work_dir(spark, "differing-keys"))
    differing = both.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "_k", "left_semi")
    surplus = differing.groupBy(*columns).agg(F.sum("_sign").alias("_n")).where("_n != 0")
    return surplus.select(F.when(F.col("_n") > 0, "first").otherwise("latest").alias("side"), F.abs("_n").alias("copies"), *columns)


def redelivery_difference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the table of first deliveries differs from that of the latest ones, file names aside."""
    trips = read_trips(spark, tables_dir, YELLOW)
    first = backfill(trips, YELLOW, "1900-01", "2999-12", new_work_dir(spark, "first-deliveries"))
    latest = backfill_corrected(trips, YELLOW, new_work_dir(spark, "latest-deliveries"))
    return table_difference(first.drop(FILE), latest.drop(FILE), KEY)


# ---------------------------------------------------------------- distinct trips of any range of months

SKETCH_SIZE = 14  # a sketch has 2^14 registers at most: 10 kB, and an error of about 0.8 %
SKETCHES = "service string, month string, rows bigint, keys binary"


def store_key_sketches(trips: DataFrame, spec: ServiceSpec, path: str) -> DataFrame:
    """One row for each monthly file, with a sketch of its row keys, added to the table at ``path``.

    Months that are stored already are neither read nor changed.  Returns the whole table.
    """
    spark = trips.sparkSession
    rows = trips.withColumn("month", F.regexp_extract("source_file", r"_tripdata_([0-9]{4}-[0-9]{2})\.", 1))
    if path_exists(spark, path):
        stored = spark.read.schema(SKETCHES).parquet(path).where(F.col("service") == spec.name)
        known = [r.month for r in stored.select("month").collect()]
        rows = rows.where(~F.col("source_file").isin([spec.file_name(*m.split("-")) for m in known]))
    sketch = F.hll_sketch_agg(row_key(trips, spec), F.lit(SKETCH_SIZE))
    new = rows.groupBy(F.lit(spec.name).alias("service"), "month").agg(F.count(F.lit(1)).alias("rows"), sketch.alias("keys"))
    new.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(SKETCHES).parquet(path)


def distinct_trips_by_range(sketches: DataFrame) -> DataFrame:
    """Rows and estimated distinct keys of every range of months, from the stored sketches alone."""
    firsts = sketches.select("service", F.col("month").alias("first_month"))
    lasts = sketches.select("service", F.col("month").alias("last_month"))
    ranges = firsts.join(lasts, "service").where("first_month <= last_month")
    inside = ranges.join(sketches, "service").where("month BETWEEN first_month AND last_month")
    return inside.groupBy("service", "first_month", "last_month").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys_est"))


def stored_key_sketches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "key-sketches")
    for name, spec in SERVICES.items():
        sketches = store_key_sketches(read_trips(spark, tables_dir, spec), spec, path)
    return distinct_trips_by_range(sketches)


# ---------------------------------------------------------------- expected results in DuckDB SQL

_COLUMNS = ", ".join(["unique_row_id", *YELLOW.column_names])

REDELIVERY_DIFFERENCE_SQL = f"""
WITH k AS ({_keyed_sql(YELLOW)}),
l AS (SELECT *, max(source_file) OVER (PARTITION BY unique_row_id) AS last_file FROM k),
latest AS (SELECT DISTINCT {_COLUMNS} FROM l WHERE source_file = last_file),
n AS (SELECT {_COLUMNS}, sum(sign) AS n FROM (SELECT {_COLUMNS}, 1 AS sign FROM ({_backfill_sql(YELLOW)})
      UNION ALL SELECT {_COLUMNS}, -1 FROM latest) GROUP BY ALL)
SELECT CASE WHEN n > 0 THEN 'first' ELSE 'latest' END AS side, CAST(abs(n) AS BIGINT) AS copies, {_COLUMNS} FROM n WHERE n <> 0
"""
