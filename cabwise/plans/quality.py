"""Feed-quality reports over the trip tables.

Each report is one scan and one small aggregation, grouped by monthly file or
by location, so a file of any size is summarised with map-side partial
aggregation and a shuffle of one row per group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.time import month_start, next_month_start
from cabwise.operators.joins import without_zone
from cabwise.plans.trip_reports import service_trip_union
from cabwise.schemas import YELLOW, ServiceSpec
from cabwise.sources.tables import read_green, read_yellow, read_zones


def trip_null_profile(trips: DataFrame) -> DataFrame:
    """Rows and NULL counts per monthly file and column (empty strings are not NULL)."""
    cols = [c for c in trips.columns if c != "source_file"]
    per_file = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(cols)]
    )
    long = per_file.select(
        "source_file",
        "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])).alias("x"),
    )
    return long.select("source_file", "x.column_name", "rows", "x.nulls")


def trip_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_null_profile(read_yellow(spark, tables_dir))


FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]


def fare_total_mismatch(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per file: rows, and rows whose total is NULL or differs from the sum of its parts."""
    parts = None
    for c in FARE_PARTS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        parts = term if parts is None else parts + term
    bad = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - parts) > F.lit(tolerance))
    return trips.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(bad, 1)).alias("mismatched"))


def fare_total_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_total_mismatch(read_yellow(spark, tables_dir))


def trip_duration_anomalies(trips: DataFrame, spec: ServiceSpec = YELLOW) -> DataFrame:
    """Per file: rows with missing times, negative, zero and over-24-hour durations."""
    pu, do = F.col(spec.pickup), F.col(spec.dropoff)
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pu.isNull() | do.isNull(), 1)).alias("null_times"),
        F.count(F.when(do < pu, 1)).alias("negative_duration"),
        F.count(F.when(do == pu, 1)).alias("zero_duration"),
        F.count(F.when(do > pu + F.expr("INTERVAL 24 HOURS"), 1)).alias("over_24h"),
    )


def trip_duration_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_anomalies(read_yellow(spark, tables_dir))


def trip_speed_outliers(trips: DataFrame, spec: ServiceSpec = YELLOW, limit_mph: float = 100.0) -> DataFrame:
    """Per file: timed trips, those faster on average than ``limit_mph``, and the top speed.

    A trip is timed when both times and the distance are present and the
    drop-off is after the pickup; its speed is distance over elapsed hours.
    """
    seconds = F.timestamp_diff("SECOND", F.col(spec.pickup), F.col(spec.dropoff))
    mph = F.when(seconds > 0, F.col("trip_distance") * F.lit(3600.0) / seconds)
    return trips.select("source_file", mph.alias("_mph")).groupBy("source_file").agg(
        F.count("_mph").alias("timed_trips"),
        F.count(F.when(F.col("_mph") > F.lit(limit_mph), 1)).alias("over_limit"),
        F.max("_mph").alias("max_mph"),
    )


def trip_speed_outliers_job(spark: SparkSession, tables_dir: str, limit_mph: float = 100.0) -> DataFrame:
    return trip_speed_outliers(read_yellow(spark, tables_dir), YELLOW, limit_mph)


def late_row_report(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Per file: pickups before, inside and after the file's own month, and NULL pickups."""
    trips = service_trip_union(yellow, green).select("source_file", "pickup_datetime")
    file_month = F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2})", 1)
    pu = F.col("pickup_datetime")
    start, end = month_start(F.col("file_month")), next_month_start(F.col("file_month"))
    return (
        trips.withColumn("file_month", file_month)
        .groupBy("source_file", "file_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when((pu >= start) & (pu < end), 1)).alias("in_month"),
            F.count(F.when(pu < start, 1)).alias("before_month"),
            F.count(F.when(pu >= end, 1)).alias("after_month"),
            F.count(F.when(pu.isNull(), 1)).alias("null_pickup"),
        )
    )


def late_row_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_row_report(read_yellow(spark, tables_dir), read_green(spark, tables_dir))


def unmatched_location_report(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per service, role and location text that matches no zone."""
    trips = service_trip_union(yellow, green)
    roles = trips.select(
        "service",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("x"),
    ).select("service", "x.role", "x.location_id")
    return without_zone(roles, zones, "location_id").groupBy("service", "role", "location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )


def unmatched_location_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_location_report(read_yellow(spark, tables_dir), read_green(spark, tables_dir), read_zones(spark, tables_dir))


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names held by two or more zone ids, with the ids ascending."""
    return (
        zones.where(F.col("Zone").isNotNull())
        .groupBy("Zone")
        .agg(F.array_sort(F.collect_list("LocationID")).alias("location_ids"), F.count(F.lit(1)).alias("ids"))
        .where(F.col("ids") >= 2)
    )


def zone_name_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_name_collisions(read_zones(spark, tables_dir))


# ---------------------------------------------------------------- approximate sizing


def approx_distance_quantiles(trips: DataFrame, spec: ServiceSpec = YELLOW, accuracy: int = 10000) -> DataFrame:
    """Per pickup month: row count and approximate 50th, 90th and 99th distance percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size), merged across tasks like any partial aggregate.
    """
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    rows = trips.where(F.col(spec.pickup).isNotNull() & F.col("trip_distance").isNotNull())
    agg = rows.groupBy(F.date_format(spec.pickup, "yyyy-MM").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("pickup_month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distance_quantiles(read_yellow(spark, tables_dir))


def approx_heavy_pickup_zones(trips: DataFrame, share: float = 0.05) -> DataFrame:
    """Pickup locations holding at least ``share`` of all trips.

    Locations are a small bounded domain, so counting them is a hash aggregate
    whose shuffle carries one row per location per task; the shares it reports
    are exact, well inside any sketch's error bound.
    """
    # The total is one number (answered from Parquet footers for a plain scan).
    total = trips.count()
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.select("PULocationID", (F.col("_n") / F.lit(max(total, 1))).alias("share_est"))
    return shares.where(F.col("PULocationID").isNotNull() & (F.col("share_est") >= F.lit(share)))


def approx_heavy_pickup_zones_job(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    return approx_heavy_pickup_zones(read_yellow(spark, tables_dir), share)


# ---------------------------------------------------------------- expected results in DuckDB SQL

TRIP_NULL_PROFILE_SQL = "WITH t AS (SELECT * FROM yellow_trips) SELECT source_file, column_name, rows, nulls FROM (" + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls FROM t GROUP BY 1"
    for c in YELLOW.column_names
) + ")"

FARE_TOTAL_MISMATCH_SQL = f"""
SELECT source_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE total_amount IS NULL OR abs(total_amount - ({" + ".join(f"coalesce({c}, 0.0)" for c in FARE_PARTS)})) > 0.005) AS mismatched
FROM yellow_trips GROUP BY 1
"""

TRIP_DURATION_ANOMALIES_SQL = """
SELECT source_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS null_times,
  COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
  COUNT(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
  COUNT(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR) AS over_24h
FROM yellow_trips GROUP BY 1
"""

TRIP_SPEED_OUTLIERS_SQL = """
WITH t AS (
  SELECT source_file,
         CASE WHEN date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
              THEN trip_distance * 3600.0 / date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) END AS mph
  FROM yellow_trips
)
SELECT source_file, COUNT(mph) AS timed_trips, COUNT(*) FILTER (WHERE mph > 100.0) AS over_limit, MAX(mph) AS max_mph
FROM t GROUP BY 1
"""

LATE_ROW_REPORT_SQL = """
WITH u AS (
  SELECT source_file, tpep_pickup_datetime AS pu FROM yellow_trips
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_trips
), m AS (
  SELECT *, regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) AS file_month FROM u
), b AS (
  SELECT *, CAST(file_month || '-01 00:00:00' AS TIMESTAMP) AS s,
         CAST(file_month || '-01 00:00:00' AS TIMESTAMP) + INTERVAL 1 MONTH AS e FROM m
)
SELECT source_file, file_month, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE pu >= s AND pu < e) AS in_month,
  COUNT(*) FILTER (WHERE pu < s) AS before_month,
  COUNT(*) FILTER (WHERE pu >= e) AS after_month,
  COUNT(*) FILTER (WHERE pu IS NULL) AS null_pickup
FROM b GROUP BY 1, 2
"""

_LOC_SQL = "CASE WHEN regexp_full_match(location_id, '[+-]?[0-9]+') THEN TRY_CAST(location_id AS BIGINT) END"
UNMATCHED_LOCATION_REPORT_SQL = f"""
WITH r AS (
  SELECT 'yellow' AS service, 'pickup' AS role, PULocationID AS location_id FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'green', 'pickup', PULocationID FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_trips
)
SELECT service, role, location_id, COUNT(*) AS trips FROM r
WHERE NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = {_LOC_SQL})
GROUP BY 1, 2, 3
"""

ZONE_NAME_COLLISIONS_SQL = """
SELECT Zone, list_sort(list(LocationID)) AS location_ids, COUNT(*) AS ids
FROM taxi_zones WHERE Zone IS NOT NULL GROUP BY Zone HAVING COUNT(*) >= 2
"""
