"""Trip reports: distance bands, longest trips, zone revenue and tips.

All aggregates are single-pass ``groupBy`` plans with map-side partial
aggregation, so a hot key (one pickup zone holds about a tenth of the trips)
is combined inside each task before any shuffle.  Zone names come from a
broadcast of the checked-small zone lookup.  Money is summed exactly as
decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.functions.money import exact_avg, exact_sum
from cabwise.functions.time import month_key
from cabwise.operators.filters import date_between, in_time_range, on_date
from cabwise.operators.joins import with_zone
from cabwise.operators.ranking import top_k
from cabwise.schemas import GREEN, YELLOW, ServiceSpec
from cabwise.sources.tables import read_green, read_yellow, read_zones

OCTOBER_2019 = ("2019-10-01 00:00:00", "2019-11-01 00:00:00")

# Distance bands closed on the right, in miles: (column, lower bound, upper bound).
DISTANCE_BANDS = [
    ("up_to_1_mile", None, 1),
    ("between_1_and_3_miles", 1, 3),
    ("between_3_and_7_miles", 3, 7),
    ("between_7_and_10_miles", 7, 10),
    ("over_10_miles", 10, None),
]


def _band_flag(distance: str, lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(distance) > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(distance) <= F.lit(hi))
    return F.when(cond, 1).otherwise(0)


def band_sums(distance: str = "trip_distance"):
    """``SUM(CASE ...)`` per band: NULL over no rows, 0 for an empty band."""
    return [F.sum(_band_flag(distance, lo, hi)).cast("long").alias(name) for name, lo, hi in DISTANCE_BANDS]


def band_counts(distance: str = "trip_distance"):
    """Band counts that are 0, never NULL, when a group has no rows in a band."""
    return [F.count(F.when(_band_flag(distance, lo, hi) == 1, 1)).alias(name) for name, lo, hi in DISTANCE_BANDS]


# ---------------------------------------------------------------- month reports


def distance_bucket_counts(trips: DataFrame, start=OCTOBER_2019[0], end=OCTOBER_2019[1], spec: ServiceSpec = GREEN) -> DataFrame:
    """One row of trip counts per distance band for pickups in ``[start, end)``."""
    return trips.where(in_time_range(spec.pickup, start, end)).agg(*band_sums())


def distance_bucket_counts_job(spark: SparkSession, tables_dir: str, start=OCTOBER_2019[0], end=OCTOBER_2019[1]) -> DataFrame:
    return distance_bucket_counts(read_green(spark, tables_dir), start, end)


def longest_trip_day(trips: DataFrame, start=OCTOBER_2019[0], end=OCTOBER_2019[1], spec: ServiceSpec = GREEN) -> DataFrame:
    """The pickup day with the longest single trip; a day of only NULL distances ranks first."""
    days = (
        trips.where(in_time_range(spec.pickup, start, end))
        .groupBy(F.to_date(spec.pickup).alias("pickup_day"))
        .agg(F.max("trip_distance").alias("max_distance"))
    )
    return top_k(days, [F.desc_nulls_first("max_distance"), F.asc("pickup_day")], 1)


def longest_trip_day_job(spark: SparkSession, tables_dir: str, start=OCTOBER_2019[0], end=OCTOBER_2019[1]) -> DataFrame:
    return longest_trip_day(read_green(spark, tables_dir), start, end)


def pickup_zone_revenue(
    trips: DataFrame, zones: DataFrame, day="2019-10-18", threshold: float = 13000, spec: ServiceSpec = GREEN
) -> DataFrame:
    """Pickup zones (by name) whose revenue on ``day`` is strictly above ``threshold``."""
    on_day = trips.where(on_date(spec.pickup, day)).select("PULocationID", "total_amount")
    named = with_zone(on_day, zones, "PULocationID", {"Zone": "Zone"})
    totals = named.groupBy("Zone").agg(exact_sum(F.col("total_amount")).alias("total_revenue"))
    return totals.where(F.col("total_revenue") > F.lit(threshold))


def pickup_zone_revenue_job(spark: SparkSession, tables_dir: str, day="2019-10-18", threshold: float = 13000) -> DataFrame:
    return pickup_zone_revenue(read_green(spark, tables_dir), read_zones(spark, tables_dir), day, threshold)


def largest_tip_dropoff_zone(
    trips: DataFrame,
    zones: DataFrame,
    zone: str | None = None,
    first="2019-10-01",
    last="2019-10-31",
    spec: ServiceSpec = GREEN,
    default_location: int = 74,
) -> DataFrame:
    """The drop-off zone with the largest single tip among trips picked up in ``zone``.

    ``zone`` defaults to the name of zone ``default_location``.  A NULL largest tip
    ranks first; ties go to the smallest drop-off zone name.
    """
    rows = trips.where(date_between(spec.pickup, first, last)).select("PULocationID", "DOLocationID", "tip_amount")
    rows = with_zone(rows, zones, "PULocationID", {"Zone": "pickup_zone"})
    if zone is None:
        wanted = zones.where(F.col("LocationID") == F.lit(default_location)).select(F.col("Zone").alias("_wanted"))
    else:
        wanted = rows.sparkSession.createDataFrame([(zone,)], "_wanted string")
    # One zone name at most (zone ids are unique), so broadcasting it is always small.
    rows = rows.join(F.broadcast(wanted), F.col("pickup_zone") == F.col("_wanted"), "left_semi")
    rows = with_zone(rows, zones, "DOLocationID", {"Zone": "dropoff_zone"})
    groups = rows.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return top_k(groups, [F.desc_nulls_first("max_tip"), F.asc_nulls_first("dropoff_zone")], 1)


def largest_tip_dropoff_zone_job(spark: SparkSession, tables_dir: str, zone: str | None = None, first="2019-10-01", last="2019-10-31") -> DataFrame:
    return largest_tip_dropoff_zone(read_green(spark, tables_dir), read_zones(spark, tables_dir), zone, first, last)


def short_trip_count(trips: DataFrame, start=None, end=None, spec: ServiceSpec = GREEN) -> DataFrame:
    """Number of trips of at most one mile (zero and negative distances included)."""
    return trips.where(in_time_range(spec.pickup, start, end)).agg(
        F.count(F.when(F.col("trip_distance") <= 1, 1)).alias("trips")
    )


def short_trip_count_job(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return short_trip_count(read_green(spark, tables_dir), start, end)


# ---------------------------------------------------------------- whole-history reports


def monthly_distance_buckets(trips: DataFrame, spec: ServiceSpec = GREEN) -> DataFrame:
    """Distance band counts for every pickup month."""
    return (
        trips.where(F.col(spec.pickup).isNotNull())
        .groupBy(month_key(F.col(spec.pickup)).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"), *band_counts())
    )


def monthly_distance_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_distance_buckets(read_green(spark, tables_dir))


def daily_longest_trip(trips: DataFrame, spec: ServiceSpec = GREEN) -> DataFrame:
    """Trips and the longest distance for every pickup day."""
    return (
        trips.where(F.col(spec.pickup).isNotNull())
        .groupBy(F.to_date(spec.pickup).alias("pickup_day"))
        .agg(F.count(F.lit(1)).alias("trips"), F.max("trip_distance").alias("max_distance"))
    )


def daily_longest_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_longest_trip(read_green(spark, tables_dir))


def daily_zone_revenue(trips: DataFrame, zones: DataFrame, spec: ServiceSpec = YELLOW) -> DataFrame:
    """Trips and revenue per pickup day and pickup zone name."""
    rows = trips.where(F.col(spec.pickup).isNotNull()).select(spec.pickup, "PULocationID", "total_amount")
    rows = with_zone(rows, zones, "PULocationID", {"Zone": "Zone"})
    return rows.groupBy(F.to_date(spec.pickup).alias("pickup_day"), "Zone").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("total_revenue")
    )


def daily_zone_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_zone_revenue(read_yellow(spark, tables_dir), read_zones(spark, tables_dir))


def zone_pair_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, largest tip and mean distance per pickup and drop-off zone pair."""
    rows = trips.select("PULocationID", "DOLocationID", "tip_amount", "trip_distance")
    rows = with_zone(rows, zones, "PULocationID", {"Zone": "pickup_zone"})
    rows = with_zone(rows, zones, "DOLocationID", {"Zone": "dropoff_zone"})
    return rows.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.max("tip_amount").alias("max_tip"),
        exact_avg(F.col("trip_distance")).alias("avg_distance"),
    )


def zone_pair_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_pair_summary(read_yellow(spark, tables_dir), read_zones(spark, tables_dir))


def zone_hour_heatmap(trips: DataFrame, zones: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Trips and revenue per pickup zone name and hour of the week (0 is Monday from 00:00)."""
    rows = trips.where(F.col(spec.pickup).isNotNull()).select(
        (F.weekday(spec.pickup) * 24 + F.hour(spec.pickup)).alias("hour_of_week"), "PULocationID", "total_amount")
    named = with_zone(rows, zones, "PULocationID", {"Zone": "Zone"})
    return named.groupBy(F.lit(spec.name).alias("service"), "Zone", "hour_of_week").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("total_revenue"))


def zone_hour_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = read_zones(spark, tables_dir)
    return zone_hour_heatmap(read_yellow(spark, tables_dir), zones, YELLOW).union(
        zone_hour_heatmap(read_green(spark, tables_dir), zones, GREEN))


def top_pickup_zones_monthly(trips: DataFrame, zones: DataFrame, k: int = 3, spec: ServiceSpec = YELLOW) -> DataFrame:
    """The ``k`` pickup zones with the most revenue in each pickup month."""
    rows = trips.where(F.col(spec.pickup).isNotNull()).select(spec.pickup, "PULocationID", "total_amount")
    rows = with_zone(rows, zones, "PULocationID", {"Zone": "Zone"}).where(F.col("Zone").isNotNull())
    totals = rows.groupBy(month_key(F.col(spec.pickup)).alias("pickup_month"), "Zone").agg(
        exact_sum(F.col("total_amount")).alias("total_revenue")
    )
    w = Window.partitionBy("pickup_month").orderBy(F.desc_nulls_last("total_revenue"), F.asc("Zone"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("pickup_month", "rank", "Zone", "total_revenue")


def top_pickup_zones_monthly_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return top_pickup_zones_monthly(read_yellow(spark, tables_dir), read_zones(spark, tables_dir), k)


def borough_revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue per (Borough, Zone), per Borough and overall, in one rollup."""
    rows = with_zone(trips.select("PULocationID", "total_amount"), zones, "PULocationID", {"Borough": "Borough", "Zone": "Zone"})
    rolled = rows.rollup("Borough", "Zone").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("total_amount")).alias("total_revenue"),
    )
    level = F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough").otherwise("all")
    return rolled.select(level.alias("level"), "Borough", "Zone", "trips", "total_revenue")


def borough_revenue_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_revenue_rollup(read_yellow(spark, tables_dir), read_zones(spark, tables_dir))


def vendor_month_summary(trips: DataFrame, spec: ServiceSpec = YELLOW) -> DataFrame:
    """Trips, revenue and mean distance per vendor and pickup month."""
    return (
        trips.where(F.col(spec.pickup).isNotNull())
        .groupBy("VendorID", month_key(F.col(spec.pickup)).alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum(F.col("total_amount")).alias("total_revenue"),
            exact_avg(F.col("trip_distance")).alias("avg_distance"),
        )
    )


def vendor_month_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_month_summary(read_yellow(spark, tables_dir))


def payment_type_tip_summary(trips: DataFrame) -> DataFrame:
    """Trips, total tip and mean tip per payment type (NULL is a group)."""
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("tip_amount")).alias("total_tip"),
        exact_avg(F.col("tip_amount")).alias("avg_tip"),
    )


def payment_type_tip_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_type_tip_summary(read_yellow(spark, tables_dir))


# ---------------------------------------------------------------- both services


def service_trip_union(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both services in one common shape, columns matched by name."""

    def shape(df: DataFrame, spec: ServiceSpec) -> DataFrame:
        cols = set(df.columns)
        return df.select(
            F.lit(spec.name).alias("service"),
            "source_file",
            "VendorID",
            F.col(spec.pickup).alias("pickup_datetime"),
            F.col(spec.dropoff).alias("dropoff_datetime"),
            "passenger_count",
            "trip_distance",
            "RatecodeID",
            "PULocationID",
            "DOLocationID",
            "payment_type",
            "fare_amount",
            "tip_amount",
            "total_amount",
            (F.col("trip_type") if "trip_type" in cols else F.lit(None).cast("int")).alias("trip_type"),
            (F.col("ehail_fee") if "ehail_fee" in cols else F.lit(None).cast("double")).alias("ehail_fee"),
        )

    return shape(yellow, YELLOW).unionByName(shape(green, GREEN))


def service_trip_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_trip_union(read_yellow(spark, tables_dir), read_green(spark, tables_dir))


def pickup_hour_profile(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips and mean tip per service and hour of pickup."""
    trips = service_trip_union(yellow, green).where(F.col("pickup_datetime").isNotNull())
    return trips.groupBy("service", F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), exact_avg(F.col("tip_amount")).alias("avg_tip")
    )


def pickup_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_hour_profile(read_yellow(spark, tables_dir), read_green(spark, tables_dir))


def service_monthly_comparison(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Yellow against green trips and revenue per pickup month."""
    trips = service_trip_union(yellow, green).where(F.col("pickup_datetime").isNotNull())
    is_yellow = F.col("service") == "yellow"
    is_green = F.col("service") == "green"
    agg = trips.groupBy(month_key(F.col("pickup_datetime")).alias("pickup_month")).agg(
        F.count(F.when(is_yellow, 1)).alias("yellow_trips"),
        F.count(F.when(is_green, 1)).alias("green_trips"),
        exact_sum(F.when(is_yellow, F.col("total_amount"))).alias("_yr"),
        exact_sum(F.when(is_green, F.col("total_amount"))).alias("_gr"),
    )
    return agg.select(
        "pickup_month",
        "yellow_trips",
        "green_trips",
        F.when(F.col("yellow_trips") == 0, F.lit(0.0)).otherwise(F.col("_yr")).alias("yellow_revenue"),
        F.when(F.col("green_trips") == 0, F.lit(0.0)).otherwise(F.col("_gr")).alias("green_revenue"),
    )


def service_monthly_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_monthly_comparison(read_yellow(spark, tables_dir), read_green(spark, tables_dir))


# ---------------------------------------------------------------- expected results in DuckDB SQL
# DuckDB statements over views named after the stored tables; tests compare each
# report with its statement.  Money is summed as DECIMAL, as in the reports.

_LOC = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
PU_LOC = _LOC.format(c="t.PULocationID")
DO_LOC = _LOC.format(c="t.DOLocationID")
_SUM = "CAST(SUM(CAST({c} AS DECIMAL(20,2))) AS DOUBLE)"
_AVG = "(CAST(SUM(CAST({c} AS DECIMAL(20,2))) AS DOUBLE) / COUNT({c}))"

SHORT_TRIP_COUNT_SQL = "SELECT COUNT(*) AS trips FROM green_trips WHERE trip_distance <= 1"

MONTHLY_DISTANCE_BUCKETS_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE trip_distance <= 1) AS up_to_1_mile,
  COUNT(*) FILTER (WHERE trip_distance > 1 AND trip_distance <= 3) AS between_1_and_3_miles,
  COUNT(*) FILTER (WHERE trip_distance > 3 AND trip_distance <= 7) AS between_3_and_7_miles,
  COUNT(*) FILTER (WHERE trip_distance > 7 AND trip_distance <= 10) AS between_7_and_10_miles,
  COUNT(*) FILTER (WHERE trip_distance > 10) AS over_10_miles
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

DAILY_LONGEST_TRIP_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, COUNT(*) AS trips, MAX(trip_distance) AS max_distance
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

DAILY_ZONE_REVENUE_SQL = f"""
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS pickup_day, z.Zone AS Zone, COUNT(*) AS trips,
       {_SUM.format(c="t.total_amount")} AS total_revenue
FROM yellow_trips t JOIN taxi_zones z ON {PU_LOC} = z.LocationID
WHERE t.tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""

ZONE_PAIR_SUMMARY_SQL = f"""
SELECT p.Zone AS pickup_zone, d.Zone AS dropoff_zone, COUNT(*) AS trips, MAX(t.tip_amount) AS max_tip,
       {_AVG.format(c="t.trip_distance")} AS avg_distance
FROM yellow_trips t
JOIN taxi_zones p ON {PU_LOC} = p.LocationID
JOIN taxi_zones d ON {DO_LOC} = d.LocationID
GROUP BY 1, 2
"""

TOP_PICKUP_ZONES_MONTHLY_SQL = f"""
WITH totals AS (
  SELECT strftime(t.tpep_pickup_datetime, '%Y-%m') AS pickup_month, z.Zone AS Zone,
         {_SUM.format(c="t.total_amount")} AS total_revenue
  FROM yellow_trips t JOIN taxi_zones z ON {PU_LOC} = z.LocationID
  WHERE t.tpep_pickup_datetime IS NOT NULL AND z.Zone IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY pickup_month ORDER BY total_revenue DESC NULLS LAST, Zone) AS INTEGER) AS rank
  FROM totals
)
SELECT pickup_month, rank, Zone, total_revenue FROM ranked WHERE rank <= 3
"""

BOROUGH_REVENUE_ROLLUP_SQL = f"""
SELECT CASE GROUPING(z.Borough, z.Zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       z.Borough AS Borough, z.Zone AS Zone, COUNT(*) AS trips, {_SUM.format(c="t.total_amount")} AS total_revenue
FROM yellow_trips t JOIN taxi_zones z ON {PU_LOC} = z.LocationID
GROUP BY ROLLUP (z.Borough, z.Zone)
"""

VENDOR_MONTH_SUMMARY_SQL = f"""
SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips,
       {_SUM.format(c="total_amount")} AS total_revenue, {_AVG.format(c="trip_distance")} AS avg_distance
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_TYPE_TIP_SUMMARY_SQL = f"""
SELECT payment_type, COUNT(*) AS trips, {_SUM.format(c="tip_amount")} AS total_tip, {_AVG.format(c="tip_amount")} AS avg_tip
FROM yellow_trips GROUP BY 1
"""

SERVICE_TRIP_UNION_SQL = """
SELECT 'yellow' AS service, source_file, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID, PULocationID,
       DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       CAST(NULL AS INTEGER) AS trip_type, CAST(NULL AS DOUBLE) AS ehail_fee
FROM yellow_trips
UNION ALL
SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount, trip_type, ehail_fee
FROM green_trips
"""

PICKUP_HOUR_PROFILE_SQL = f"""
WITH u AS ({SERVICE_TRIP_UNION_SQL})
SELECT service, CAST(hour(pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips, {_AVG.format(c="tip_amount")} AS avg_tip
FROM u WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

SERVICE_MONTHLY_COMPARISON_SQL = f"""
WITH u AS ({SERVICE_TRIP_UNION_SQL})
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month,
       COUNT(*) FILTER (WHERE service = 'yellow') AS yellow_trips,
       COUNT(*) FILTER (WHERE service = 'green') AS green_trips,
       CASE WHEN COUNT(*) FILTER (WHERE service = 'yellow') = 0 THEN 0.0
            ELSE CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) FILTER (WHERE service = 'yellow') AS DOUBLE) END AS yellow_revenue,
       CASE WHEN COUNT(*) FILTER (WHERE service = 'green') = 0 THEN 0.0
            ELSE CAST(SUM(CAST(total_amount AS DECIMAL(20,2))) FILTER (WHERE service = 'green') AS DOUBLE) END AS green_revenue
FROM u WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""
