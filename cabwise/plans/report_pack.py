"""One summary for each service and month, taken from the loaded tables and published as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.money import exact_sum
from cabwise.functions.time import month_key
from cabwise.operators.joins import with_zone
from cabwise.plans.loads import _backfill_sql, backfill
from cabwise.plans.trip_reports import DISTANCE_BANDS, band_counts
from cabwise.schemas import SERVICES, ServiceSpec
from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_trips, read_zones


def service_month_summary(loaded: DataFrame, zones: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Per pickup month: trips, revenue, distance bands, longest trip, best pickup zone and largest tip.

    Zones compete by name: by their revenue in whole cents, and by the largest tip of a trip that ended
    there.  Ties go to the smaller name; places without a named zone do not compete.
    """
    trips = loaded.where(F.col(spec.pickup).isNotNull()).select(
        month_key(F.col(spec.pickup)).alias("pickup_month"), F.to_date(spec.pickup).alias("day"),
        "trip_distance", "total_amount", "tip_amount", "PULocationID", "DOLocationID")
    longest = F.min(F.when(F.col("trip_distance").isNotNull(), F.struct((-F.col("trip_distance")).alias("less"), "day")))
    totals = trips.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("total_revenue"), *band_counts(), longest.alias("longest"))
    revenue = with_zone(trips, zones, "PULocationID", {"Zone": "Zone"}).where("Zone IS NOT NULL AND total_amount IS NOT NULL")
    revenue = revenue.groupBy("pickup_month", "Zone").agg(F.round(exact_sum(F.col("total_amount")) * 100).alias("cents"))
    best = revenue.groupBy("pickup_month").agg(F.min(F.struct((-F.col("cents")).alias("less"), "Zone")).alias("best"))
    tips = with_zone(trips, zones, "DOLocationID", {"Zone": "Zone"}).where("Zone IS NOT NULL AND tip_amount IS NOT NULL")
    tips = tips.groupBy("pickup_month").agg(F.min(F.struct((-F.col("tip_amount")).alias("less"), "Zone")).alias("tip"))
    return totals.join(best, "pickup_month", "left").join(tips, "pickup_month", "left").select(
        F.lit(spec.name).alias("service"), "pickup_month", "trips", "total_revenue", *[name for name, _, _ in DISTANCE_BANDS],
        F.col("longest.day").alias("longest_trip_day"), (-F.col("longest.less")).alias("max_distance"), F.col("best.Zone").alias("top_pickup_zone"),
        F.col("tip.Zone").alias("largest_tip_dropoff_zone"), (-F.col("tip.less")).alias("max_tip"))


def monthly_report_pack_job(spark: SparkSession, tables_dir: str, first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    """Backfill both services, then publish their monthly summaries."""
    zones, parts = read_zones(spark, tables_dir), []
    for name, spec in SERVICES.items():
        loaded = backfill(read_trips(spark, tables_dir, spec), spec, first, last, new_work_dir(spark, f"{name}-backfill"))
        parts.append(service_month_summary(loaded, zones, spec))
    return materialize(parts[0].union(parts[1]), new_work_dir(spark, "monthly-reports"))


def _summary_sql(spec: ServiceSpec) -> str:
    bands = ", ".join(f"count(*) FILTER (WHERE {' AND '.join(x for x in (lo is not None and f'trip_distance > {lo}', hi is not None and f'trip_distance <= {hi}') if x)}) AS {name}"
                      for name, lo, hi in DISTANCE_BANDS)
    return f"""
SELECT '{spec.name}' AS service, m.pickup_month, m.* EXCLUDE (pickup_month), p.zone AS top_pickup_zone, d.zone AS largest_tip_dropoff_zone, d.tip AS max_tip
FROM (SELECT strftime({spec.pickup}, '%Y-%m') AS pickup_month, count(*) AS trips, sum(total_amount) AS total_revenue, {bands},
             CAST(arg_min({spec.pickup}, (-trip_distance, {spec.pickup})) FILTER (WHERE trip_distance IS NOT NULL) AS DATE) AS longest_trip_day,
             max(trip_distance) AS max_distance FROM ({_backfill_sql(spec)}) WHERE {spec.pickup} IS NOT NULL GROUP BY 1) m
LEFT JOIN (SELECT month, arg_min(Zone, (-cents, Zone)) AS zone FROM (
    SELECT strftime({spec.pickup}, '%Y-%m') AS month, Zone, round(sum(total_amount) * 100) AS cents FROM ({_backfill_sql(spec)})
    JOIN taxi_zones ON TRY_CAST(PULocationID AS BIGINT) = LocationID WHERE Zone IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2) GROUP BY 1) p ON p.month = m.pickup_month
LEFT JOIN (SELECT strftime({spec.pickup}, '%Y-%m') AS month, arg_min(Zone, (-tip_amount, Zone)) AS zone, max(tip_amount) AS tip FROM ({_backfill_sql(spec)})
    JOIN taxi_zones ON TRY_CAST(DOLocationID AS BIGINT) = LocationID WHERE Zone IS NOT NULL AND tip_amount IS NOT NULL GROUP BY 1) d ON d.month = m.pickup_month"""


MONTHLY_REPORT_PACK_SQL = " UNION ALL ".join(f"({_summary_sql(spec)})" for spec in SERVICES.values())
