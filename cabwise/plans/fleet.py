"""Where and when taxis are busy: trips under way at once, waits between fares, bursts of pickups.

Events of the same second and place are added up before anything is sorted, and running values are
carried from hour to hour, so neither a busy zone nor a trip of several days needs a task of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.keys import row_key
from cabwise.functions.locations import location_id
from cabwise.operators.timeline import stored, with_running
from cabwise.plans.loads import _keyed_sql
from cabwise.schemas import SERVICES, ServiceSpec
from cabwise.sources.tables import read_trips, read_zones

Trips = dict[str, DataFrame]


def _both(spark: SparkSession, tables_dir: str) -> Trips:
    return {name: read_trips(spark, tables_dir, spec) for name, spec in SERVICES.items()}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- trips under way


def peak_trips_under_way(trips: Trips) -> DataFrame:
    """Per service and pickup day: the most trips under way at one instant, and the first such instant.

    A trip is under way from its pickup up to, but without, its drop-off, on as many days as it lasts.
    Rows that share a row key are one trip; rows without a drop-off after their pickup are none.
    """

    def changes(name: str, spec: ServiceSpec) -> DataFrame:
        rows = trips[name].where(F.col(spec.dropoff) > F.col(spec.pickup))
        once = rows.groupBy(row_key(rows, spec).alias("_key")).agg(F.min(F.struct(F.col(spec.pickup).alias("start"), F.col(spec.dropoff).alias("end"))).alias("trip"))
        event = lambda at, change, begun: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(begun).alias("begun"))
        # The first instant of a day counts too, with the trips that last from the day before.
        midnight = F.to_date("trip.start").cast("timestamp_ntz")
        events = F.array(event(F.col("trip.start"), 1, 1), event(F.col("trip.end"), -1, 0), event(midnight, 0, 0))
        return once.select(F.lit(name).alias("service"), F.explode(events).alias("e")).select("service", "e.*")

    events = _union([changes(name, spec) for name, spec in SERVICES.items()])
    instants = stored(events.groupBy("service", "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun")), "trip-events")
    running = with_running(instants, ["service"], "at", "under_way", F.col("change"))
    days = running.groupBy("service", F.to_date("at").alias("day")).agg(
        F.min(F.struct((-F.col("under_way")).alias("less"), "at")).alias("peak"), F.sum("begun").alias("begun"))
    return days.where("begun > 0").select("service", "day", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def peak_trips_under_way_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_trips_under_way(_both(spark, tables_dir))


# ---------------------------------------------------------------- waits and bursts in zones


def zone_wait_times(trips: Trips, zones: DataFrame) -> DataFrame:
    """Per service, zone and hour of the day: pickups, and how long after the zone's last drop-off they came.

    A wait runs from the latest drop-off of the same service in the zone that is strictly earlier than the
    pickup.  Drop-offs before their own pickup, or without one, do not count.
    """

    def events(name: str, spec: ServiceSpec) -> DataFrame:
        event = lambda at, place, picked: F.struct(F.col(at).alias("at"), location_id(F.col(place)).alias("LocationID"), F.lit(picked).alias("picked"))
        dropped = F.when(F.col(spec.dropoff) >= F.col(spec.pickup), event(spec.dropoff, "DOLocationID", 0))
        both = F.explode(F.array_compact(F.array(event(spec.pickup, "PULocationID", 1), dropped))).alias("e")
        return trips[name].select(F.lit(name).alias("service"), both).select("service", "e.*").where("at IS NOT NULL AND LocationID IS NOT NULL")

    rows = _union([events(name, spec) for name, spec in SERVICES.items()])
    instants = rows.groupBy("service", "LocationID", "at").agg(F.sum("picked").alias("pickups"), F.count_if(F.col("picked") == 0).alias("drops"))
    instants = stored(instants.join(zones.select("LocationID", "Zone"), "LocationID"), "zone-events")
    last = with_running(instants, ["service", "LocationID"], "at", "dropped", F.when(F.col("drops") > 0, F.col("at")), "max", include_own=False)
    span = F.col("at") - F.col("dropped")
    seconds = (F.extract(F.lit("DAY"), span) * 86400 + F.extract(F.lit("HOUR"), span) * 3600
               + F.extract(F.lit("MINUTE"), span) * 60 + F.extract(F.lit("SECOND"), span)).cast("double")
    waits = last.where("pickups > 0").withColumns({"hour": F.hour("at"), "wait": seconds})
    return waits.groupBy("service", "LocationID", "hour", "Zone").agg(
        F.sum("pickups").alias("pickups"), F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("pickups"))), F.lit(0)).alias("waits"),
        F.percentile("wait", F.lit(0.5), F.col("pickups")).alias("median_wait"))


def zone_wait_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_wait_times(_both(spark, tables_dir), read_zones(spark, tables_dir))


def pickup_bursts(trips: Trips, zones: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Per zone, the stretches of time in which each pickup follows the one before by less than ``gap``."""
    picked = _union([trips[name].select(location_id(F.col("PULocationID")).alias("LocationID"), F.col(spec.pickup).alias("at"))
                     for name, spec in SERVICES.items()]).where("at IS NOT NULL")
    instants = picked.groupBy("LocationID", "at").agg(F.count(F.lit(1)).alias("trips"))
    instants = stored(instants.join(zones.select("LocationID", "Zone"), "LocationID"), "pickups")
    before = with_running(instants, ["LocationID"], "at", "last", F.col("at"), "max", include_own=False)
    begins = F.when(F.col("last").isNull() | (F.col("at") >= F.col("last") + F.expr(f"INTERVAL {gap}")), F.col("at"))
    marked = with_running(stored(before.withColumn("begins", begins), "bursts"), ["LocationID"], "at", "first_pickup", F.col("begins"), "max")
    return marked.groupBy("LocationID", "first_pickup", "Zone").agg(F.max("at").alias("last_pickup"), F.sum("trips").alias("trips")).select(
        "LocationID", "first_pickup", "last_pickup", "Zone", "trips")


def pickup_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_bursts(_both(spark, tables_dir), read_zones(spark, tables_dir))


# ---------------------------------------------------------------- expected results in DuckDB SQL


def _all_trips(columns: str) -> str:
    return " UNION ALL ".join(
        "SELECT " + columns.format(name=name, pickup=spec.pickup, dropoff=spec.dropoff) + f" FROM ({_keyed_sql(spec)})" for name, spec in SERVICES.items())


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (SELECT service, key, min(pu) AS pu, min(ended) AS ended
           FROM ({_all_trips("'{name}' AS service, unique_row_id AS key, {pickup} AS pu, {dropoff} AS ended")}) WHERE ended > pu GROUP BY 1, 2),
c AS (SELECT DISTINCT service, pu AS instant FROM t UNION SELECT service, date_trunc('day', pu) FROM t),
n AS (SELECT c.service, c.instant, count(t.pu) AS n FROM c LEFT JOIN t ON t.service = c.service AND t.pu <= c.instant AND t.ended > c.instant GROUP BY 1, 2)
SELECT service, CAST(instant AS DATE) AS day, max(n) AS peak_trips, CAST(arg_min(instant, (-n, instant)) AS TIMESTAMP) AS peak_at FROM n GROUP BY 1, 2
"""

ZONE_WAIT_TIMES_SQL = f"""
WITH t AS ({_all_trips("'{name}' AS service, {pickup} AS pu, {dropoff} AS ended, TRY_CAST(PULocationID AS BIGINT) AS pl, TRY_CAST(DOLocationID AS BIGINT) AS dl")}),
d AS (SELECT DISTINCT service, dl, ended FROM t WHERE ended >= pu),
w AS (SELECT t.service, t.pl, t.pu, epoch(t.pu - d.ended) AS wait FROM (SELECT * FROM t WHERE pu IS NOT NULL) t
      ASOF LEFT JOIN d ON t.service = d.service AND t.pl = d.dl AND t.pu > d.ended)
SELECT service, LocationID, CAST(hour(pu) AS INTEGER) AS hour, Zone, count(*) AS pickups, count(wait) AS waits, median(wait) AS median_wait
FROM w JOIN taxi_zones ON pl = LocationID GROUP BY 1, 2, 3, 4
"""

PICKUP_BURSTS_SQL = f"""
WITH t AS (SELECT LocationID, Zone, pu FROM ({_all_trips("TRY_CAST(PULocationID AS BIGINT) AS pl, {pickup} AS pu")}) JOIN taxi_zones ON pl = LocationID WHERE pu IS NOT NULL),
f AS (SELECT *, CASE WHEN pu < lag(pu) OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS new FROM t WINDOW w AS (PARTITION BY LocationID ORDER BY pu)),
b AS (SELECT *, sum(new) OVER (PARTITION BY LocationID ORDER BY pu ROWS UNBOUNDED PRECEDING) AS burst FROM f)
SELECT LocationID, min(pu) AS first_pickup, max(pu) AS last_pickup, Zone, count(*) AS trips FROM b GROUP BY LocationID, Zone, burst
"""
