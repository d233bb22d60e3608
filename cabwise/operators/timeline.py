"""Running values along a timeline that is too long for one task.

A window over a whole zone or service would sort its entire history in one task.  Here every hour is a
window of its own, and a small table of hourly values carries what came before into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.session import materialize, new_work_dir

HOUR = ["_day", "_hour"]


def with_running(rows: DataFrame, keys: list[str], at: str, name: str, value: Column, how: str = "sum", include_own: bool = True) -> DataFrame:
    """``rows`` with ``name``: the sum or maximum of ``value`` over all rows of the same keys up to ``at``.

    Without ``include_own``, only strictly earlier rows count.  ``rows`` is read twice, so it should be a
    stored table; it must have one row at most for each key and instant, and no null in either.
    """
    combine = {"sum": F.sum, "max": F.max}[how]
    timed = rows.withColumns({"_day": F.to_date(at), "_hour": F.hour(at), "_value": value})
    hours = timed.groupBy(*keys, *HOUR).agg(combine("_value").alias("_hourly"))
    earlier = Window.partitionBy(*keys).orderBy(*HOUR).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, *HOUR, combine("_hourly").over(earlier).alias("_before"))
    own = Window.partitionBy(*keys, *HOUR).orderBy(at).rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    within = combine("_value").over(own)
    both = F.coalesce("_before", F.lit(0)) + F.coalesce(within, F.lit(0)) if how == "sum" else F.greatest("_before", within)
    return timed.join(hours, [*keys, *HOUR]).withColumn(name, both).drop(*HOUR, "_value", "_before")


def stored(rows: DataFrame, name: str) -> DataFrame:
    return materialize(rows, new_work_dir(rows.sparkSession, name))
