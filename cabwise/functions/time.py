"""Calendar helpers on wall-clock (``timestamp_ntz``) values."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a string, date or datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d") + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def month_key(c: Column) -> Column:
    """``yyyy-MM`` of a timestamp or date; NULL stays NULL."""
    return F.date_format(c, "yyyy-MM")


def month_start(month: Column) -> Column:
    """First instant of a ``yyyy-MM`` month, as ``timestamp_ntz``."""
    return F.concat(month, F.lit("-01 00:00:00")).cast("timestamp_ntz")


def next_month_start(month: Column) -> Column:
    """First instant of the month after a ``yyyy-MM`` month."""
    return month_start(month) + F.expr("INTERVAL 1 MONTH")
