"""Row filters on trip tables, written so Catalyst can push them into scans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabwise.functions.time import ntz


def _day(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def in_time_range(column: str, start=None, end=None) -> Column:
    """``start <= column < end`` (half-open); either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= ntz(start))
    if end is not None:
        cond = cond & (F.col(column) < ntz(end))
    return cond


def on_date(column: str, day) -> Column:
    """The timestamp falls on calendar day ``day``, as a range the scan can use."""
    d = _day(day)
    return in_time_range(column, d, d + _dt.timedelta(days=1))


def date_between(column: str, first, last) -> Column:
    """The timestamp's date lies in ``[first, last]``, both days included."""
    return in_time_range(column, _day(first), _day(last) + _dt.timedelta(days=1))
