"""Matching trip location text to zone ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def location_id(text: Column) -> Column:
    """The zone id a location's text names: its value read as an integer.

    NULL, blank or non-integer text (including text with spaces) names no zone.
    """
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
