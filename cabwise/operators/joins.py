"""Joins of trips to the zone lookup.

The lookup holds a few hundred rows, so Spark ships it to every task by its own
size limit instead of shuffling the trips; a larger lookup gets a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.functions.locations import location_id

def with_zone(
    trips: DataFrame,
    zones: DataFrame,
    location_column: str,
    columns: dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Attach zone attributes for the location in ``location_column``.

    ``columns`` maps zone columns to output names, e.g. ``{"Zone": "pickup_zone"}``.
    A location matches the zone whose ``LocationID`` equals its text read as an
    integer; with ``how="inner"`` unmatched trips drop out.
    """
    tag = f"_zone_id_{location_column}"
    dim = zones.select(F.col("LocationID").alias(tag), *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = trips.join(dim, location_id(F.col(location_column)) == dim[tag], how)
    return joined.drop(tag)


def without_zone(trips: DataFrame, zones: DataFrame, location_column: str) -> DataFrame:
    """Trips whose location matches no zone (NULL and non-integer text included)."""
    tag = f"_zone_id_{location_column}"
    dim = zones.select(F.col("LocationID").alias(tag))
    return trips.join(dim, location_id(F.col(location_column)) == dim[tag], "left_anti")
