"""The MD5 row key that makes monthly loads repeatable.

``unique_row_id`` is the lowercase hex MD5 of the UTF-8 concatenation, with no
separator and NULL as empty text, of seven fields: vendor, pickup, drop-off,
pickup location, drop-off location, fare and distance.  Because there is no
separator, different field values can give one key (locations 1 and 23 versus
12 and 3); loads keep that behaviour so keys stay comparable with tables loaded
before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.text import double_text, timestamp_text
from cabwise.schemas import ServiceSpec


def _field_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = double_text(col.cast("double"))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = timestamp_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def row_key(df: DataFrame, spec: ServiceSpec) -> Column:
    """Column expression for ``unique_row_id`` over ``spec``'s key fields."""
    return F.md5(F.concat(*[_field_text(df, n) for n in spec.key_fields]))


def with_row_key(df: DataFrame, spec: ServiceSpec, file_column: str = "source_file") -> DataFrame:
    """Stamp rows with ``unique_row_id`` and ``filename`` (the file name without ``.gz``).

    Returns the loaded-table shape: key, file name, then the service layout.
    """
    filename = F.regexp_replace(F.col(file_column), r"\.gz$", "")
    return df.select(
        row_key(df, spec).alias("unique_row_id"),
        filename.alias("filename"),
        *[F.col(c) for c in spec.column_names],
    )
