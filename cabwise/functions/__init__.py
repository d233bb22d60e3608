"""Column expressions built only from Spark's JVM-side functions."""

from cabwise.functions.text import double_text, timestamp_text
from cabwise.functions.keys import row_key, with_row_key
from cabwise.functions.time import month_key, month_start, next_month_start, ntz
from cabwise.functions.locations import location_id
from cabwise.functions.money import exact_avg, exact_sum, price_sums, rounded_mean

__all__ = [
    "double_text",
    "timestamp_text",
    "row_key",
    "with_row_key",
    "month_key",
    "month_start",
    "next_month_start",
    "ntz",
    "location_id",
    "exact_sum",
    "exact_avg",
    "price_sums",
    "rounded_mean",
]
