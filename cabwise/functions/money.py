"""Exact sums and means of amounts and distances.

Summing doubles depends on the order rows arrive in, so a report run twice (or on
another engine) could differ in the last bits.  Summing as ``DECIMAL`` is exact and
order-free for values of up to eight decimals; the result is converted back to double once.
Values that no such decimal holds are added as doubles: one of 1e20 or more makes the
last digits of its group's sum uncertain, and ``NaN`` or an infinity makes the sum that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(38,18)"


def exact_sum(c: Column, scale: int = 8) -> Column:
    """Sum of a column of decimal amounts; NULL when no value is non-null."""
    exact = c.try_cast(f"decimal(28,{scale})")
    rest = F.sum(F.when(exact.isNull(), c))
    total = F.sum(exact).cast("double")
    return F.when(rest.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + rest)


def exact_avg(c: Column, scale: int = 8) -> Column:
    """Mean of non-null amounts from the exact sum and count; NULL if none."""
    return exact_sum(c, scale) / F.count(c)


def price_sums(text: Column) -> list[Column]:
    """Aggregates that ``rounded_mean`` needs of decimal numbers given as text, such as "12.50"."""
    exact = text.try_cast(PRICE)
    return [F.try_sum(exact).alias("exact"), F.sum(text.try_cast("double")).alias("rough"),
            F.count(text).alias("n"), F.count(exact).alias("n_exact")]


def rounded_mean() -> Column:
    """The mean of the columns of ``price_sums``, rounded to two decimals, halves away from zero; NULL if none.

    Numbers of up to 18 decimals are averaged exactly as written.  If a group holds one of 1e20 or
    more, or adds up to that, its mean is computed in doubles.
    """
    number = lambda c: c.cast("decimal(38,0)")
    # Whole and fractional digits apart, so that no step needs more than 38 digits.
    digits = F.split(F.abs("exact").cast("string"), "\\.")
    n, unit = number(F.col("n")), number(F.lit(10**18))
    whole, fraction = number(digits[0]), number(digits[1])
    left = number(number(whole % n) * unit) + fraction
    cents = F.call_function("div", whole, n) * 100 + F.call_function("div", number(left * 200) + number(n * unit), number(n * unit * 2))
    exact = F.when(F.col("exact") < 0, -cents).otherwise(cents).cast("double") / 100.0
    return F.when(F.col("n") == 0, None).when((F.col("n_exact") == F.col("n")) & F.col("exact").isNotNull(), exact).otherwise(
        F.round(F.col("rough") / F.col("n"), 2))
