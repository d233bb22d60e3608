"""Text renderings of typed values, as a relational database prints them.

The row key hashes the printed form of each field, so printing must be exact:

* doubles print as the shortest decimal that reads back as the same value, in
  plain notation (no exponent) and without a trailing ``.0``;
* timestamps print as ``YYYY-MM-DD HH:MM:SS`` plus ``.`` and the fraction
  without trailing zeros when it is non-zero.

Spark's own cast already gives the shortest digits and trims timestamp
fractions; these helpers only rewrite the exponent form and the ``.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_fraction_zeros(s: Column) -> Column:
    # "12.50" -> "12.5", "18.0" -> "18", "7." -> "7"
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def _expand_exponent(s: Column) -> Column:
    """Plain digits for Java's ``d.dddE[-]n`` form (magnitudes below 1e-3 or from 1e7)."""
    mantissa = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mantissa, r"\.", "")  # mantissa is d.ddd: one integer digit
    n = F.length(digits)
    big = F.when(n <= exponent + 1, F.rpad(digits, exponent + 1, "0")).otherwise(
        F.concat(F.substr(digits, F.lit(1), exponent + 1), F.lit("."), F.substr(digits, exponent + 2))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return _strip_fraction_zeros(F.concat(sign, F.when(exponent >= 0, big).otherwise(small)))


def double_text(c: Column) -> Column:
    """Plain shortest decimal text of a double; NULL stays NULL.

    Spark prints a double with Java's shortest-digits rule: plain notation with
    at least one fraction digit, or ``d.dddE±n`` outside [1e-3, 1e7).  Plain
    text only ever ends in a redundant ``.0``; the rare exponent form is
    expanded.  NaN and infinities print as Spark prints them.

    The expansion stands in a lambda function, which keeps it out of the generated code: with
    it, that code is too long for the JVM to compile, and every row would be interpreted.
    """
    s = c.cast("string")
    return (
        F.when(s.endswith(".0"), F.substr(s, F.lit(1), F.length(s) - 2))
        .when(s.contains("E") & ~s.contains("Infinity"), F.transform(F.array(s), _expand_exponent)[0])
        .otherwise(s)
    )


def timestamp_text(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fraction]`` of a wall-clock timestamp."""
    return c.cast("timestamp_ntz").cast("string")
