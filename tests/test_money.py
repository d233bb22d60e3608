"""Exact sums and rounded means, with values written out, very large ones among them."""

from __future__ import annotations

import math

import pytest

from cabwise.functions.money import exact_avg, exact_sum, price_sums, rounded_mean
from pyspark.sql import functions as F


@pytest.mark.parametrize("values, total, mean", [
    ([0.1, 0.2, None, 0.3], 0.6, 0.6 / 3),
    ([1e21, 1.0], 1e21, 5e20),
    ([1e21], 1e21, 1e21),
    ([float("inf"), 1.0], math.inf, math.inf),
    ([None], None, None),
])
def test_sums(spark, values, total, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert tuple(df.agg(exact_sum(F.col("v")), exact_avg(F.col("v"))).first()) == (total, mean)


def test_not_a_number_stays_visible(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "v double")
    assert math.isnan(df.agg(exact_sum(F.col("v"))).first()[0])


@pytest.mark.parametrize("prices, mean", [
    (["0.0049999"], 0.0), (["0.005"], 0.01), (["-0.005"], -0.01), (["0.01", "0.02"], 0.02), (["1", "1", "2"], 1.33),
    (["12.50", "1e2", None], 56.25), (["0.0049999", "0.0050001"], 0.01), (["99999999999999.99", "0.01"], 50000000000000.0),
    (["1e21"], 1e21), ([None], None), (["-1.10", "1.10"], 0.0), (["0.00499999999999999999"[:20]], 0.0),
])
def test_rounded_means(spark, prices, mean):
    df = spark.createDataFrame([(p,) for p in prices], "p string")
    assert df.agg(*price_sums(F.col("p"))).select(rounded_mean()).first()[0] == mean
