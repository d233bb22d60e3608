"""The distributed 0-based row index and top-k helpers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cabwise.operators.ranking import top_k_per_group, with_row_index
from cabwise.session import new_work_dir


def test_row_index_over_many_partitions(spark):
    keys = list(range(5000))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(13)
    out = with_row_index(df, [F.col("k")], "index", scratch_path=new_work_dir(spark, "test-index"))
    rows = out.collect()
    assert len(rows) == 5000
    assert all(r["index"] == r.k for r in rows)


def test_row_index_with_checkpoint(spark):
    df = spark.createDataFrame([(k,) for k in (5, 3, 9, 1)], "k long")
    got = {r.k: r["index"] for r in with_row_index(df, [F.col("k")]).collect()}
    assert got == {1: 0, 3: 1, 5: 2, 9: 3}


def test_top_k_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame(
        [("a", "x", 5.0), ("a", "y", 5.0), ("a", "z", 1.0), ("b", "x", 2.0)], "g string, name string, v double"
    )
    out = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("name")], 2)
    assert sorted((r.g, r["rank"], r.name) for r in out.collect()) == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]
