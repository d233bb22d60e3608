"""Ordering operators: top-k, top-k per group and a 0-based row index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a partial top-k per task)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order`` itself)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_row_index(df: DataFrame, order: list[Column], index_col: str = "index", scratch_path: str | None = None) -> DataFrame:
    """Add a 0-based position of each row in ``order`` without a global window.

    The rows are range-partitioned and sorted, each task numbers its own rows,
    and a tiny per-partition count table supplies every partition's offset.  The
    sorted, numbered rows are written to ``scratch_path`` first, so the counts
    and the numbering see the same partitioning.  ``order`` must be a total
    order for the index to be deterministic.
    """
    spark = df.sparkSession
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    if scratch_path is not None:
        tagged.write.parquet(scratch_path)
        tagged = spark.read.schema(tagged.schema).parquet(scratch_path)
    else:
        tagged = tagged.checkpoint(eager=True)
    # monotonically_increasing_id = (partition << 33) + position within the partition
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: small by construction.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        index_col, (F.coalesce(F.col("_offset"), F.lit(0)) + local).cast("long")
    )
    return out.drop("_part", "_mono", "_offset")
