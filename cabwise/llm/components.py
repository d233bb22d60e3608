"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.session import materialize, new_work_dir

SALTS = 8  # parts into which the neighbours of one node are dealt


def _to_least(edges: DataFrame) -> DataFrame:
    """For each edge (a, b): b tied to the least node beside a; a hub's edges are spread over SALTS parts."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
    return salted.join(least, ["a", "salt"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges (a, b); the label is the least node of the component.

    Nodes are tied to ever smaller neighbours, in turn over all larger and all smaller ones, until
    each component is a star.  Self loops, repeated edges and either direction are fine.
    """
    spark = edges.sparkSession
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        down = _to_least(edges)  # every edge points to its smaller end
        small = down.select("a", F.col("m").alias("b")).union(down.select("b", "m")).where("a > b").distinct()
        both = small.union(small.select("b", "a"))
        up = _to_least(both)
        large = up.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).where("a > b").distinct()
        edges = materialize(large, new_work_dir(spark, "components"))
        # Stars are left when each node points to one other, which points nowhere.
        deeper = edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").limit(1)
        if deeper.isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            break
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("label"))
