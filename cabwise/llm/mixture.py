"""Mix sources to target weights: how often each document enters the training set.

A source's target gives each of its documents the same expected number of copies, usually a fraction.
Pivotal rounding makes whole numbers of them: two open documents exchange words, in a random
direction that keeps both expectations, until one of them is settled.  The words taken by a source
therefore miss its target by at most one document.  Groups of documents are settled in parallel;
each leaves at most one open document, and those are paired again in the next level of a tree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_table

WORD = "[^\\x20\\x09-\\x0D]+"
GROUP_ROWS = 20_000  # documents, or open ones of the level below, settled by one call


def source_targets(sizes: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt by weight, no source above ``most`` times its own.

    ``weights`` repeat over the sources in code point order, null last.  What a capped source cannot
    take goes to the others by weight.
    """
    if share > most:
        raise ValueError("the share cannot exceed what the sources may give")
    spark = sizes.sparkSession
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_numbered(sources), new_work_dir(spark, "sources"))
    weight = F.array(*(F.lit(float(w)) for w in weights))[F.pmod(F.col("number"), F.lit(len(weights))).cast("int")]
    sources = sources.select("source", "source_size", weight.alias("weight"))
    level, limit = 0.0, F.col("source_size") * most
    while True:  # the level only rises, and each turn caps another source
        capped = limit <= F.col("weight") * level
        total, fixed, free = sources.agg(F.sum("source_size"), F.sum(F.when(capped, limit).otherwise(0.0)),
                                         F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        new = (share * total - fixed) / free if free else level
        if new <= level:
            return sources.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))
        level = new


def _numbered(sources: DataFrame) -> DataFrame:
    """Sources numbered in order.  Blocks of neighbours are numbered apart, so no task sees all sources."""
    order = F.col("source").asc_nulls_last()
    ranged = sources.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    ranged = materialize(ranged, new_work_dir(sources.sparkSession, "source-ranges"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1 + F.col("before")
    return ranged.join(F.broadcast(parts), "part").select("source", "source_size", number.alias("number"))


def mix(documents: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 1,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document: size in words, its source's size and target, and ``copies``, how often the mix takes it.

    The choice depends on the seed and the documents alone.  Null and empty texts have size 0 and no
    copies; null is a source of its own; null ids and repeated rows are documents like others.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    sizes = materialize(documents.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), size.alias("size")),
                        new_work_dir(spark, "sizes"))
    targets = materialize(source_targets(sizes, weights, share, most), new_work_dir(spark, "targets"))
    rows = sizes.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own")
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    largest = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    groups = max(1, -(-largest // GROUP_ROWS))
    rows = rows.withColumns({"copies": F.floor(expected), "open": expected - F.floor(expected),
                             "group": F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.lit(groups)),
                             "luck": F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(1 << 52)) / float(1 << 52)})
    kinds = dict(rows.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in rows.columns)
    settled = []
    while True:
        last = groups == 1
        rows = rows.groupBy("source", "group").applyInPandas(_settler(last), schema)
        if last:
            settled.append(rows)
            break
        rows = materialize(rows, new_work_dir(spark, "rounding"))
        settled.append(rows.where("open = 0"))
        groups = -(-groups // GROUP_ROWS)
        rows = rows.where("open > 0").withColumn("group", F.pmod("group", F.lit(groups)))
    out = settled[0]
    for part in settled[1:]:
        out = out.union(part)
    return out.select(F.col("id").alias(doc_id), "size", "source_size", "target", F.col("copies").cast("long").alias("copies"))


def _settler(last: bool):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """Pair the open documents of one source and group, in id order."""
        rows = rows.sort_values(["id", "size"], kind="stable", ignore_index=True)
        part, copies = rows["open"].tolist(), rows["copies"].tolist()
        size, luck = rows["size"].tolist(), rows["luck"].tolist()
        a = None
        for b, p in enumerate(part):
            if p <= 0:
                continue
            if a is None:
                a = b
                continue
            up = min((1 - part[a]) * size[a], p * size[b])  # words that b can give to a
            down = min(part[a] * size[a], (1 - p) * size[b])
            words = up if luck[b] * (up + down) < down else -down
            part[a] += words / size[a]
            part[b] -= words / size[b]
            still = None
            for k in (a, b):
                if part[k] < 1e-9 or part[k] > 1 - 1e-9:
                    copies[k] += round(part[k])
                    part[k] = 0.0
                else:
                    still = k
            a = still
        if last and a is not None:
            copies[a] += luck[a] < part[a]
            part[a] = 0.0
        return rows.assign(open=part, copies=copies)

    return settle


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of all sources, weighted 3, 1, 2 in turn."""
    mixed = mix(read_table(spark, tables_dir, "documents"), weights=[3, 1, 2])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
