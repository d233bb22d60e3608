"""Labelled rows to learn from: a bounded sample of the documents outside the held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of 0 .. folds - 1 for each document id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """(text, label, weight) of at most ``most`` labelled documents for each of the two labels.

    The sample is the same in each run.  ``weight`` restores how common the label is among all rows
    that may be learned from.  Null labels, texts and ids teach nothing.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
    rows = rows.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    picked = None
    for value, count in sorted(counts.items()):
        some = rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        some = some.withColumn("weight", F.lit(count / min(count, most)))
        picked = some if picked is None else picked.union(some)
    if picked is None:
        picked = rows.withColumn("weight", F.lit(1.0))
    # Copies of a text would teach its accidents.
    return (documents.select("doc_id", "text").where("text IS NOT NULL").join(picked, "doc_id")
            .groupBy(F.xxhash64("text").alias("hash")).agg(F.first("text").alias("text"), F.max("label").alias("label"), F.max("weight").alias("weight"))
            .drop("hash"))
