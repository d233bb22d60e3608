"""Exact copies of documents, found by sorting the corpus by content.

Sampled splitters deal the normalised texts into ranges, each range is sorted (on disk where it does
not fit in memory), and neighbours are compared in full.  The splitters hold the head of a text, a
hash of all of it, and the id: they stay small, and a text with very many copies spreads over
several ranges, whose border runs are joined up afterwards.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_table

HEAD_BYTES = 32
SPACES = "[\\x20\\x09-\\x0D]+"


def group_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the id of the copy that stays, the number of copies, and whether this row stays.

    Texts are equal when they are identical after each run of ASCII white space has become one space.
    Null counts as empty.  The smallest id stays; null ids come last; of repeated rows one stays.
    Columns beside ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    content = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")
    rows = documents.select(F.col(doc_id).alias("id"), content.cast("binary").alias("content"))
    rows = rows.withColumns({"head": F.substring("content", 1, HEAD_BYTES), "hash": F.xxhash64("content")})
    order = [F.col("head"), F.col("hash"), F.col("id").asc_nulls_last()]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order[:2], "content", order[2]).select("id", "content")
    kind = dict(documents.dtypes)[doc_id]
    runs = ranges.mapInArrow(_runs, f"id {kind}, sha binary, first {kind}, size long, leads boolean, part int, border boolean")
    runs = materialize(runs, new_work_dir(spark, "copies"))
    # At most two runs for each range: the first and the last one.
    border = (runs.where("border AND leads").groupBy("sha")
              .agg(F.min_by("first", "part").alias("all_first"), F.min("part").alias("all_part"), F.sum("size").alias("all_size")))
    joined = runs.join(F.broadcast(border.withColumn("border", F.lit(True))), ["sha", "border"], "left")
    return joined.select(
        F.col("id").alias(doc_id),
        F.when(F.col("border"), F.col("all_first")).otherwise(F.col("first")).alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        (F.col("leads") & (F.coalesce("all_part", "part") == F.col("part"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def _runs(batches):
    """Runs of equal neighbours in one sorted range; only their ids are held until a run ends."""
    part, text, ids, first_run = TaskContext.get().partitionId(), None, [], True

    def run(border):
        n = len(ids)
        return pa.RecordBatch.from_pydict({
            "id": pa.array(ids, kind), "sha": [hashlib.sha256(text).digest()] * n, "first": pa.array([ids[0]] * n, kind),
            "size": pa.array([n] * n, pa.int64()), "leads": [True] + [False] * (n - 1),
            "part": pa.array([part] * n, pa.int32()), "border": [border] * n})

    for batch in batches:
        kind, done = batch["id"].type, []
        for doc, content in zip(batch["id"].to_pylist(), batch["content"]):
            content = content.as_py()
            if content != text and ids:
                done.append(run(first_run))
                ids, first_run = [], False
            text = content
            ids.append(doc)
        yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
    if ids:
        yield run(True)


def copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are the same."""
    return group_copies(read_table(spark, tables_dir, "documents"))
