"""From raw documents to a training mix: filter, remove copies, decontaminate, weigh the sources.

Each stage works on all documents that the one before it kept and returns them with their columns.
Rows are told apart by their place in the stored Parquet files, so null and repeated ids do no harm.
Empty tables pass through; a null text counts as an empty one, which only exact copies of it can remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.benchmark_leaks import find_passages
from cabwise.llm.copies import group_copies
from cabwise.llm.labels import training_rows
from cabwise.llm.mixture import mix
from cabwise.llm.near_copies import group_near_copies
from cabwise.llm.toxicity import MOST_ROWS, score_toxicity
from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_table


FILE_ROWS = 1 << 40  # numbers set aside for the rows of one file


def _numbered(docs: DataFrame) -> DataFrame:
    """Each stored document as one value, ``doc``, and ``row``, made of its file's number and its place in that file.

    Later jobs find the same numbers, however many cores there are and however the files are split.
    """
    stored = docs.metadataColumn("_metadata")
    placed = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), stored["file_path"].alias("file"), stored["row_index"].alias("place"))
    files = placed.select("file").distinct().withColumn("first", (F.row_number().over(Window.orderBy("file")) - 1) * F.lit(FILE_ROWS))
    files = materialize(files, new_work_dir(docs.sparkSession, "files"))
    return placed.join(files, "file").select("doc", (F.col("first") + F.col("place")).alias("row"))


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select("row", F.col("doc.text").alias("text"))


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    return numbered.join(rows.select("row"), "row", "left_anti").select("doc.*")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, judged by a model of all labelled rows."""
    labelled = training_rows(docs, read_table(spark, sf_dir, "labels"), "toxic", 1, -1, MOST_ROWS)
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), "text")
    return score_toxicity(whole, labelled, keep_text=False).where("score < 0.5").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    numbered = _numbered(docs)
    return _without(numbered, group_copies(_texts(numbered), doc_id="row").where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    numbered = _numbered(docs)
    return _without(numbered, group_near_copies(_texts(numbered), doc_id="row").where("row != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    numbered = _numbered(docs)
    found = find_passages(_texts(numbered), read_table(spark, sf_dir, "benchmark"), doc_id="row")
    return _without(numbered, found.where(F.size("matches") > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document once for each copy that the mix takes, numbered by ``copy``.

    If the documents have a column of that name, theirs stays and the number is called ``copy_number``.
    """
    numbered = _numbered(docs)
    sized = numbered.select("row", F.col("doc.text").alias("text"), F.col("doc.source").alias("source"))
    copies = mix(sized, weights=[3, 1, 2], doc_id="row").where("copies > 0").select("row", "copies")
    name = "copy_number" if "copy" in docs.columns else "copy"
    return numbered.join(copies, "row").select("doc.*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias(name))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_work_dir(spark, "corpus"))
    return docs
