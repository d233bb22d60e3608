"""Lengths of documents in tokens, as one exact histogram that answers every context limit."""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.sources.tables import read_table

# Splits text before the byte pairs are merged; it belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK = 4096  # lengths summed together
# White space as the pattern above knows it, in runs long enough to exhaust its stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_encodings: dict = {}


def with_token_count(documents: DataFrame, rank_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``name``: tokens of each whole text under a byte-pair rank file read on the driver; null and empty texts have none.

    Texts of any length are encoded whole; a task holds one batch of texts and the longest text's tokens.
    """
    with open(rank_file, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        encoding = _encoding(ranks)
        for batch in batches:
            counts = [_count(encoding, t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], names=[name])

    return documents.select(F.col(text).alias("text")).mapInArrow(count, f"`{name}` long")


def _count(encoding, text: str) -> int:
    """Tokens of a text.  The pattern splits a run of white space before its last character, if text follows."""
    total, at = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:run.start()])) + len(encoding._encode_single_piece(text[run.start():end].encode()))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def _encoding(ranks):
    import base64

    import tiktoken

    key = hash(ranks.value)
    if key not in _encodings:
        pairs = (line.split() for line in ranks.value.splitlines() if line)
        _encodings[key] = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                                            mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    return _encodings[key]


def length_table(lengths: DataFrame, name: str = "n_tokens") -> DataFrame:
    """One row for each length that occurs, with what a context limit of that length means.

    documents: of just this length.  documents_at_least, tokens_at_least: of this length or longer.
    tokens_kept: tokens that remain if every document is cut to this length; between two rows it
    grows by ``documents_at_least`` of the upper one for each token.  share_within: part of the
    documents that fit whole, so the smallest length with a share of q or more is the q-quantile.
    """
    rows = (lengths.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("documents"))
            .withColumn("block", F.floor(F.col(name) / BLOCK)))
    tokens = F.col("documents") * F.col(name)
    longer_blocks = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every_block = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t")).select(
        "block", F.coalesce(F.sum("d").over(longer_blocks), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(longer_blocks), F.lit(0)).alias("t_above"),
        F.sum("d").over(every_block).alias("d_all"), F.sum("t").over(every_block).alias("t_all"))
    longer = Window.partitionBy("block").orderBy(F.col(name).desc())
    at_least, tokens_at_least = F.sum("documents").over(longer) + F.col("d_above"), F.sum(tokens).over(longer) + F.col("t_above")
    return rows.join(blocks, "block").select(
        name, "documents", at_least.alias("documents_at_least"), tokens_at_least.alias("tokens_at_least"),
        (F.col("t_all") - tokens_at_least + F.col(name) * at_least).alias("tokens_kept"),
        ((F.col("d_all") - at_least + F.col("documents")) / F.col("d_all")).alias("share_within"))


def token_lengths_job(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token lengths of all documents; the rank file defaults to one in the folder that TOKENIZER_DIR names."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_table(with_token_count(read_table(spark, tables_dir, "documents"), rank_file))
