"""Draw documents that resemble a target text collection, by importance weights.

Words and pairs of words fall into buckets.  A bucket's gain tells how much more common it is in the
target than in the corpus; a document's weight is the mean gain of its features.  Its bucket counts are
written as bit planes, plane k holding bit k of every count, and the gains likewise: the number of bits
that two planes share, times the powers of two that they stand for, sums up to the exact total.  Only
the 64-bit words of a plane that hold a bit are kept, so short documents stay small.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.text import LOWER, NOT_ALPHANUMERIC, blocks, buffers, word_bounds
from cabwise.operators.ranking import with_row_index
from cabwise.session import new_work_dir
from cabwise.sources.tables import read_table

BUCKETS = 10_000
LONG_WORD = 64  # bytes; longer words are summed one by one

_CRC = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
_CRC ^= _CRC[0]
_SPACE_STATE = np.uint32(0x20)


def _extend(states: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 states after the bytes of one word each: all words take their next byte together."""
    states = states.copy()
    order = np.argsort(-np.minimum(sizes, LONG_WORD + 1), kind="stable")
    far = int((sizes > LONG_WORD).sum())
    for k in order[:far]:
        word = data[starts[k]:starts[k] + sizes[k]].tobytes()
        states[k] = np.uint32(zlib.crc32(word, int(~states[k] & 0xFFFFFFFF)) ^ 0xFFFFFFFF)
    order = order[far:]
    state, at, sizes = states[order], starts[order], sizes[order]
    rising = sizes[::-1]
    for k in range(int(sizes[0]) if len(sizes) else 0):
        n = len(sizes) - int(np.searchsorted(rising, k, "right"))
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + k]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    states[order] = state
    return states


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the document of each word and pair of neighbours, and the documents' numbers of words."""
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, offsets, NOT_ALPHANUMERIC)
    sizes, owner = ends - starts, np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    first = _extend(np.full(len(starts), 0xFFFFFFFF, np.uint32), data, starts, sizes)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = _CRC[(first[pair] ^ _SPACE_STATE) & np.uint32(255)] ^ (first[pair] >> np.uint32(8))
    second = _extend(spaced, data, starts[pair + 1], sizes[pair + 1])
    return np.r_[~first, ~second].astype(np.int64), np.r_[owner, owner[pair]], np.diff(rows)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            data, offsets = buffers(batch["text"])
            for a, b in blocks(offsets):
                found, _, _ = _features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                total += np.bincount(found % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["bucket", "n"])

    rows = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket int, n long")
    out = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row for each bucket
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target over corpus share, rounded down; each bucket counts one more than seen."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _planes(numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Bit planes of signed numbers with the value of each: two's complement, so the last one counts negative."""
    depth = max(int(np.abs(numbers).max(initial=0)).bit_length(), 1)
    padded = np.r_[numbers, np.zeros(-len(numbers) % 64, np.int64)]
    out = []
    for k in range(depth + 1):
        bits = np.packbits((padded >> k & 1).astype(np.uint8), bitorder="little").view(np.uint64)
        out.append((1 << k if k < depth else -(1 << k), bits))
    return out


def _totals(found: np.ndarray, owner: np.ndarray, n: int, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The summed gains of each document's features, from the bits that its planes share with those of the gains."""
    width = len(gains[0][1]) * 64
    keys, counts = np.unique(owner * width + found, return_counts=True)
    total = np.zeros(n, np.int64)
    for k in range(int(counts.max(initial=0)).bit_length()):
        held = keys[(counts >> k & 1).astype(bool)]
        if not len(held):
            continue
        word = held >> 6
        heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        plane = np.bitwise_or.reduceat(np.uint64(1) << (held & 63).astype(np.uint64), heads)
        place, doc = word[heads] % (width // 64), word[heads] // (width // 64)
        shared = np.zeros(len(heads), np.int64)
        for value, bits in gains:
            shared += value * np.bitwise_count(plane & bits[place]).astype(np.int64)
        edges = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        total[doc[edges]] += np.add.reduceat(shared, edges) << k
    return total


def importance_weights(documents: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """All rows and columns of ``documents`` but the text, with n_words, n_features and ``weight``.

    Features are words and pairs of neighbouring words.  Words are runs of ASCII letters (lower-cased), ASCII
    digits and all other characters above them.  The weight is the mean gain, rounded down.  Null texts and texts
    without words have no features and weigh 0.  An empty target makes all gains follow the corpus alone.
    """
    gains = _planes(bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, target_text, buckets)))
    others = [c for c in documents.columns if c not in (text, "n_words", "n_features", "weight")]
    kept = documents.select(*(F.col(f"`{c}`") for c in others), F.col(text).cast("binary").alias("_text"))
    schema = kept.drop("_text").withColumns({c: F.lit(0).cast("long") for c in ("n_words", "n_features", "weight")}).schema

    def weigh(batches):
        for batch in batches:
            data, offsets = buffers(batch["_text"])
            words, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in blocks(offsets):
                found, owner, n = _features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                words.append(n)
                totals.append(_totals(found % buckets, owner, b - a, gains))
            n, total = np.concatenate(words), np.concatenate(totals)
            features = np.maximum(2 * n - 1, 0)
            numbers = (n, features, total // np.maximum(features, 1))
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in range(len(others))), *map(pa.array, numbers)],
                                             names=[*others, "n_words", "n_features", "weight"])

    return kept.mapInArrow(weigh, schema)


def resample(weighed: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``importance_weights`` with ``score`` and, for the drawn ones, ``rank`` (1 is the best).

    The score is the weight plus a random number of a Gumbel distribution, which follows from the seed and
    the id alone.  So the highest scores are a draw without replacement by weight.  ``percent`` of the
    documents with ``least_words`` words or more are drawn; ties go to the smaller id, null ids come last.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    luck = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((luck + 0.5) / 4294967296.0)))
    short = F.col("n_words") < least_words
    scored = weighed.withColumns({"score": (F.col("weight") + noise).cast("long"), "_short": short})
    order = [F.col("_short"), F.col("score").desc(), F.col(doc_id).asc_nulls_last()]
    placed = with_row_index(scored, order, "_place", new_work_dir(weighed.sparkSession, "resampled"))
    eligible = placed.agg(F.count_if(~F.col("_short"))).first()[0]
    rank = F.when(F.col("_place") < percent * eligible // 100, F.col("_place") + 1)
    return placed.withColumn("rank", rank).drop("_short", "_place")


def resampling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark texts."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resample(importance_weights(documents, read_table(spark, tables_dir, "benchmark")))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
