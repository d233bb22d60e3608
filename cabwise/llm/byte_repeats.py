"""Remove byte strings that occur more than once in a corpus.

Every suffix that starts a repeated string has to meet its equal.  Sorting all suffixes of a corpus
does not fit on disk, so a difference cover picks the sample that is ranked first: whatever two
suffixes agree on ``length`` bytes, they reach a cover position at the same distance below PERIOD.
Only suffixes near a repeated sample are then sorted, one bucket at a time.  Fingerprints stand in
for the bytes compared, so long ties cost as much as short ones and a bucket's memory is bounded.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cabwise.llm import repeats
from cabwise.llm.text import Prefixes
from cabwise.sources.tables import read_table

# Every distance modulo PERIOD is a difference of two entries of COVER.
PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)

COPY, SAMPLE, SUFFIX = 0, 1, 2
REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeated_bytes(documents: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, what is left without the bytes of any ``length``-byte string that starts elsewhere too.

    Strings never cross documents; overlapping ones count, also within a document.  Null and empty
    texts have nothing to remove; null ids and repeated rows are documents like others.  Columns
    beside ``doc_id`` and ``text`` are ignored.
    """
    if length <= PERIOD:
        raise ValueError(f"length must exceed {PERIOD}")
    texts, bits = repeats.pack(documents, doc_id, text)
    by_chunk = texts.groupBy("chunk")

    def sample(key, packed):
        _, data, offsets = repeats.unpack(packed)
        copies, anchors = _Copies(data, offsets, length), _Sample(data, offsets, length)
        owners = np.full(len(copies.values), key[0].as_py(), np.int64)
        return repeats.published(key[0].as_py(), bits, [(COPY, 7, copies.values, owners), (SAMPLE, 4, anchors.values, None)])

    def suffixes(key, packed, answers):
        _, data, offsets = repeats.unpack(packed)
        found = _Suffixes(data, offsets, length, answers)
        return repeats.published(key[0].as_py(), bits, [(SUFFIX, 7, found.values, None)])

    def result(key, packed, answers):
        ids, data, offsets = repeats.unpack(packed)
        found = _Suffixes(data, offsets, length, answers)
        again = (found.counts > 1) | repeats.answers(answers, SUFFIX)
        removed = repeats.spread(found.starts[again[found.inverse]], length, len(data))
        for k in np.flatnonzero(found.copies.repeated):
            removed[offsets[k]:offsets[k + 1]] = True
        return _summary(ids, data, offsets, removed)

    sampled = repeats.answer(by_chunk.applyInArrow(sample, repeats.PUBLISHED))
    sorted_ = repeats.answer(by_chunk.cogroup(sampled.groupBy("chunk")).applyInArrow(suffixes, repeats.PUBLISHED))
    return by_chunk.cogroup(sampled.union(sorted_).groupBy("chunk")).applyInArrow(result, REMOVED)


class _Copies:
    """Whole documents by content; ``repeated`` and ``spare`` follow from the answers of other chunks."""

    def __init__(self, data, offsets, length, answers=None):
        long = np.flatnonzero(np.diff(offsets) >= length)
        prints = repeats.by_block(data, offsets, lambda b, s, e: Prefixes(b).of(s, e), offsets[long], offsets[long + 1])
        self.values, first, inverse, counts = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
        if answers is not None:
            self.repeated, self.spare = np.zeros(len(offsets) - 1, bool), np.zeros(len(offsets) - 1, bool)
            self.repeated[long] = ((counts > 1) | repeats.answers(answers, COPY))[inverse]
            # One copy of each text, the first one of the lowest chunk, stands for all in later comparisons.
            self.spare[long] = repeats.answers(answers, COPY, "lower")[inverse] | (first[inverse] != np.arange(len(long)))


class _Sample:
    """Strings at the cover positions, so long that every repeated string holds one that is aligned with its equal."""

    def __init__(self, data, offsets, length):
        size, lengths = length - PERIOD + 1, np.diff(offsets)
        at = repeats.cover_positions(lengths, COVER, PERIOD)
        for tail, n in zip(offsets[1:], lengths):
            at[tail - (min(size - 1, n) if n >= length else n):tail] = False
        self.starts = np.flatnonzero(at)
        prints = repeats.by_block(data, offsets, lambda b, s: Prefixes(b).of(s, s + size), self.starts)
        self.values, self.inverse, self.counts = np.unique(prints, return_inverse=True, return_counts=True)


class _Suffixes:
    """Suffixes that may start a repeated string, because a sampled string near them is repeated."""

    def __init__(self, data, offsets, length, answers):
        self.copies, sample = _Copies(data, offsets, length, answers), _Sample(data, offsets, length)
        again = (sample.counts > 1) | repeats.answers(answers, SAMPLE)
        near = repeats.within(sample.starts[again[sample.inverse]], PERIOD - 1, offsets)
        for k, (head, tail) in enumerate(zip(offsets[:-1], offsets[1:])):
            near[head if self.copies.spare[k] else max(head, tail - length + 1):tail] = False
        self.starts = np.flatnonzero(near)
        prints = repeats.by_block(data, offsets, lambda b, s: Prefixes(b).of(s, s + length), self.starts)
        self.values, self.inverse, self.counts = np.unique(prints, return_inverse=True, return_counts=True)


def _summary(ids, data, offsets, removed) -> pa.Table:
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    opens[heads] = removed[heads]
    total, spans = np.r_[0, np.cumsum(removed)][offsets], np.r_[0, np.cumsum(opens)][offsets]
    kept = [hashlib.sha256((data[a:b][~removed[a:b]] if y > x else data[a:b]).tobytes()).hexdigest()
            for a, b, x, y in zip(offsets[:-1], offsets[1:], total[:-1], total[1:])]
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": np.diff(offsets), "n_removed": np.diff(total),
                     "n_spans": np.diff(spans), "kept_sha256": kept})


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the bytes of 200-byte strings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
