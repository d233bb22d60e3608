"""Remove passages of words that an earlier document already has.

Fingerprints of short runs of words are taken only at cover positions modulo PERIOD.  Two equal
passages reach a cover position at the same distance, so they share an anchor there, and only around
shared anchors are whole windows compared.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cabwise.llm import repeats
from cabwise.llm.text import SPACES, blocks, run_prints, word_prints
from cabwise.sources.tables import read_table

# Every distance modulo PERIOD is a difference of two entries of COVER.
PERIOD = 7
COVER = (0, 1, 3)

ANCHOR, WINDOW = 0, 1
LAST_ID = np.iinfo(np.int64).max
REMOVED = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def remove_repeated_passages(documents: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, what is left without the words of ``window``-word passages of a smaller ``doc_id``.

    Words are separated by ASCII white space.  Passages never cross documents and are judged on the
    input.  A null text has no words; a null id comes last; rows with the same id leave each other
    alone.  Columns beside ``doc_id`` and ``text`` are ignored.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD}")
    texts, bits = repeats.pack(documents, doc_id, text)
    by_chunk = texts.groupBy("chunk")

    def anchors(key, packed):
        found = _Words(*repeats.unpack(packed), window)
        return repeats.published(key[0].as_py(), bits, [(ANCHOR, 4, found.anchors, None)])

    def windows(key, packed, answers):
        found = _Words(*repeats.unpack(packed), window).with_windows(answers)
        return repeats.published(key[0].as_py(), bits, [(WINDOW, 7, found.values, found.first_owner)])

    def result(key, packed, answers):
        ids, data, offsets = repeats.unpack(packed)
        found = _Words(ids, data, offsets, window).with_windows(answers)
        earlier = (found.owners > found.first_owner[found.inverse]) | repeats.answers(answers, WINDOW, "lower")[found.inverse]
        removed = repeats.spread(found.starts[earlier], window, int(found.rows[-1]))
        return _summary(ids, data, offsets, found.rows, removed)

    shared = repeats.answer(by_chunk.applyInArrow(anchors, repeats.PUBLISHED))
    earliest = repeats.answer(by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(windows, repeats.PUBLISHED))
    return by_chunk.cogroup(shared.union(earliest).groupBy("chunk")).applyInArrow(result, REMOVED)


class _Words:
    """The words of a chunk, their anchors, and the windows around anchors that are shared."""

    def __init__(self, ids, data, offsets, window):
        self.ids, self.window = ids, window
        parts = [word_prints(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], SPACES) for a, b in blocks(offsets)]
        self.words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in parts)])
        lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(r) for _, r in parts)])
        self.rows = np.r_[0, np.cumsum(lengths)]
        size = window - PERIOD + 1
        room = np.repeat(self.rows[1:], lengths) - np.arange(len(self.words))
        at = repeats.cover_positions(lengths, COVER, PERIOD) & (room >= size) & (np.repeat(lengths, lengths) >= window)
        self.fits = room >= window
        self.at = np.flatnonzero(at)
        self.anchors, self.anchor_of, self.anchor_counts = np.unique(
            run_prints(self.words, size, self.at), return_inverse=True, return_counts=True)

    def with_windows(self, answers) -> _Words:
        again = (self.anchor_counts > 1) | repeats.answers(answers, ANCHOR)
        self.starts = np.flatnonzero(repeats.within(self.at[again[self.anchor_of]], PERIOD - 1, self.rows) & self.fits)
        ids = np.array([LAST_ID if i is None else i for i in self.ids], np.int64)
        self.owners = ids[np.searchsorted(self.rows, self.starts, "right") - 1]
        self.values, self.inverse = np.unique(run_prints(self.words, self.window, self.starts), return_inverse=True)
        self.first_owner = np.full(len(self.values), LAST_ID)
        np.minimum.at(self.first_owner, self.inverse, self.owners)
        return self


def _summary(ids, data, offsets, rows, removed) -> pa.Table:
    gone = np.diff(np.r_[0, np.cumsum(removed)][rows])
    kept = []
    for k, n in enumerate(gone):
        words = data[offsets[k]:offsets[k + 1]].tobytes().split()
        if n:
            words = compress(words, ~removed[rows[k]:rows[k + 1]])
        kept.append(hashlib.sha256(b" ".join(words)).hexdigest())
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": np.diff(rows), "n_removed": gone, "kept_sha256": kept})


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the words of 13-word passages that an earlier document has."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
