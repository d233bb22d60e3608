"""Repeated byte strings and word passages against direct counting."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from cabwise.llm import byte_repeats, repeats, word_repeats
from tests.llm.samples import documents, texts


@pytest.mark.parametrize("module", [byte_repeats, word_repeats])
def test_cover_reaches_every_distance(module):
    assert {(a - b) % module.PERIOD for a in module.COVER for b in module.COVER} == set(range(module.PERIOD))


@pytest.fixture(params=["one chunk", "many chunks"])
def chunks(request, monkeypatch):
    if request.param == "many chunks":
        monkeypatch.setattr(repeats, "CHUNK_BYTES", 9_000)
        monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)


def expected_bytes(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    starts = Counter(t[k:k + length] for _, t in data for k in range(len(t) - length + 1))
    for i, t in data:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if starts[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [60, 200])
def test_repeated_bytes(spark, chunks, length):
    rows = texts()
    rows += rows[7:9]
    found = byte_repeats.remove_repeated_bytes(documents(spark, rows), length).collect()
    assert Counter(map(tuple, found)) == Counter(expected_bytes(rows, length))
    assert sum(r.n_removed for r in found) > 10_000


def expected_words(rows, window):
    data = [(float("inf") if i is None else i, re.findall("[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict = {}
    for i, w in data:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    for i, w in data:
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        yield None if i == float("inf") else i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_passages(spark, chunks):
    rows = texts(2)
    rows += [rows[8], rows[9]]
    found = word_repeats.remove_repeated_passages(documents(spark, rows)).collect()
    assert Counter(map(tuple, found)) == Counter(expected_words(rows, 13))
    assert sum(r.n_removed for r in found) > 1_000


@pytest.mark.parametrize("remove", [byte_repeats.remove_repeated_bytes, word_repeats.remove_repeated_passages])
def test_no_documents(spark, remove):
    assert remove(documents(spark, []).limit(0)).collect() == []


def _alternating(n: int, swap: bool) -> list[int]:
    """The Thue-Morse sequence or its inverse: so regular that simple polynomial hashes of both agree."""
    return [bin(k).count("1") % 2 ^ swap for k in range(n)]


def test_regular_patterns_are_told_apart(spark):
    rng = random.Random(3)
    pad = ["".join(rng.choice("cdefgh ") for _ in range(7)) for _ in range(256)]
    rows = [(k, "".join("ab"[bit] + p for bit, p in zip(_alternating(256, bool(k)), pad))) for k in (0, 1)]
    assert [r.n_removed for r in byte_repeats.remove_repeated_bytes(documents(spark, rows)).collect()] == [0, 0]
    words = [(k, " ".join("".join("ab"[b] for b in _alternating(2048, bool(k))) + str(j) for j in range(20))) for k in (0, 1)]
    assert [r.n_removed for r in word_repeats.remove_repeated_passages(documents(spark, words)).collect()] == [0, 0]


def test_texts_longer_than_a_block(spark):
    rng = random.Random(8)
    long = " ".join(str(rng.randrange(10**9)) for _ in range(40_000))
    rows = [(1, long), (2, "start#" + long[1_000:300_000]), (3, long[300_100:300_400])]
    found = {r.doc_id: r.n_removed for r in byte_repeats.remove_repeated_bytes(documents(spark, rows)).collect()}
    assert found == {1: 299_300, 2: 299_000, 3: 300}
    words = {r.doc_id: r for r in word_repeats.remove_repeated_passages(documents(spark, rows)).collect()}
    assert words[1].n_removed == 0 and words[2].n_removed >= words[2].n_words - 3 and words[3].n_removed >= words[3].n_words - 2
