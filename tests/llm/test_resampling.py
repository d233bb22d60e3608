"""Importance weights against a plain count of every feature, on made-up documents."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from cabwise.llm.resampling import importance_weights, resample
from tests.llm.samples import documents, texts


def _features(text):
    lowered = (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(f) % 10_000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]


def _expected(rows, target):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(_features(text)[1])
    for text in target:
        wanted.update(_features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    out = []
    for doc, text in rows:
        n, found = _features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append((doc, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_weights_and_draw_equal_plain_counts(spark, seed):
    rows = texts(seed) + [(7, "Word " * 70_000), (8, "x" * 300_000 + " End"), (9, "A-b\x00C_d été 5")]
    rows += rows[:3]
    target = [rows[12][1], None, "", "word word end"]
    items = spark.createDataFrame([(t, 1) for t in target], "text string, weight int")
    found = importance_weights(documents(spark, rows).withColumnsRenamed({"n_chars": "weight", "lang": "n_words"}), items)
    got = resample(found).collect()
    want = _expected(rows, target)
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((key((r.doc_id, r.n_words, r.n_features, r.weight, r.score)) for r in got)) == sorted(map(key, want))
    long = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [r.rank for r in drawn] == list(range(1, 25 * len(long) // 100 + 1))
    assert [r.doc_id for r in drawn] == [r[0] for r in long[:len(drawn)]]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert resample(importance_weights(none, none)).collect() == []
    [row] = resample(importance_weights(documents(spark, [(1, "a b")]), none)).collect()
    assert (row.n_features, row.rank) == (3, None)
