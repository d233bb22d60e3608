"""Benchmark passages against a search for each window in each document."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from cabwise.llm import benchmark_leaks as leaks
from tests.llm.samples import documents, texts

WORD = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items):
    windows = [(str(i), tuple(w[k:k + 10])) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))]
    for i, t in rows:
        own, hit, found = words(t), set(), set()
        places = {n: {} for n in range(1, 11)}
        for n in {len(w) for _, w in windows}:
            for k in range(len(own) - n + 1):
                places[n].setdefault(tuple(own[k:k + n]), []).append(k)
        for item, w in windows:
            for k in places[len(w)].get(w, []):
                hit.update(range(k, k + len(w)))
                found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield i, len(own), len(hit), len(found), digest, bool(hit)


@pytest.mark.parametrize("most_bits, shard_suffixes", [(1 << 29, 100_000), (8 * leaks.PAGE, 50)])
def test_passages(spark, monkeypatch, most_bits, shard_suffixes):
    monkeypatch.setattr(leaks, "MOST_BITS", most_bits)
    monkeypatch.setattr(leaks, "SHARD_SUFFIXES", shard_suffixes)
    rows = texts(4) + [(7, "Same same SAME " * 30), (8, "x, same-same y")]
    items = [(k, t) for k, (_, t) in enumerate(texts(4)[5:30])]
    items += [(91, None), (92, " ,;"), (93, "same same"), (94, "SAME " * 25), (94, "same " * 25), (95, items[1][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.passage_report(*leaks.search_benchmark(documents(spark, rows), benchmark)).collect()
    assert Counter(map(tuple, found)) == Counter(expected(rows, items))


def test_longest_match_and_its_place(spark):
    item = " ".join(f"w{k}" for k in range(40))
    rows = [(1, f"a b {item.upper()} c"), (2, " ".join(item.split()[5:20]))]
    found = leaks.find_passages(documents(spark, rows), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {r.doc_id: [tuple(m) for m in r.matches] for r in found.collect()} == {1: [(2, 40)], 2: [(0, 15)]}


def test_heading_shared_by_many_items_and_documents(spark):
    heading = "answer each of the following questions in one or two short sentences"
    items = spark.range(3_000).selectExpr("id AS item_id", f"concat('{heading} ', id) AS text")
    rows = spark.range(3_000).selectExpr("id AS doc_id", f"concat(id, ' x {heading} y') AS text")
    found, sets = leaks.search_benchmark(rows, items)
    assert {(r.n_items, r.n_hit) for r in leaks.passage_report(found, sets).collect()} == {(3_000, 12)}
    assert sets.count() == 1


def test_very_long_text_with_a_column_named_like_a_result(spark):
    passage = " ".join(f"p{k}" for k in range(12))
    rows = spark.createDataFrame([(1, "w " * 300_000 + passage, "mine")], "doc_id long, text string, matches string")
    found = leaks.find_passages(rows, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert [(r.n_words, [tuple(m) for m in r.matches]) for r in found.collect()] == [(300_012, [(300_000, 12)])]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.find_passages(documents(spark, []).limit(0), none).collect() == []
    assert [r.matches for r in leaks.find_passages(documents(spark, [(1, "a b")]), none).collect()] == [[]]
