"""Targets against direct redistribution, and what the rounding promises."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cabwise.llm import mixture


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def expected_targets(sizes, weights):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(2 * sizes[s] for s in capped)
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if target[s] > 2 * sizes[s]}
        if not over:
            return target | {s: 2.0 * sizes[s] for s in capped}
        capped |= over


@pytest.mark.parametrize("group_rows", [20_000, 7])
def test_mix(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixture, "GROUP_ROWS", group_rows)
    rng = random.Random(3)
    rows = [(k, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["hot"] * 6 + ["a", "B", "é", "", None])) for k in range(600)]
    rows += [(9_000, None, "a"), (None, "x y", "only"), (None, "x y", "only"), (5_000, "again", "a"), (5_000, "again", "a")]
    found = mixture.mix(table(spark, rows), [3, 1, 2]).collect()
    sizes, taken, targets, longest = defaultdict(int), defaultdict(int), {}, 0
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = expected_targets(sizes, [3, 1, 2])
    source_of = {i: s for i, _, s in rows}
    assert len(found) == len(rows)
    for r in found:
        source = source_of[r.doc_id]
        taken[source] += r.copies * r.size
        assert r.target == pytest.approx(want[source]) and r.source_size == sizes[source]
        assert 0 <= r.copies <= 2
        longest = max(longest, r.size)
    assert all(abs(taken[s] - want[s]) <= longest for s in sizes)
    again = mixture.mix(table(spark, rows[::-1]), [3, 1, 2]).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_no_documents_and_no_words(spark):
    assert mixture.mix(table(spark, []).limit(0), [1]).collect() == []
    assert [r.copies for r in mixture.mix(table(spark, [(1, None, None), (2, " ", "a")]), [1]).collect()] == [0, 0]
