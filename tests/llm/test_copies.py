"""Exact copies against grouping by normalised text in Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from cabwise.llm.copies import group_copies
from tests.llm.samples import documents, texts


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", t or "")].append(i)
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        for k, i in enumerate(ids):
            yield i, ids[0], len(ids), k == 0, hashlib.sha256(text.encode()).hexdigest()


def test_copies(spark):
    rows = texts(3) + [(5_000 - k, "the same \n text") for k in range(700)] + [(None, "no id")] * 3
    rows += rows[8:12]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = group_copies(documents(spark, rows).withColumnRenamed("lang", "content")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(map(tuple, found)) == Counter(expected(rows))


def test_no_documents(spark):
    assert group_copies(documents(spark, []).limit(0)).collect() == []
