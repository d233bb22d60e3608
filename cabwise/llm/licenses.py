"""Find license notices in documents by an exact set-similarity join with known notices.

A notice counts as found in a block of a document that holds at least a given part of its different
words.  All words are ordered by how rare they are in the corpus.  A block that reaches the part must
hold one of the notice's few rarest words (prefix filter), enough notice words at all (length filter),
and enough of them after the first one that both share (positional filter).  What passes is compared
word for word.  Blocks overlap by half and are twice as long as the longest notice, so every notice lies
whole within one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.text import LOWER, NOT_ALPHANUMERIC, blocks, buffers, word_bounds, word_prints
from cabwise.sources.tables import read_table

# License names as texts mention them: the words must stand in this order.
PHRASES = [
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("gpl", "gnu general public license"),
    ("mit", "mit license"),
    ("agpl", "gnu affero general public license"),
    ("bsd", "bsd license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license"),
]
BASE_LABELS = ["apache", "cc-by", "gpl", "mit"]

# Opening words of the notices that authors paste into their files.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
CONTAINMENT = 0.8

FOUND = "array<struct<label:string,phrase:boolean,start:long,containment:double>>"


@dataclass
class _Template:
    label: str
    words: list[bytes]
    phrase: bool
    least: int  # different words that a block must share
    ordered: list[int] = field(default_factory=list)  # the different words by rarity, as their ranks


def _words(text: str) -> list[bytes]:
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)
    return [data[a:b].tobytes() for a, b in zip(starts, ends)]


def _templates(phrases, notices, containment: float) -> list[_Template]:
    out = [_Template(label, words, True, len(set(words))) for label, text in phrases if (words := _words(text))]
    return out + [_Template(label, words, False, math.ceil(containment * len(set(words)) - 1e-9))
                  for label, text in notices if (words := _words(text))]


def _by_block(texts: pa.Array, vocabulary: np.ndarray):
    """Blocks of lower-cased texts: their bytes and offsets, the offsets among their words, and the words' numbers or -1."""
    data, offsets = buffers(texts)
    for a, b in blocks(offsets):
        own, ends = LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a]
        prints, rows = word_prints(own, ends, NOT_ALPHANUMERIC)
        at = np.minimum(np.searchsorted(vocabulary, prints), len(vocabulary) - 1)
        yield own, ends, rows, np.where(vocabulary[at] == prints, at, -1)


def _rarest_first(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The rank of each word of the vocabulary, by how often all documents hold it."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for *_, codes in _by_block(batch["text"], vocabulary):
                total += np.bincount(codes[codes >= 0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for row in documents.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(vocabulary))
    return rank


def scan_licenses(documents: DataFrame, phrases=PHRASES, notices=NOTICES, containment: float = CONTAINMENT, text: str = "text") -> DataFrame:
    """All rows and columns of ``documents`` but the text, with n_words and ``licenses``.

    Each entry of ``licenses`` tells a label, whether it is a phrase, the first word of the phrase or of the
    block (words count from 0), and the part of the notice's different words that the block holds.  A phrase
    is found where its words follow each other, a notice in every block with ``containment`` of it or more.
    Words are runs of ASCII letters (lower-cased), ASCII digits and all characters above them.  Null and empty
    texts have none.  ``phrases`` and ``notices`` are short lists of (label, text), sent to every task.
    """
    templates = _templates(phrases, notices, containment)
    names = sorted({w for t in templates for w in t.words})
    joined = np.frombuffer(b" ".join(names) or b" ", np.uint8)
    prints, _ = word_prints(joined, np.array([0, len(joined)]), NOT_ALPHANUMERIC)
    vocabulary = np.sort(prints) if names else np.zeros(1, np.uint64)
    number = {w: int(np.searchsorted(vocabulary, p)) for w, p in zip(names, prints)}
    others = [c for c in documents.columns if c not in (text, "n_words", "licenses")]
    rows = documents.select(*(F.col(f"`{c}`") for c in others), F.col(text).cast("binary").alias("_text"))
    rank = _rarest_first(rows.select(F.col("_text").alias("text")), vocabulary)
    for template in templates:
        template.ordered = sorted({int(rank[number[w]]) for w in template.words})
    reach = max((len(t.words) for t in templates), default=1)
    schema = rows.drop("_text").withColumns({"n_words": F.lit(0).cast("long"), "licenses": F.array().cast(FOUND)}).schema
    leads: dict[int, list[_Template]] = {}  # only a notice's rarest words can lead to it
    for template in templates:
        for word in template.ordered[:len(template.ordered) - template.least + 1]:
            leads.setdefault(word, []).append(template)
    other = len(vocabulary)  # the rank of all words that no notice has
    leading = np.isin(np.arange(other + 1), list(leads))

    def scan(batches):
        for batch in batches:
            n_words, found = [np.zeros(0, np.int64)], []
            for data, offsets, rows, codes in _by_block(batch["_text"], vocabulary):
                ranks = np.where(codes >= 0, rank[codes], other)
                n_words.append(np.diff(rows))
                own: list[list] = [[] for _ in rows[1:]]
                hits = np.flatnonzero(leading[ranks])
                if len(hits):
                    starts, ends, _ = word_bounds(data, offsets, NOT_ALPHANUMERIC)
                    docs = np.searchsorted(rows, hits, "right") - 1
                    halves = (hits - rows[docs]) // reach
                    pairs = np.r_[np.c_[docs, halves], np.c_[docs, halves - 1][halves > 0]]
                    for doc, k in np.unique(pairs, axis=0).tolist():
                        head = int(rows[doc]) + k * reach
                        block = slice(head, min(head + 2 * reach, int(rows[doc + 1])))
                        words = [data[i:j].tobytes() for i, j in zip(starts[block], ends[block])]
                        own[doc] += _in_block(words, ranks[block], k * reach, reach, leads, other)
                found += own
            entries = pa.array(found, pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("containment", pa.float64())])))
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in range(len(others))), pa.array(np.concatenate(n_words)), entries],
                                             names=[*others, "n_words", "licenses"])

    return rows.mapInArrow(scan, schema)


def _in_block(words: list[bytes], ranks: np.ndarray, start: int, reach: int, leads, other: int) -> list[dict]:
    """The templates in a block of at most ``2 * reach`` words."""
    out, held = [], np.unique(ranks)
    held = held[held < other].tolist()
    places = {word: k for k, word in enumerate(held)}
    for template in {id(t): t for word in held for t in leads.get(word, ())}.values():
        k, word = next((k, w) for k, w in enumerate(template.ordered) if w in places)
        if min(len(template.ordered) - k, len(held) - places[word]) < template.least:
            continue
        n = len(template.words)
        if not template.phrase:
            shared = len(set(words) & set(template.words))
            if shared >= template.least:
                out.append({"label": template.label, "phrase": False, "start": start, "containment": shared / len(template.ordered)})
            continue
        for at, first in enumerate(words[:reach]):  # a phrase in the second half belongs to the next block
            if first == template.words[0] and words[at:at + n] == template.words:
                out.append({"label": template.label, "phrase": True, "start": start + at, "containment": 1.0})
    return out


def license_report(scanned: DataFrame, base: list[str] = BASE_LABELS) -> DataFrame:
    """``scanned`` with counts and labels: those of ``base`` phrases, and those of all notices."""
    base_found = F.filter("licenses", lambda x: x["phrase"] & x["label"].isin(base))
    starts = F.transform(base_found, lambda x: x["start"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return scanned.withColumns({
        "n_base": F.size(base_found).cast("long"), "first_word": F.array_min(starts), "last_word": F.array_max(starts),
        "base_labels": labels(base_found), "labels": labels(F.col("licenses")),
        "score": F.coalesce(F.array_max(F.transform("licenses", lambda x: x["containment"])), F.lit(0.0))}).drop("licenses")


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return license_report(scan_licenses(documents))
