"""The length table against direct sums over encoded texts."""

from __future__ import annotations

import os

import pytest

from cabwise.llm import token_lengths
from tests.llm.samples import documents, texts


@pytest.mark.parametrize("block", [4096, 50])
def test_every_limit(spark, monkeypatch, block):
    monkeypatch.setattr(token_lengths, "BLOCK", block)
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = texts(6)
    lengths = token_lengths.with_token_count(documents(spark, rows), rank_file).cache()
    n = sorted(r.n_tokens for r in lengths.collect())
    table = {r.n_tokens: r for r in token_lengths.length_table(lengths).collect()}
    assert len(n) == len(rows) and n.count(0) == 2 and set(table) == set(n)
    for limit, row in table.items():
        above = [x for x in n if x >= limit]
        assert (row.documents, row.documents_at_least, row.tokens_at_least) == (n.count(limit), len(above), sum(above))
        assert row.tokens_kept == sum(min(x, limit) for x in n)
        assert row.share_within == pytest.approx(sum(x <= limit for x in n) / len(n))


def test_tokens_of_known_text(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = token_lengths.with_token_count(documents(spark, [(1, "Hello world"), (2, None)]), rank_file).collect()
    assert sorted(r.n_tokens for r in found) == [0, 2]
    assert token_lengths.length_table(token_lengths.with_token_count(documents(spark, []).limit(0), rank_file)).collect() == []


def test_very_long_white_space(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    count = lambda text: token_lengths.with_token_count(documents(spark, [(1, text)]), rank_file).first()[0]
    one_by_one = count("a" + " " * 9_000 + "b") - count("a" + " " * 8_000 + "b")
    assert one_by_one == 1_000 and count("a" + " " * 2_000_000 + "b") == 2_000_001
    for space in (" ", "\n", "\xa0", " \n"):  # around the length from which runs are counted apart
        for end in ("", "b", " b", "\x1fb"):
            text = "It's" + space * 9_998 + end
            longer = count(text + "x" + space * 10_003 + end)
            assert longer == len(token_lengths._encoding(_Ranks(rank_file)).encode_ordinary(text + "x" + space * 10_003 + end))


class _Ranks:
    def __init__(self, path):
        with open(path, "rb") as file:
            self.value = file.read()
