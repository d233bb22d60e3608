"""Find out which fingerprints of a text also occur in other parts of a corpus.

Documents are packed into compressed chunks of a few megabytes, so that one shuffle of the texts
serves every pass over them (Spark reuses the exchange).  In a pass, each chunk *publishes* its
distinct fingerprints, dealt into buckets by their leading bits; each bucket compares what the
chunks sent and answers with one bit per fingerprint, in the order in which they came.  A
fingerprint that fills the corpus is therefore sent once per chunk, and no task holds more than one
chunk or one bucket.  Both are sized from the corpus, so their number grows with it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.llm.text import blocks

CHUNK_BYTES = 2_000_000
BUCKET_BYTES = 8_000_000  # of text for each bucket of fingerprints

PACKED = "chunk long, ids array<long>, sizes binary, texts binary"
PUBLISHED = "bucket int, chunk long, step int, width int, prints binary, owners binary"
ANSWERED = "chunk long, step int, bucket int, n int, seen binary, lower binary"


def pack(documents: DataFrame, doc_id: str | Column, text: str | Column) -> tuple[DataFrame, int]:
    """The texts in chunks, and the number of leading bits that name a fingerprint's bucket.

    A document's chunk follows from its content, so a recomputed task yields the same chunks.
    A null text counts as empty.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, round(size / CHUNK_BYTES))
    rows = documents.select(F.pmod(F.xxhash64(doc_id, text), F.lit(chunks)).alias("chunk"),
                            doc_id.cast("long").alias("id"), text.cast("binary").alias("text"))
    return rows.mapInArrow(_pack, PACKED), max(1, math.ceil(math.log2(max(2, size / BUCKET_BYTES))))


def _pack(batches):
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        order = np.argsort(batch["chunk"].to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        chunk = batch["chunk"].to_numpy()
        edges = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1], True]) if len(chunk) else [0]
        out = {"chunk": [], "ids": [], "sizes": [], "texts": []}
        for a, b in zip(edges[:-1], edges[1:]):
            texts = batch["text"][a:b].to_pylist()
            out["chunk"].append(int(chunk[a]))
            out["ids"].append(batch["id"][a:b].to_pylist())
            out["sizes"].append(np.array([len(t) for t in texts], np.int64).tobytes())
            out["texts"].append(codec.compress(b"".join(texts), asbytes=True))
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("texts", pa.binary())]))


def unpack(packed: pa.Table) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The documents of a chunk: their ids, all their bytes, and their n + 1 offsets in those."""
    codec = pa.Codec("zstd")
    ids, sizes, texts = [], [np.zeros(1, np.int64)], []
    for own, size, text in zip(*(packed[c].to_pylist() for c in ("ids", "sizes", "texts"))):
        ids += own
        sizes.append(np.frombuffer(size, np.int64))
        texts.append(codec.decompress(text, int(sizes[-1].sum()), asbytes=True))
    return ids, np.frombuffer(b"".join(texts), np.uint8), np.cumsum(np.concatenate(sizes))


def by_block(data: np.ndarray, offsets: np.ndarray, prints, *positions: np.ndarray) -> np.ndarray:
    """``prints(block, *positions in it)`` over all blocks; positions are sorted by the first array."""
    found = [np.zeros(0, np.uint64)]
    for a, b in blocks(offsets):
        first, last = offsets[a], offsets[b]
        i, j = np.searchsorted(positions[0], [first, last])
        if j > i:
            found.append(prints(data[first:last], *(p[i:j] - first for p in positions)))
    return np.concatenate(found)


def published(chunk: int, bits: int, claims: list[tuple[int, int, np.ndarray, np.ndarray | None]]) -> pa.Table:
    """Rows for the buckets.  claims: (step, bytes sent of each, sorted distinct fingerprints, owners).

    The bucket stands for the leading bits, so 7 low bytes keep a fingerprint nearly whole; 4 do
    where a rare false match only costs time.
    """
    out: dict[str, list] = {n: [] for n in ("bucket", "chunk", "step", "width", "prints", "owners")}
    for step, width, values, owners in claims:
        low = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width]
        bucket = (values >> np.uint64(64 - bits)).astype(np.int64)
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(values) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            row = (int(bucket[a]), chunk, step, width, low[a:b].tobytes(), None if owners is None else owners[a:b].tobytes())
            for name, value in zip(out, row):
                out[name].append(value)
    return pa.table(out, schema=pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("step", pa.int32()),
                                           ("width", pa.int32()), ("prints", pa.binary()), ("owners", pa.binary())]))


def answer(claims: DataFrame) -> DataFrame:
    """For each published fingerprint: does another chunk have it, and with a lower owner?"""
    return claims.groupBy("bucket").applyInArrow(_compare, ANSWERED)


def _compare(claims: pa.Table) -> pa.Table:
    out: dict[str, list] = {n: [] for n in ("chunk", "step", "bucket", "n", "seen", "lower")}
    for step in claims["step"].unique().to_pylist():
        rows = claims.filter(pa.compute.equal(claims["step"], step))
        width, owned = rows["width"][0].as_py(), rows["owners"].null_count == 0
        sent = [np.frombuffer(p.as_buffer(), np.uint8).reshape(-1, width) for p in rows["prints"]]
        ends = np.cumsum([0, *map(len, sent)])
        wide = np.zeros((ends[-1], 8), np.uint8)
        np.concatenate(sent, out=wide[:, :width])
        keys = wide.view(np.uint64).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[heads, len(keys)])
        seen, lower = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        seen[order] = np.repeat(sizes > 1, sizes)
        if owned:
            owners = np.concatenate([np.frombuffer(o.as_buffer(), np.int64) for o in rows["owners"]])[order]
            lower[order] = np.repeat(np.minimum.reduceat(owners, heads), sizes) < owners
        for chunk, bucket, a, b in zip(rows["chunk"].to_pylist(), rows["bucket"].to_pylist(), ends[:-1], ends[1:]):
            row = (chunk, step, bucket, int(b - a), np.packbits(seen[a:b]).tobytes(), np.packbits(lower[a:b]).tobytes())
            for name, value in zip(out, row):
                out[name].append(value)
    return pa.table(out, schema=pa.schema([("chunk", pa.int64()), ("step", pa.int32()), ("bucket", pa.int32()),
                                           ("n", pa.int32()), ("seen", pa.binary()), ("lower", pa.binary())]))


def answers(table: pa.Table, step: int, column: str = "seen") -> np.ndarray:
    """The bits that answer the sorted distinct fingerprints which a chunk published in ``step``."""
    rows = table.filter(pa.compute.equal(table["step"], step)).sort_by("bucket")
    parts = [np.unpackbits(np.frombuffer(bits, np.uint8))[:n] for n, bits in zip(rows["n"].to_pylist(), rows[column].to_pylist())]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def cover_positions(lengths: np.ndarray, cover: tuple[int, ...], period: int) -> np.ndarray:
    """Whether each item of the documents lies at a cover position, counted from its document's start."""
    longest = int(lengths.max(initial=0))
    pattern = np.zeros(period, bool)
    pattern[list(cover)] = True
    pattern = np.resize(pattern, longest)
    return np.concatenate([np.zeros(0, bool), *(pattern[:n] for n in lengths)])


def within(marks: np.ndarray, back: int, offsets: np.ndarray) -> np.ndarray:
    """Items with a marked one among themselves and the next ``back`` items of their document."""
    n = int(offsets[-1])
    heads = offsets[np.searchsorted(offsets, marks, "right") - 1]
    change = np.bincount(np.maximum(marks - back, heads), minlength=n + 1) - np.bincount(marks + 1, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def spread(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Items inside any run of ``length`` that begins at one of the distinct ``starts``."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:n]) > 0
