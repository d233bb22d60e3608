"""Benchmark passages in training documents, found with suffix arrays of the documents.

A benchmark passage is a window of words.  A filter of bounded size, made from all windows, goes to
every task and tells which suffixes of the documents may begin with one; few others get past it.
Those suffixes are dealt to shards by their first words and sorted, and each window is searched in
the array of its shard by bisection, on the words themselves.  A passage counts once however many
documents and items have it, so a heading that thousands of both share costs their sum.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.text import LOWER, NOT_ALPHANUMERIC, blocks, buffers, mix, word_prints
from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_table

MOST_BITS = 1 << 29  # of the filter; beyond 33 million windows it lets more suffixes through
WINDOW_BITS, SLOTS = 16, 4  # bits of the filter for each window, and how many of them are set
PAGE = 1 << 12  # bytes of the filter in one row
SHARD_SUFFIXES = 100_000

_TO_SPACES = bytes(0x20 if NOT_ALPHANUMERIC[b] else int(LOWER[b]) for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPOTS = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("passage", pa.binary())])


def _runs(words: np.ndarray, rows: np.ndarray, lengths: list[int]):
    """For each length: where runs of so many words of one document start, and their fingerprints."""
    total = np.zeros(len(words), np.uint64)
    for n in range(1, min(max(lengths, default=0), len(words)) + 1):
        total = total[:len(words) - n + 1] * _FACTOR + words[n - 1:]
        if n in lengths:
            yield n, mix(total + np.uint64(n))


def _slot(prints: np.ndarray, k: int, size: int) -> np.ndarray:
    return (mix(prints + np.uint64(k)) if k else prints) & np.uint64(size - 1)


def _passages(benchmark: DataFrame, window: int, item_id: str, item_text: str) -> DataFrame:
    """Each distinct window of the items: its words, their number, a fingerprint, and the items that have it."""

    def cut(batches):
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"].to_pylist()):
                tokens = text.translate(_TO_SPACES).split()
                words, rows = word_prints(LOWER[np.frombuffer(text, np.uint8)], np.array([0, len(text)]), NOT_ALPHANUMERIC)
                for n, prints in _runs(words, rows, [min(window, len(tokens))]):
                    passages = [b" ".join(tokens[k:k + n]) for k in range(len(prints))]
                    yield pa.RecordBatch.from_pydict({
                        "item_id": pa.array([item.as_py()] * len(prints), pa.string()), "passage": pa.array(passages, pa.binary()),
                        "length": pa.array([n] * len(prints), pa.int32()), "print": prints.view(np.int64)})

    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).cast("binary").alias("text")).where("text IS NOT NULL")
    cuts = items.mapInArrow(cut, "item_id string, passage binary, length int, print long")
    ids = F.transform(F.array_sort(F.collect_set(F.struct("item_id"))), lambda i: i["item_id"])
    found = cuts.groupBy("passage", "length", "print").agg(ids.alias("items"))
    return materialize(found.withColumn("owners", F.sha2(F.to_json("items"), 256)), new_work_dir(benchmark.sparkSession, "passages"))


def _filter(passages: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A Bloom filter of all fingerprints, MOST_BITS long at most, and the lengths that passages have."""
    count = passages.count()
    size = min(MOST_BITS, max(8 * PAGE, 1 << (WINDOW_BITS * count).bit_length()))

    def fill(batches):
        bits = np.zeros(size // 8, np.uint8)
        for batch in batches:
            for k in range(SLOTS):
                slot = _slot(batch["print"].to_numpy().view(np.uint64), k, size)
                np.bitwise_or.at(bits, slot >> np.uint64(3), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
        pages = np.flatnonzero(bits.reshape(-1, PAGE).any(1))
        yield pa.RecordBatch.from_pydict({"page": pages.astype(np.int32), "bits": pa.array([bits[p * PAGE:(p + 1) * PAGE].tobytes() for p in pages], pa.binary())})

    def unite(rows: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in rows["bits"].to_pylist()])
        return pa.table({"page": rows["page"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    schema = "page int, bits binary"
    bits = np.zeros(size // 8, np.uint8)
    for row in passages.select("print").mapInArrow(fill, schema).groupBy("page").applyInArrow(unite, schema).toLocalIterator():
        bits[row.page * PAGE:(row.page + 1) * PAGE] = np.frombuffer(row.bits, np.uint8)
    return bits, [r.length for r in passages.select("length").distinct().collect()]


def _scanner(known):
    def scan(batches):
        """The number of words of each text, and its suffixes that may begin with a passage, cut to that length."""
        bits, lengths = known.value
        for batch in batches:
            data, offsets = buffers(batch["text"])
            counts, sizes, starts, runs, passages = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], [], []
            for a, b in blocks(offsets):
                words, rows = word_prints(LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a], NOT_ALPHANUMERIC)
                at, length = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for n, prints in _runs(words, rows, lengths):
                    maybe = np.arange(len(prints))
                    for k in range(SLOTS):
                        slot = _slot(prints[maybe], k, 8 * len(bits))
                        maybe = maybe[(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    maybe = maybe[rows[np.searchsorted(rows, maybe, "right")] - maybe >= n]
                    at.append(maybe)
                    length.append(np.full(len(maybe), n))
                at, length = np.concatenate(at), np.concatenate(length)
                order = np.argsort(at, kind="stable")
                at, length = at[order], length[order]
                ends = np.searchsorted(at, rows)
                for k in np.flatnonzero(np.diff(ends)):
                    tokens = data[offsets[a + k]:offsets[a + k + 1]].tobytes().translate(_TO_SPACES).split()
                    own = at[ends[k]:ends[k + 1]] - rows[k]
                    starts.append(own)
                    passages += [b" ".join(tokens[s:s + n]) for s, n in zip(own.tolist(), length[ends[k]:ends[k + 1]].tolist())]
                runs.append(length)
                counts.append(np.diff(rows))
                sizes.append(np.diff(ends))
            spots = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int32()) for x in (starts, runs)] + [pa.array(passages, pa.binary())], fields=list(_SPOTS))
            ends = pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))], pa.int32())
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(ends, spots)],
                                             names=[batch.schema.names[0], "n_words", "spots"])

    return scan


def _search(suffixes: pa.Table, passages: pa.Table) -> pa.Table:
    """The passages with which suffixes of the shard begin."""
    array = sorted(suffixes["passage"].to_pylist())
    at = [(k, p, bisect_left(array, p)) for k, p in enumerate(passages["passage"].to_pylist())]
    return passages.select(["passage", "owners"]).take(pa.array([k for k, p, i in at if i < len(array) and array[i] == p], pa.int64()))


def search_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id",
                     text: str = "text", item_id: str = "item_id", item_text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What ``find_passages`` returns, with ``item_set``, and the items of each such set: item_set, items.

    Documents that share passages with the same items have the same ``item_set``; it is null without any.
    """
    spark = documents.sparkSession
    passages = _passages(benchmark, window, item_id, item_text)
    known = spark.sparkContext.broadcast(_filter(passages))
    kind = dict(documents.dtypes)[doc_id]
    scanned = documents.select(F.col(doc_id), F.col(text).cast("binary").alias("text")).mapInArrow(
        _scanner(known), f"`{doc_id}` {kind}, n_words long, spots array<struct<start:int,length:int,passage:binary>>")
    # Numbers of rows hold once they are stored.
    scanned = scanned.select(F.col(doc_id).alias("id"), "n_words", "spots", F.monotonically_increasing_id().alias("row"))
    scanned = materialize(scanned, new_work_dir(spark, "suffixes"))
    spots = scanned.select("row", F.inline("spots"))

    shards = 1 + (scanned.agg(F.sum(F.size("spots"))).first()[0] or 0) // SHARD_SUFFIXES
    shard = F.pmod(F.xxhash64("passage"), F.lit(shards)).alias("shard")
    suffixes = spots.select("passage").distinct().select(shard, "passage").groupBy("shard")
    shared = suffixes.cogroup(passages.select(shard, "passage", "owners").groupBy("shard")).applyInArrow(_search, "passage binary, owners string")
    shared = materialize(shared, new_work_dir(spark, "shared"))

    hits = spots.join(shared, "passage").select("row", "start", (F.col("start") + F.col("length")).alias("end"), "owners")
    in_order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = hits.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("part", F.sum("opens").over(in_order))
    merged = parts.groupBy("row", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("owners").alias("owners"))
    matches = merged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length")))).alias("matches"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("owners")))).alias("owners"))
    matches = materialize(matches.withColumn("item_set", F.sha2(F.array_join("owners", ","), 256)), new_work_dir(spark, "matches"))

    sets = matches.select("item_set", "owners").distinct().select("item_set", F.explode("owners").alias("owners"))
    members = passages.groupBy("owners").agg(F.first("items").alias("items"))
    items = sets.join(members, "owners").select("item_set", F.explode("items").alias("item_id")).groupBy("item_set").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("item_id"))), lambda i: i["item_id"]).alias("items"))
    found = scanned.join(matches, "row", "left").select(
        F.col("id").alias(doc_id), "n_words", F.coalesce("matches", F.array().cast("array<struct<start:int,length:int>>")).alias("matches"), "item_set")
    return found, items


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: n_words, and ``matches``, its longest stretches of words that passages of the items cover.

    Words are runs of ASCII letters and digits, lower-cased, and non-ASCII characters.  A passage is
    ``window`` consecutive words of an item, or all words of a shorter one; each match has its first
    word, counted from 0, and its length.  Null texts have no words, and items without words match
    nothing.  Null ids and repeated rows are kept as they are; other columns are ignored.
    """
    return search_benchmark(documents, benchmark, window, doc_id, text, item_id, item_text)[0].drop("item_set")


def passage_report(found: DataFrame, items: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Words inside matches, the items matched, and whether there are any, from ``search_benchmark``."""
    digests = items.select("item_set", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["length"])
    return found.join(digests, "item_set", "left").select(
        doc_id, "n_words", hit.alias("n_hit"), F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return passage_report(*search_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")))
