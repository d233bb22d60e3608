"""Near copies of documents, found with MinHash tables and confirmed on full shingle sets.

A table's key combines one fingerprint of a first collection with one of a second.  Two collections
of HALVES fingerprints thus give HALVES * HALVES tables, for the hashing that 2 * HALVES would need.
Documents that agree on a key may be near copies.  Three steps keep the exact comparison small:
documents with the same set stand for each other; a document whose own shingles are rare among the
candidates cannot reach the similarity and drops out; what is left is compared in full within each
group of candidates, and groups too large for a task are compared in pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm import repeats
from cabwise.llm.components import connected_components
from cabwise.llm.text import LOWER, SPACES, blocks, buffers, mix, run_prints, word_prints
from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_table

# Minhashes in one fingerprint, and fingerprints in a collection: pairs with a similarity of 0.8
# share a key with a chance of 0.9996, those with 0.85 of 0.99998.
HASHES, HALVES = 3, 12
BLOCK_SETS = 1_500  # sets compared by one task, half of them from either block

_FACTORS = np.random.RandomState(7).randint(1, 1 << 62, 2 * HALVES * HASHES, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(data, offsets, length):
    """Distinct shingles of each document, sorted, with the documents' offsets; short texts are one shingle."""
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in blocks(offsets):
        words, rows = word_prints(LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a], SPACES)
        counts = np.diff(rows)
        room = np.repeat(rows[1:], counts) - np.arange(len(words))
        starts = np.flatnonzero(room >= length)
        found, owner = run_prints(words, length, starts), np.repeat(np.arange(b - a), counts)[starts]
        short = np.flatnonzero((counts > 0) & (counts < length))
        whole = [run_prints(words[rows[k]:rows[k + 1]], int(counts[k]))[:1] for k in short]
        found, owner = np.concatenate([found, *whole]), np.concatenate([owner, short])
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        values.append(found[new])
        sizes.append(np.bincount(owner[new], minlength=b - a))
    return np.concatenate(values), np.r_[0, np.cumsum(np.concatenate(sizes))]


def _names(values, rows):
    """A fingerprint of each whole set, as its name; null for empty sets."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(values), dtype=np.uint64)]
    names = mix(sums[rows[1:]] - sums[rows[:-1]] + np.diff(rows).astype(np.uint64)).view(np.int64)
    return pa.array(names, mask=np.diff(rows) == 0)


def _sketcher(length):
    def sketch(batches):
        for batch in batches:
            data, offsets = buffers(batch["text"])
            values, rows = _shingles(data, offsets, length)
            filled = np.flatnonzero(np.diff(rows))
            keys = np.zeros((len(rows) - 1, 2 * HALVES), np.uint64)
            for k in range(2 * HALVES if len(filled) else 0):
                low = [np.minimum.reduceat(values * _FACTORS[k * HASHES + j], rows[filled]) for j in range(HASHES)]
                keys[filled, k] = run_prints(np.stack(low, 1).ravel(), HASHES, np.arange(len(filled)) * HASHES) + np.uint64(k)
            keys = pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), 2 * HALVES).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], _names(values, rows), pa.array(np.diff(rows)), keys],
                                             names=["id", "name", "n_shingles", "keys"])

    return sketch


def _candidates(sets: DataFrame) -> DataFrame:
    """(table key, name) of all sets that share a key with another one."""
    spark = sets.sparkSession
    half = F.posexplode("keys").alias("slot", "half")
    halves = sets.select("name", half).withColumn("first", F.col("slot") < HALVES)
    # A pair of halves can only be shared if either half is.
    shared = materialize(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half"), new_work_dir(spark, "halves"))
    own = halves.join(shared, "half", "left_semi").groupBy("name").agg(
        F.collect_set(F.when(F.col("first"), F.col("half"))).alias("a"), F.collect_set(F.when(~F.col("first"), F.col("half"))).alias("b"))
    keys = own.select("name", "b", F.explode("a").alias("x")).select("name", "x", F.explode("b").alias("y"))
    return materialize(keys.select("name", F.xxhash64("x", "y").alias("key")), new_work_dir(spark, "tables"))


def _with_partner(keys: DataFrame) -> DataFrame:
    """(a, b): each set that shares a key, tied to the key's least set."""
    least = keys.groupBy("key").agg(F.min("name").alias("b"), F.max("name").alias("top")).where("b < top").select("key", "b")
    least = materialize(least, new_work_dir(keys.sparkSession, "leaders"))
    return keys.join(least, "key").select(F.col("name").alias("a"), "b").distinct()


def _common_sets(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(name, shingles) of the sets of which at least ``percent`` % occur in other sets too."""
    packed, bits = repeats.pack(texts, "name", "text")
    by_chunk = packed.groupBy("chunk")

    def read(table):
        names, data, offsets = repeats.unpack(table)
        values, rows = _shingles(data, offsets, length)
        own = _names(values, rows).to_numpy(zero_copy_only=False)
        names = np.array(names, np.int64)
        # An id may stand for several texts; only the text of this name counts, and once.
        firsts: dict[int, int] = {}
        for k in np.flatnonzero(own == names):
            firsts.setdefault(int(names[k]), k)
        right = np.zeros(len(names), bool)
        right[list(firsts.values())] = True
        keep = np.repeat(right, np.diff(rows))
        sizes = np.diff(rows)[right]
        return names[right], values[keep], np.r_[0, np.cumsum(sizes)]

    def publish(key, table):
        return repeats.published(key[0].as_py(), bits, [(0, 5, np.unique(read(table)[1]), None)])

    def keep(key, table, answers):
        names, values, rows = read(table)
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        common = ((counts > 1) | repeats.answers(answers, 0))[inverse]
        found = np.diff(np.r_[0, np.cumsum(common)][rows])
        stay = np.flatnonzero(100 * found >= percent * np.diff(rows))
        return pa.table({"name": pa.array(names[stay], pa.int64()),
                         "shingles": pa.array([values[rows[k]:rows[k + 1]].tobytes() for k in stay], pa.binary())})

    answers = repeats.answer(by_chunk.applyInArrow(publish, repeats.PUBLISHED))
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(keep, "name long, shingles binary")


def _linker(percent):
    def link(table: pa.Table) -> pa.Table:
        """Compare all sets of a group in full; each is tied to the first one of its local component."""
        names = table["name"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, ids, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(ids, kind="stable")
        holders, heads = owner[order], np.r_[0, np.cumsum(df)]
        rows, label = np.r_[0, np.cumsum(sizes)], np.arange(len(sets))
        for k in range(len(sets)):
            own = ids[rows[k]:rows[k + 1]]
            own = own[df[own] > 1]
            if 100 * len(own) < percent * sizes[k]:
                continue
            at = np.repeat(heads[own] - np.r_[0, np.cumsum(df[own])[:-1]], df[own]) + np.arange(df[own].sum())
            both = np.bincount(holders[at], minlength=len(sets))
            linked = np.flatnonzero(100 * both >= percent * (sizes + sizes[k] - both))
            labels = np.unique(label[linked])
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
        tied = np.flatnonzero(label != np.arange(len(sets)))
        return pa.table({"a": names[tied], "b": names[label[tied]]})

    return link


def _links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Edges that join all sets of a group which a chain of exact links connects."""
    blocks_of = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / (BLOCK_SETS / 2)).cast("int").alias("blocks"))
    placed = sets.join(groups.withColumnRenamed("node", "name"), "name").join(blocks_of, "label")
    block = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    # Blocks meet in pairs; a group of one or two blocks is a single task's work.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("block"))
    paired = placed.withColumn("block", block).withColumn("other", F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0)))))
    keyed = paired.select("name", "shingles", "label", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return keyed.groupBy("label", "i", "j").applyInArrow(_linker(percent), "a long, b long")


def group_near_copies(documents: DataFrame, percent: int = 80, shingle_words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_shingles and component_id, the smallest id that links lead to.

    Two documents are linked if their sets of ``shingle_words``-word shingles (ASCII letters lower-cased,
    ASCII white space between words) have a Jaccard similarity of ``percent`` % or more; a shorter text
    is one shingle.  Null, empty and blank texts have no shingles and no links.  Null ids come last;
    repeated rows belong together.  Columns beside ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = rows.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _sketcher(shingle_words), "id long, name long, n_shingles long, keys array<long>")
    sketches = materialize(sketches, new_work_dir(spark, "sketches"))
    sets = sketches.where("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("id"), F.first("keys").alias("keys"))
    sets = materialize(sets, new_work_dir(spark, "sets"))
    keys = _candidates(sets)
    alive = _with_partner(keys).select(F.explode(F.array("a", "b")).alias("name")).distinct()
    texts = rows.join(sets.join(alive, "name").select("name", F.col("id").alias("own")), F.col("id").eqNullSafe(F.col("own"))).select("name", "text")
    common = materialize(_common_sets(texts, shingle_words, percent), new_work_dir(spark, "common"))
    groups = connected_components(_with_partner(keys.join(common.select("name"), "name", "left_semi")))
    joined = connected_components(materialize(_links(common, groups, percent), new_work_dir(spark, "links")))
    labelled = sets.select("name", "id").join(joined.withColumnRenamed("node", "name"), "name", "left").withColumn("label", F.coalesce("label", "name"))
    smallest = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    component = materialize(labelled.join(smallest, "label").select("name", "component_id"), new_work_dir(spark, "near-copies"))
    found = sketches.join(component, "name", "left")
    return found.select(F.col("id").alias(doc_id), "n_shingles", F.when(F.col("name").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    found = group_near_copies(read_table(spark, tables_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
