"""Toxic documents, found by a string-kernel support vector machine.

The kernel compares two words by the three-letter subsequences that they share; a subsequence may
skip letters, at a discount for each, so insults with letters inserted or left out stay close to
the ones learned.  The machine is trained on words that mark the sentences of toxic documents, in
the space that a few landmark words span (Nystroem).  Its decision is linear in the subsequences, so
landmarks and weights fold into one table, and scoring a text takes time in proportion to its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.labels import fold, training_rows
from cabwise.llm.text import LOWER, SPACES, blocks, buffers, word_bounds
from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_table

MOST_ROWS = 4_000  # labelled documents learned from, for each label
MOST_WORDS = 4_000  # marked, plain and hard plain words learned from, each
LANDMARKS = 300
TOP = 6  # words of a document that its score rests on

DECAY = 0.6  # of a subsequence's weight, for each letter that it spans
REACH = 5  # letters that a subsequence spans at most
GAPS = [(a, b) for b in range(2, REACH) for a in range(1, b)]
LETTERS = 64
MARK = 60  # punctuation, and the space within a s-p-a-c-e-d word written with spaces

# Letters, then all digits as one, then the bytes of other characters, then punctuation.
_CLASSES = np.full(256, MARK, np.int32)
_CLASSES[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CLASSES[ord("0"):ord("9") + 1] = 27
_CLASSES[0x80:] = 28 + np.arange(128) % 32
_CLASSES[SPACES] = 0


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes, and the words' starts and sizes; single letters in a row make one word."""
    data = LOWER[data]
    spaces = SPACES[data]
    padded = np.r_[True, True, spaces, True, True]
    lone = ~padded[1:-1] & padded[:-2] & padded[2:]
    joint = spaces & lone[:-2] & lone[2:]
    data = np.where(joint, np.uint8(ord("-")), data)
    starts, ends, rows = word_bounds(data, offsets, SPACES)
    return _CLASSES[data], starts, ends - starts, rows


def _codes(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """For each gap pattern: its weight, and the number of the subsequence at each letter (0: none)."""
    room = np.zeros(len(letters), np.int32)
    if len(starts):
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        room[np.repeat(starts, sizes) + inside] = np.repeat(sizes, sizes) - inside
    longer = np.r_[letters, np.zeros(REACH, np.int32)]
    n = len(letters)
    for a, b in GAPS:
        code = (letters * LETTERS + longer[a:a + n]) * LETTERS + longer[b:b + n]
        yield DECAY ** (b + 1), np.where(room > b, code, 0)


def _norms(sizes: np.ndarray) -> np.ndarray:
    squares = sum(np.maximum(0, sizes - b) * DECAY ** (2 * (b + 1)) for _, b in GAPS)
    return np.sqrt(np.maximum(squares, DECAY ** 6))


def word_vectors(words: list[str], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Normalised subsequence weights, one row for each word, and the subsequences in the columns.

    ``used`` names the columns; without it there is one for each subsequence that occurs.
    """
    texts = [w.encode() for w in words]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    letters, starts, sizes, _ = _letters(np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8), offsets)
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    pairs = [(owner[code > 0], code[code > 0], weight) for weight, code in _codes(letters, starts, sizes)]
    used = np.unique(np.concatenate([code for _, code, _ in pairs])) if used is None else used
    out = np.zeros((len(words), len(used) + 1), np.float32)
    for row, code, weight in pairs:
        column = np.searchsorted(used, code)
        known = column < len(used)
        known[known] = used[column[known]] == code[known]
        np.add.at(out, (row[known], column[known]), weight)
    out = out[:, :-1]
    return out / _norms(np.array([len(t) for t in texts]))[:, None], used


def _machine(features: np.ndarray, signs: np.ndarray, weights: np.ndarray, cost: float = 20.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method; the last weight is the bias."""
    x = np.c_[features, np.ones(len(features))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        short = signs * (x @ w) < 1
        active, pull = x[short], weights[short, None]
        hessian = np.eye(len(w)) + cost * active.T @ (active * pull)
        new = np.linalg.solve(hessian, cost * active.T @ (signs[short] * weights[short]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def learn_table(marked: dict[str, int], plain: list[str]) -> tuple[np.ndarray, float]:
    """The weight of every subsequence, and the bias, from words of toxic and of other sentences.

    ``marked`` tells how often each word was seen, the most frequent first: its say in the training.
    """
    first = list(marked)[:LANDMARKS * 2 // 3]
    landmarks, used = word_vectors(first + plain[:LANDMARKS - len(first)])
    words = [*marked, *plain]
    kernel = np.concatenate([word_vectors(words[k:k + 500], used)[0] @ landmarks.T for k in range(0, len(words), 500)])
    signs = np.r_[np.ones(len(marked)), -np.ones(len(plain))]
    values, axes = np.linalg.eigh(landmarks @ landmarks.T)
    axes = axes[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    seen = np.fromiter(marked.values(), float)
    balance = np.r_[seen * len(plain) / seen.sum(), np.ones(len(plain))]
    w = _machine(kernel @ axes, signs, balance)
    table = np.zeros(LETTERS ** 3, np.float32)
    table[used] = landmarks.T @ (axes @ w[:-1])
    return table, float(w[-1])


def _margins(data, offsets, table, bias):
    """The machine's margin for each word, and the documents' offsets among the words."""
    letters, starts, sizes, rows = _letters(data, offsets)
    total = np.zeros(len(letters), np.float32)
    for weight, code in _codes(letters, starts, sizes):
        total += np.float32(weight) * table[code]
    return (np.add.reduceat(total, starts) / _norms(sizes) + bias if len(starts) else np.zeros(0)), starts, sizes, rows


def _top_margins(texts: DataFrame, text: str, model) -> DataFrame:
    """``texts`` without the text, with ``top``: the TOP largest margins of words, -2 where there are fewer."""
    others = [f for f in texts.schema if f.name != text]
    schema = texts.select(*(f"`{f.name}`" for f in others), F.array(F.lit(0.0)).alias("_top")).schema

    def score(batches):
        table, bias = model.value
        for batch in batches:
            data, offsets = buffers(batch[text])
            top = np.full((len(offsets) - 1, TOP), -2.0)
            for a, b in blocks(offsets):
                margins, _, _, rows = _margins(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], table, bias)
                for k in range(b - a):
                    own = margins[rows[k]:rows[k + 1]]
                    if len(own) > TOP:
                        own = np.partition(own, -TOP)[-TOP:]
                    top[a + k, :len(own)] = np.maximum(np.sort(own)[::-1], -2.0)
            top = pa.FixedSizeListArray.from_arrays(pa.array(top.ravel()), TOP).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), top], names=[*(f.name for f in others), "_top"])

    return texts.mapInArrow(score, schema)


def _marked_words(labelled: DataFrame) -> tuple[dict[str, int], list[str]]:
    """Words that mark sentences of toxic documents, and a sample of the others; both lists are bounded."""
    sentences = labelled.select("label", F.explode(F.split(F.lower("text"), "[.!?\\n]+")).alias("sentence"))
    words = sentences.select("label", F.split("sentence", "[\\s,;:]+").alias("words"))
    # A word counts once for each word that follows it: copies of a sentence add nothing.
    following = F.explode(F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, 1_000_000_000).alias("next"))).alias("pair")
    pairs = words.select("label", following).select("label", "pair.*").where("length(word) BETWEEN 3 AND 40").distinct()
    counts = pairs.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    counts = materialize(counts, new_work_dir(labelled.sparkSession, "words"))
    toxic, clean, different = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("clean"), F.count(F.lit(1))).first())
    share = min(max(toxic / max(1, toxic + clean), 1e-6), 1 - 1e-6)
    seen = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0.0))
    # Among so many words, chance alone brings a surprise of the logarithm of their number.
    telling = (F.col("toxic") > (1 + share) / 2 * seen) & (surprise > float(np.log(different + 1)) + 1)
    marked = counts.where((F.col("toxic") > 0) & telling).orderBy(F.desc("toxic"), "word").limit(MOST_WORDS)
    plain = counts.where((F.col("clean") > 0) & ~telling).orderBy(F.xxhash64("word")).limit(MOST_WORDS)
    return {r.word: r.toxic for r in marked.collect()}, [r.word for r in plain.collect()]


def _hard_words(labelled: DataFrame, model) -> list[str]:
    """Words of clean documents that the machine takes for insults, the worst first."""

    def worst(batches):
        table, bias = model.value
        for batch in batches:
            data, offsets = buffers(batch["text"])
            for a, b in blocks(offsets):
                own = data[offsets[a]:offsets[b]]
                margins, starts, sizes, _ = _margins(own, offsets[a:b + 1] - offsets[a], table, bias)
                wrong = np.flatnonzero((margins > -0.7) & (sizes <= 40))
                words = [own[s:s + n].tobytes().decode(errors="ignore") for s, n in zip(starts[wrong], sizes[wrong])]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(margins[wrong].astype(float))], names=["word", "margin"])

    rows = labelled.where("label = 0").select(F.col("text").cast("binary").alias("text")).mapInArrow(worst, "word string, margin double")
    return [r.word for r in rows.groupBy("word").agg(F.max("margin").alias("margin")).orderBy(F.desc("margin"), "word").limit(MOST_WORDS).collect()]


def score_toxicity(documents: DataFrame, labelled: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """All rows and columns of ``documents`` with ``score``, the chance that the whole text is toxic.

    Without ``keep_text`` the text column is left out, which spares its way back from Python.

    ``labelled`` has the columns text, label (1: toxic) and weight, and a bounded number of rows.  Null
    and empty texts get the lowest score.  Without marked words in it, every score is 0.
    """
    spark = documents.sparkSession
    labelled = materialize(labelled, new_work_dir(spark, "labelled"))
    marked, plain = _marked_words(labelled)
    prepared = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")).cast("binary"))
    prepared = prepared if keep_text else prepared.drop(text)
    if not marked or not plain:
        return prepared.drop("_text").withColumn("score", F.lit(0.0))
    send = spark.sparkContext.broadcast
    hard = _hard_words(labelled, send(learn_table(marked, plain)))
    model = send(learn_table(marked, [w for w in hard if w not in marked] + plain))
    known = _top_margins(labelled.withColumn("text", F.col("text").cast("binary")), "text", model).toPandas()
    tops, signs = np.stack(known["_top"]), np.where(known["label"] == 1, 1.0, -1.0)
    *slopes, offset = _calibrate(tops, signs, known["weight"].to_numpy(float))
    scored = _top_margins(prepared, "_text", model)
    total = sum((slope * F.col("_top")[k] for k, slope in enumerate(slopes)), F.lit(offset))
    return scored.withColumn("score", 1 / (1 + F.exp(-total))).drop("_top")


def _calibrate(x: np.ndarray, signs: np.ndarray, weights: np.ndarray) -> list[float]:
    """Slopes and offset that turn margins into chances: a logistic fit with a small ridge."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weights * (chance - (signs > 0))) + 0.1 * w
        hessian = (x * (weights * chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return w.tolist()


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; the fold 0 of 5 is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labelled = training_rows(documents, read_table(spark, tables_dir, "labels"), "toxic", 5, 0, MOST_ROWS)
    scored = score_toxicity(documents, labelled, keep_text=False)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
