"""Quality of documents from a sparse set of readable rules over text statistics.

Shallow trees suggest rules: each path is a conjunction of limits on statistics.  A logistic
regression with an L1 penalty keeps the few that matter.  The model is an ordinary column expression,
so scoring runs inside Spark's generated code, without Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.labels import fold, training_rows
from cabwise.session import materialize, new_work_dir
from cabwise.sources.tables import read_table

MOST_ROWS = 10_000  # labelled documents learned from, for each label
TREES, DEPTH = 20, 3


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are shares or means, so they do not depend on its length alone."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    chars, words = F.length(text) + 1.0, count("\\S+") + 1.0
    return {
        "words": F.log(words),
        "word_length": chars / words,
        "capitals": count("[A-Z]") / chars,
        "digits": count("[0-9]") / chars,
        "stops": count("[.,]") / words,
        "symbols": count("[!-+/:-@\\[-`{-~]") / words,
        "repeats": count("(?<!\\S)(\\S++) \\1(?!\\S)") / words,
        "lines": count("\\n") / words,
        "different_words": F.size(F.array_distinct(F.split(text, "\\s+"))) / words,
    }


def _rules(node, path: tuple = ()):
    """The conjunctions (statistic, is above, limit) that lead to the nodes of a tree."""
    if path:
        yield path
    if node.subtreeDepth() > 0:
        split = node.split()
        limit = (split.featureIndex(), split.threshold())
        yield from _rules(node.leftChild(), (*path, (limit[0], False, limit[1])))
        yield from _rules(node.rightChild(), (*path, (limit[0], True, limit[1])))


def learn_rules(rows: DataFrame, names: list[str]) -> tuple[float, list[tuple[float, tuple]]]:
    """The intercept and the weighted rules learned from rows with statistics, a label and a weight."""
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _rules(tree._call_java("rootNode"))})
    if not rules:
        return 0.0, []
    held = rows.select("label", "weight", *(_holds(rule, names).cast("double").alias(f"r{k}") for k, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(held).select("label", "weight", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.001, maxIter=60, standardization=False, weightCol="weight")
    model = lasso.fit(held.cache())
    held.unpersist()
    return model.intercept, [(w, rule) for w, rule in zip(model.coefficients.toArray().tolist(), rules) if abs(w) > 1e-6]


def _holds(rule: tuple, names: list[str]) -> Column:
    limits = (F.col(names[k]) > limit if above else F.col(names[k]) <= limit for k, above, limit in rule)
    return reduce(lambda a, b: a & b, limits)


def score_quality(documents: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``documents`` with ``score``, the chance of label 1 given the whole text.

    ``labelled`` has the columns text, label (0 or 1) and weight.  A null text is scored as an empty one.
    With one label only, the rules are empty and that label's share is the score.
    """
    spark = documents.sparkSession
    names = list(statistics(F.col("text")))
    rows = materialize(labelled.select("label", "weight", *(c.alias(n) for n, c in statistics(F.col("text")).items())), new_work_dir(spark, "statistics"))
    seen = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(seen) < 2:
        return documents.withColumn("score", F.lit(float(seen[0]) if seen else 0.5))
    intercept, rules = learn_rules(rows, names)
    stats = F.struct(*(c.alias(n) for n, c in statistics(F.col(text)).items()))
    scored = documents.withColumn("_statistics", stats)
    prefixed = [f"_statistics.{n}" for n in names]
    total = reduce(lambda a, b: a + b, (F.when(_holds(rule, prefixed), w).otherwise(0.0) for w, rule in rules), F.lit(intercept))
    return scored.withColumn("score", 1 / (1 + F.exp(-total))).drop("_statistics")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the fold 1 of 3 is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labelled = training_rows(documents, read_table(spark, tables_dir, "labels"), "quality", 3, 1, MOST_ROWS)
    scored = score_quality(documents, labelled)
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
