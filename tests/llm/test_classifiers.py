"""Accuracy of the classifiers on documents that they did not learn from, and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabwise.llm import quality_rules, toxicity
from cabwise.llm.labels import training_rows
from cabwise.llm.quality_rules import quality_job
from cabwise.llm.toxicity import score_toxicity, toxicity_job
from cabwise.sources.tables import read_table


@pytest.mark.parametrize("job, label, least", [(toxicity_job, "toxic", 0.97), (quality_job, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    scored = job(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").where(f"{label} IS NOT NULL")
    right, rows, found = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*"), F.countDistinct("predicted")).first()
    assert right >= least and rows > 500 and found == 2


def test_inserted_letters_stay_close():
    marked = dict.fromkeys(["blockhead", "numbskull", "dunderpate"], 50)
    plain = ["block", "head", "under", "plate", "number", "skill", "header", "blocking", "the", "and", "round", "pattern"]
    table, bias = toxicity.learn_table(marked, plain)

    def margin(word):
        vectors, used = toxicity.word_vectors([word])
        return float(vectors[0] @ table[used]) + bias

    assert min(margin(w) for w in ["blockhead", "block-head", "blockkhead", "b.lockhead", "numbskul"]) > max(map(margin, plain))


@pytest.mark.parametrize("score", [score_toxicity, quality_rules.score_quality])
def test_odd_rows(spark, score):
    schema = "doc_id long, text string, score string"
    documents = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "word " * 5_000, None), (2, "a b", None)], schema)
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1)], "doc_id long, good int")
    for some in (labels, labels.limit(0)):
        labelled = training_rows(documents, some, "good", 1, -1, 10)
        found = score(documents, labelled).collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
        assert score(documents.limit(0), labelled).collect() == []
