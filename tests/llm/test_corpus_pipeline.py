"""What each stage removes, on a small table made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(n))
    passage, clean = prose(30), [prose(100) for _ in range(60)]
    rows = [(k, t) for k, t in enumerate(clean)]
    toxic = [(100 + k, f"{prose(40)} dunderpate {prose(40)}") for k in range(40)]
    rows += toxic + [(200, clean[0]), (200, clean[0]), (None, clean[1].replace(" ", "\n", 3))]
    rows += [(300, " ".join(clean[2].split()[:-1])), (400, f"{prose(50)} {passage} {prose(10)}"), (None, None), (None, "")]
    spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, copies string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 0) for k in range(60)] + [(i, 1) for i, _ in toxic[:30]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert k == 4 or out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left.append(docs.count())
    assert left[:4] == [67, 63, 62, 61]
    words = sum(len((r.text or "").split()) for r in docs.collect())
    assert abs(words - 1.5 * 6_000) <= 100
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == left[4]


CLASHING = "doc_id long, text string, source string, score double, copy string, row int, doc string, _row int, label string, `a.b` int"


def _store(spark, folder, rows, toxic):
    spark.createDataFrame(rows, CLASHING).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(toxic, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_own_columns_stay_through_all_stages(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(n))
    rows = [(k, prose(60) + " dunderpate" * (k % 2) + prose(20), "s", 0.25, "mine", k, "d", -k, None, 7) for k in range(60)]
    docs = _store(spark, tmp_path, rows, [(k, k % 2) for k in range(60)])
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    assert docs.columns == [*spark.createDataFrame([], CLASHING).columns, "copy_number"]
    kept = {tuple(r)[:-1] for r in docs.collect()}
    assert kept and kept <= set(rows)


def test_empty_tables_pass_every_stage(spark, tmp_path):
    docs = _store(spark, tmp_path, [], [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_files_split_anew_between_jobs(spark, tmp_path, stage):
    rng = random.Random(5)
    prose = [" ".join(str(rng.randrange(10**6)) for _ in range(40)) for _ in range(60)]
    rows = [(k, t) for k, t in enumerate(prose + prose[:30])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(9, "doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "128m")  # a task for each file
        left = stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
        spark.conf.set(setting, "1")  # a few tasks for all files
        assert sorted(r.text for r in left.collect()) == sorted(prose)
    finally:
        spark.conf.set(setting, before)
