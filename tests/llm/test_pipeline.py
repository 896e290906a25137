"""Stages of the document pipeline on rows without ids or with repeated ones; all texts are made up for the tests."""

import random

import corpus_pipeline

RANDOM = random.Random(5)
TEXTS = [" ".join("".join(RANDOM.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(6)]


def test_documents_without_an_own_id_stay(spark, tmp_path):
    rows = [(None, TEXTS[0]), (None, TEXTS[1]), (None, TEXTS[1]), (3, TEXTS[2]), (3, TEXTS[3]), (4, TEXTS[3]), (5, TEXTS[0]), (None, TEXTS[4])]
    docs = spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, source string")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = [(5, TEXTS[0]), (None, TEXTS[1]), (3, TEXTS[2]), (3, TEXTS[3]), (None, TEXTS[4])]
    assert sorted(((r.doc_id, r.text) for r in single.collect()), key=str) == sorted(expected, key=str)
    mixed = corpus_pipeline.mix_to_weights(spark, single, "")
    assert sorted(((r.doc_id, r.text) for r in mixed.collect()), key=str) == sorted(expected, key=str)

    items = [(None, " ".join(TEXTS[4].split()[10:30]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path))
    assert {r.text for r in clean.collect()} == set(TEXTS[:4])
