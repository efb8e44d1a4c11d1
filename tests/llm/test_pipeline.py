"""Pipeline stages on documents that have no id or share one."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))


def _documents(spark, rows):
    return spark.createDataFrame([(i, x, "en", "s", len(x)) for i, x in rows], SCHEMA)


def test_near_duplicates_keep_every_other_document(spark):
    texts = [_prose(i) for i in range(5)]
    rows = [(1, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4])]
    copies = [(5, texts[0]), (None, texts[0] + " more"), (None, texts[1] + " more"), rows[3]]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _documents(spark, rows + copies), "")
    assert sorted(x.text.removesuffix(" more") for x in kept.collect()) == sorted(texts)


def test_leaks_drop_no_other_document(spark, tmp_path):
    texts = [_prose(i) for i in range(4)]
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _documents(spark, [(None, texts[0]), (None, texts[1]), (5, texts[0]), (5, texts[2]), (6, texts[3])])
    assert sorted(x.text for x in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == sorted(texts[1:])
