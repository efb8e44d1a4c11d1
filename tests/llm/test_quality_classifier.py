"""What the quality classifier is fitted to."""

from __future__ import annotations

from framevault.llm import quality_classifier


def test_every_labelled_row_has_the_same_chance(spark, monkeypatch):
    text = lambda i: None if i % 10 == 0 else "one text in many rows" if i % 3 == 0 else f"text number {i} of its own"
    docs = spark.createDataFrame([(i, text(i)) for i in range(6000)], "doc_id long, text string")
    fitted, fit = [], quality_classifier.fit_hinge
    monkeypatch.setattr(quality_classifier, "fit_hinge", lambda rows, *rest: fitted.append(rows) or fit(rows, *rest))
    quality_classifier.learn_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as quality"), sample_rows=600)
    rows, copy = fitted[-1], quality_classifier.ngram_slots(b"one text in many rows")
    assert 480 < len(rows) < 720
    assert 0.05 < sum(len(x) == 0 for x in rows) / len(rows) < 0.15
    assert 0.2 < sum(len(x) == len(copy) and (x == copy).all() for x in rows) / len(rows) < 0.4
