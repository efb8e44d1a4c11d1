"""What the near-duplicate join moves to tell whether documents are close."""

from __future__ import annotations

import random

import numpy as np

from framevault.llm import jaccard_join
from framevault.llm.jaccard_join import least_difference, parity_sketch


def test_sketches_never_exceed_the_true_difference():
    rng = np.random.default_rng(5)
    for size in (1, 7, 60, 900):
        for own in (0, 1, size // 8, size):
            both = rng.integers(0, 1 << 63, size, np.uint64)
            a, b = both, np.concatenate([both[own:], rng.integers(0, 1 << 63, own, np.uint64)])
            apart = len(np.setxor1d(a, b))
            bound = least_difference(parity_sketch(a), parity_sketch(b))
            assert apart * 0.35 - 4 <= bound <= apart


def test_shingles_travel_only_for_documents_that_may_be_close(spark, monkeypatch):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = words(100)
    texts = [" ".join(words(60) + passage + words(60)) for _ in range(5)]
    texts.append(texts[2] + " and a little more")
    moved, write = {}, jaccard_join.written

    def written(df, label):
        moved.setdefault(label, []).append(out := write(df, label))
        return out

    monkeypatch.setattr(jaccard_join, "written", written)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 2}
    assert sum(x.count() for x in moved["bounds"]) > 1
    assert sum(x.count() for x in moved["shingles"]) == 2
