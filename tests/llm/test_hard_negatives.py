"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from framevault.llm import hard_negatives as mining


def by_hand(rows, is_anchor):
    """``rows`` are (id, label, vector); the first of rows with one id counts."""
    kept = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            kept[key] = min(kept.get(key, (math.inf,)), (label, [math.floor(256 * x) for x in vector]))
    out = []
    for a, (label, vector) in kept.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), key, other) for key, (other, v) in kept.items() if key != a)
        for order, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -order <= 100 * -s[0] <= 95 * -order][:3]
            out += [(a, positive, i + 1, n, -order, -s) for i, (s, n, _) in enumerate(fits)]
    return sorted(out)


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, 1.5) for r in rows], "vec_id long, label int, embedding array<double>, score double")
    vectors = mining.store_vectors(table.repartition(3))
    return sorted(map(tuple, mining.hard_negatives(vectors, vectors.table.filter(f"id % {every} = 0")).collect()))


@pytest.fixture
def small_pieces(monkeypatch):
    """Many segments, slices, groups and blocks even for a small table."""
    for name, size in {"SEGMENT_VALUES": 4000, "SLICE_SEGMENTS": 2, "GROUP_ANCHORS": 5, "BLOCK_ROWS": 16}.items():
        monkeypatch.setattr(mining, name, size)


def test_odd_embeddings(spark, odd, small_pieces):
    rows = pq.read_table(os.path.join(odd, "embeddings.parquet")).select(["vec_id", "label", "embedding"]).to_pylist()
    rows = [tuple(r.values()) for r in rows]
    want = by_hand(rows, lambda a: a % 10 == 0)
    assert want and mined(spark, rows, 10) == want


def test_ties_copies_and_broken_rows(spark):
    # Made-up vectors: one that most rows share, another length, zeros, huge values, and rows that take no part.
    rows = [(i, i % 3, [0.5, 0.25, 0.0]) for i in range(40)] + [(i, i % 3, [0.3, 0.25, i / 100]) for i in range(40, 60)]
    rows += [(60, 1, [0.5, 0.2]), (61, 1, []), (62, 0, [0.0, 0.0, 0.0]), (63, 1, [-0.5, -0.25, 0.0]), (64, 0, [9000.0, 1.0, 1.0]),
             (65, None, [1.0]), (66, 1, None), (67, 1, [math.nan, 1.0, 1.0]), (68, 1, [math.inf, 1.0, 1.0]), (69, 1, [None, 1.0]),
             (None, 1, [1.0, 1.0, 1.0]), (5, 2, [0.5, 0.25, 0.0])]
    want = by_hand(rows, lambda a: a % 2 == 0)
    assert want and mined(spark, rows, 2) == want


def test_empty_table(spark):
    assert mined(spark, [], 1) == []
