"""Phrases that many documents hold between different neighbours."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from framevault.llm.substring_dedup import Block, Parcels, deep_shallow_groups, drop_repeated_substrings

PHRASE = "a phrase of thirty characters "


def _texts(n: int) -> list[str]:
    rng = random.Random(11)
    near = lambda k: "".join(rng.choices("abcdefghij", k=k))
    ends = [near(40) for _ in range(6)]
    return [near(30) + rng.choice([near(9), "same again"]) + PHRASE + rng.choice([*ends, near(40)]) for _ in range(n)]


def test_divided_anchors_give_the_same_result(spark):
    texts = _texts(120)
    expected = []
    for i, text in enumerate(texts):
        gone = {k + j for k in range(len(text) - 49) if any(text[k : k + 50] in x for x in texts[:i]) for j in range(50)}
        expected.append((i, "".join(c for k, c in enumerate(text) if k not in gone)))
    assert sum(len(x) for _, x in expected) < sum(map(len, texts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for divide_from in (0, 10, 1000):
        got = drop_repeated_substrings(docs, divide_from=divide_from).collect()
        assert sorted((x.doc_id, bytes(x.kept).decode()) for x in got) == expected


def test_a_frequent_anchor_goes_to_many_tasks():
    rng = random.Random(12)
    near = lambda: "".join(rng.choices("abcdefghij", k=40))
    texts = [(near() + PHRASE + near()).encode() for _ in range(400)]
    block = Block({"sizes": list(map(len, texts)), "keys": list(range(400)), "data": pa.compress(b"".join(texts), "zstd", asbytes=True)}, 64)
    names, counts = np.unique(block.name, return_counts=True)
    common = names[counts.argmax()]
    for frequent, least, most in ((False, 1, 1), (True, 50, 64)):
        shared = [{"bucket": int(common >> 32), "names": np.uint32(common & 0xFFFFFFFF).tobytes(), "frequent": np.array([frequent]).tobytes()}]
        assert least <= len(np.unique(Parcels(block, shared).name >> 32)) <= most


def test_sorting_a_few_strings_leaves_the_data_around_them_alone():
    data = np.random.default_rng(13).integers(0, 256, 1 << 22, np.uint8)
    data[5000:5050] = data[100:150]
    tracemalloc.start()
    ranks = deep_shallow_groups(data, np.array([100, 3000, 5000]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ranks[0] == ranks[2] != ranks[1] and peak < 1 << 20
