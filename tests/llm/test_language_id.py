"""What the language samples are drawn from."""

from __future__ import annotations

import random

from framevault.llm.language_id import identify_language, learn_languages


def test_samples_cover_whole_texts_and_count_copies_once(spark):
    rng = random.Random(5)
    prose = lambda letters, n: " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))
    opening, copied = prose("stuvwxyz", 500), prose("stuvwxyz", 5000)
    rows = [(name, opening + prose(letters, 500)) for name, letters in (("aa", "abcdef"), ("bb", "ghijkl")) for _ in range(30)]
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate([*rows, *[("bb", copied)] * 300])], "doc_id long, lang string, text string")
    asked = spark.createDataFrame([(0, prose("abcdef", 50)), (1, prose("ghijkl", 50))], "doc_id long, text string")
    found = identify_language(asked, learn_languages(docs)).orderBy("doc_id").collect()
    assert [x.lang_pred for x in found] == ["aa", "bb"] and min(x.score for x in found) > 0.55


def test_scripts_of_any_size_are_told_apart(spark):
    """Made-up words of ten scripts, from alphabets of 26 to 3,000 characters."""
    rng = random.Random(7)
    scripts = {"en": (0x61, 26), "ru": (0x430, 32), "el": (0x3B1, 24), "he": (0x5D0, 27), "ar": (0x627, 36), "hi": (0x905, 53), "th": (0xE01, 46),
               "ko": (0xAC00, 2000), "ja": (0x3041, 80), "zh": (0x4E00, 3000)}
    prose = lambda name, n: " ".join("".join(chr(scripts[name][0] + rng.randrange(scripts[name][1])) for _ in range(5)) for _ in range(n))
    known = spark.createDataFrame([(i, name, prose(name, 200)) for i, name in enumerate([*scripts] * 5)], "doc_id long, lang string, text string")
    odd = [(None, None), (1, ""), (2, "123 !?")]
    asked = spark.createDataFrame([*[(i, prose(name, 8)) for i, name in enumerate([*scripts] * 5, 10)], *odd, odd[1]], "doc_id long, text string")
    found = identify_language(asked, learn_languages(known)).collect()
    assert [x.lang_pred for x in sorted((x for x in found if (x.doc_id or 0) >= 10), key=lambda x: x.doc_id)] == [*scripts] * 5
    assert [(x.lang_pred, x.score) for x in found if (x.doc_id or 0) < 10] == [("und", 0.0)] * 4
