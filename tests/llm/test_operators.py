"""Corpus operators against brute force on small rows made up for these tests."""

from __future__ import annotations

import collections
import os
import random
import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framevault.llm import (
    jaccard_join, language_id, line_dedup, phrase_index, piece_tokens, pseudonyms, quality_classifier, quality_rules, substring_dedup, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size int, score double"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts():
    """Made-up prose with copies, edits, shared lines, odd white space and very long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice(["ta", "né", "Ro", "mi", "ß", "lu", "x"]) for _ in range(rng.randint(1, 5))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    base = [prose(rng.randint(1, 120)) for _ in range(30)]
    edited = [" ".join(w if rng.random() > 0.02 else "new" for w in x.split(" ")) for x in base[:15]]
    shared = prose(60)
    return [None, "", " \t\n", "one", "\n\n", *base, *edited, base[3], base[3], shared + "\n" + prose(9), prose(5) + shared, prose(6000), "a" * 300, "日本語 𐍈 ▁x  y", "Same line of text\r\nsame LINE of text \n"]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    rows = [(i, x, "en", "s", 1, "k", 2, 0.5) for i, x in enumerate(texts)]
    return [*rows, rows[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Columns with names that operators use themselves, and one repeated row."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines(docs, rows, none):
    form = lambda x: x.translate(LOWER).strip(" \t\n\x0b\x0c\r")
    holders = collections.defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[form(line)].add(i)
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(form(x)) < 10 or len(holders[form(x)]) < 2 or min(holders[form(x)]) == i]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sorted(map(tuple, line_dedup.drop_shared_lines(docs).collect())) == sorted(expected)
    assert line_dedup.drop_shared_lines(none).count() == 0


def _find(passages, words):
    hit = set()
    for p in passages:
        for i in range(len(words) - len(p) + 1):
            if words[i : i + len(p)] == p:
                hit.update(range(i, i + len(p)))
    return hit


def test_phrases(spark, docs, rows, none):
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").translate(LOWER))
    texts = [None, "", "one", rows[6][1], rows[8][1][10:], "not there at all", rows[6][1]]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    windows = {i: [w[k : k + 10] for k in range(max(len(w) - 10, 0) + 1)] if (w := split(x)) else [] for i, x in enumerate(texts)}
    expected = []
    for i, text, *_ in rows:
        own = split(text)
        hits = {item: found for item, w in windows.items() if (found := _find(w, own))}
        expected.append((i, len(own), len(set().union(*hits.values())), sorted(map(str, hits))))
    assert sorted(map(tuple, phrase_index.find_leaks(docs, items).collect())) == sorted(expected)
    assert phrase_index.find_leaks(none, items).count() == 0
    assert phrase_index.find_leaks(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_allows_an_extra_word(spark):
    text = spark.createDataFrame([(1, "alpha beta odd gamma delta")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    assert phrase_index.find_leaks(text, item).first().n_hit == 0
    assert phrase_index.find_leaks(text, item, slop=1).first().n_hit == 4


def test_quality_rules(docs, rows, none):
    expected = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)))
    judged = quality_rules.apply_quality_rules(docs)
    assert sorted(tuple(x)[:6] for x in judged.collect()) == sorted(expected)
    assert quality_rules.apply_quality_rules(none).count() == 0


def test_substrings(docs, rows, none):
    seen, expected = set(), []
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        parts = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, p in enumerate(parts) if any(p in s and d < i for d, s in seen if p in s) for j in range(50)} if parts else set()
        expected.append((i, bytes(b for k, b in enumerate(raw) if k not in gone), len(raw), len(gone), sum(k - 1 not in gone for k in gone)))
        seen.add((i, raw))
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in substring_dedup.drop_repeated_substrings(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert substring_dedup.drop_repeated_substrings(none).count() == 0


@pytest.mark.parametrize("similarity", [50, 75])
def test_near_duplicates(docs, rows, none, similarity):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(text) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if v == b else v for k, v in group.items()}
    expected = sorted((r[0], len(sets[r[0]]), group[r[0]]) for r in rows)
    assert sorted(map(tuple, jaccard_join.near_duplicate_groups(docs, similarity=similarity).collect())) == expected
    assert jaccard_join.near_duplicate_groups(none).count() == 0


def test_pieces_round_trip_and_equal_the_library(docs, none):
    import sentencepiece

    pieces = piece_tokens.vocabulary()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs, pieces, carry=["text"]), pieces).collect():
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == (row.text and row.text.replace("▁", " "))
    assert piece_tokens.encode_pieces(none, pieces).count() == 0


def test_spelling_ids_equals_joining_their_pieces():
    # Made-up pieces: a lone byte of a longer character, an empty piece and one that begins with two spaces.
    text = [b" ", b"", b"  a", "é".encode(), b"\xc3", b"\xa9", b"b c"]
    lists = [[0, 6], None, [], [1, 0, 3], [2, 2], [1], [0], [4, 5], [6, 0]]
    for rows in (lists, [*lists, [0, 4, 6], [5]]):
        tokens = pa.array([[6], *rows], pa.list_(pa.int32())).slice(1)
        plain = [None if x is None else b"".join(text[i] for i in x).decode("utf-8", "replace").removeprefix(" ") for x in rows]
        assert piece_tokens.spell(tokens, pa.array(text, pa.large_binary())).to_pylist() == plain


def test_pseudonyms(spark, none):
    # All values below are made up for the test.
    card, address, mail, phone = "4111111111111111", "10.20.30.40", "ann.7@mail.example.com", "+1 (017) 555-7713"
    texts = [None, "", f"{card} {address} {mail} {phone} 2021-03-01", f"again {card}, 4111111111111112 300.1.1.1 2021-02-29"]
    out = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [x.n_replaced for x in out] == [0, 0, 5, 1] and out[0].text is None and out[1].text == ""
    assert not any(x in out[2].text for x in (card, address, mail, phone, "2021-03-01"))
    new = out[2].text.split()[0]
    assert new in out[3].text and "4111111111111112 300.1.1.1 2021-02-29" in out[3].text
    digits = [int(x) for x in reversed(new)]
    assert len(new) == 16 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert pseudonyms.pseudonymise(none, "key").count() == 0


def test_pseudonyms_are_a_permutation(spark):
    pairs = spark.range(10_000).select(pseudonyms.feistel(F.array((F.col("id") / 100).cast("long"), F.col("id") % 100), F.array(F.lit(100), F.lit(100)), "key", "t").alias("x"))
    assert pairs.distinct().count() == 10_000


def test_urls(spark):
    urls = [None, "no-scheme", "http://A.example.com/en/1?x", "https://www.example.com/en/", "https://x.net/es/1#a", "http://spam-farm.example.org/en", "http://example.com", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(i, x, "r") for i, x in enumerate(urls)], "page_id long, url string, rule string")
    out = url_filter.filter_urls(pages, url_filter.SITE_RULES, url_filter.BLOCKED_SITES).orderBy("page_id").collect()
    assert [(x.rule, x.verdict) for x in out] == [
        (None, "allow"), (None, "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), (None, "block"), (None, "allow"), ("com/", "allow"),
    ]
    assert (out[2].host, out[2].path, out[6].path) == ("a.example.com", "/en/1", "")
    assert url_filter.filter_urls(pages.limit(0), {"com/": "allow"}, []).count() == 0


def test_held_out_accuracy(spark, medium):
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    quality = quality_classifier.document_quality(spark, medium).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    langs = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("doc_id", "lang")
    found = language_id.document_languages(spark, medium).where("held_out").join(langs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_models_without_data(docs, none, spark):
    model = quality_classifier.learn_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_classifier.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert {x.lang_pred for x in language_id.identify_language(docs, language_id.learn_languages(none)).collect()} == {"und"}


@pytest.mark.parametrize("similarity", [50, 75])
def test_edited_copies_are_linked_as_brute_force_links_them(spark, similarity):
    """Made-up copies of three texts with more and more words changed, so that many pairs lie around the limit."""
    random = Random(similarity)
    base = [[f"w{random.randrange(10**6)}" for _ in range(120)] for _ in range(3)]
    texts = []
    for i in range(240):
        words = list(base[i % 3])
        for _ in range(random.randrange(12)):
            words[random.randrange(120)] = f"x{random.randrange(10**6)}"
        texts.append(words[:random.choice((120, 110, 60))])
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= similarity * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(docs, similarity=similarity).collect()}
    assert got == dict(enumerate(group)) and 3 < len(set(group)) < 200
