"""Fill-in-the-middle examples against a plain reading of the rules, text by text."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from framevault.llm.fill_in_middle import fill_in_middle, middle_examples, restore_text

# Made-up texts: words over word borders of 8 bytes, characters of 1 to 4 bytes, markers, and nothing at all.
TEXTS = ["", None, "a", "é", "ab", "abcdefgh", "abcdefghi jklmnop", "@[`{azAZ", "naïve café", "日本語 text 😀😀", "<P>x", "a <S", "<M",
         "é" * 9, "word " * 5000, "x" * 70_000, "\n\n\t", "a1b2c3", "é", "\x7fz\x80Z", "tail é"]


def by_rule(key, text, rate=90, suffix_first=20, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    name = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(name[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return key, n, "plain", None, None, text
    if h4 % 100 < suffix_first:
        return key, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_rule_and_restore_the_text(spark):
    rows = [(key, text, "extra") for key, text in enumerate(TEXTS * 12)] + [(None, "no key", "extra"), (5, "same key", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").coalesce(2)
    made = fill_in_middle(docs).withColumn("back", restore_text(F.col("output"), F.col("form")))
    got = {(r[0], r["back"]): tuple(r)[:6] for r in made.collect()}
    assert got == {(k, t or ""): by_rule(k, t) for k, t, _ in rows}
    assert {r[2] for r in got.values()} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_odd_documents_come_back_whole(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("h"))
    rows = middle_examples(spark, odd)
    assert sorted(map(str, texts.collect())) == sorted(map(str, rows.select("doc_id", F.col("restored_sha256").alias("h")).collect()))
