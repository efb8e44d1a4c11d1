"""Rule-based cleaning that starts from lines.

Each line is judged on its own: lines that are navigation, boilerplate, symbol
noise, shouting or long runs without punctuation are removed. A document that
loses too much of its text that way is rejected, as is one that fails the
document rules on length and repetition. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.llm.common import SPACES
from framevault.sources.tables import table

SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture. A line that holds one is no prose if it is short
#: or if the phrases make up a large part of it.
BOILERPLATE = (
    "accept all cookies", "add to cart", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "lorem ipsum", "privacy policy", "read more", "share this", "sign in", "sign up", "skip to content", "terms of use",
)
#: Symbols that belong to writing: the mark of a heading, list item or quotation, and any within a word, as in R&D.
MARKS = r"^\s*(?:#{1,6}|[*>])\s+|(?<=[\p{L}\p{N}])[#*$%&|<>](?=[\p{L}\p{N}])"
#: Characters of a short line, and the percentage that is a large part of a longer one.
SHORT_LINE, LARGE_PART = 60, 25
#: Words of a repeated passage.
WINDOW = 8


def _symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def good_line(line: Column, phrases: Sequence[str] = BOILERPLATE) -> Column:
    """Whether a line passes every line rule; blank lines pass.

    ``phrases`` are lower-case phrases of page furniture, matched as whole words."""
    size = F.length(line)
    noise = _symbols(line) * 20 > size
    stray = _symbols(F.regexp_replace(line, MARKS, ""))
    navigation = line.rlike(r"(\|.*\|.*\|)|(\S+ [>»›] \S+ [>»›] )")
    # Scripts without capitals can't shout, so one uncased or small letter clears the line.
    shouting = ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"(?:\p{Lu}\P{Lu}*+){12}")
    runs_on = (size > 200) & ~line.rlike(r"[.!?:;,。！？]")
    lower = F.lower(line)
    listed = "|".join(rf"\Q{x}\E" for x in phrases)
    found = F.length(lower) - F.length(F.regexp_replace(lower, rf"(?<![\p{{L}}\p{{N}}])(?:{listed})(?![\p{{L}}\p{{N}}])", ""))
    furniture = lower.rlike(listed) & (found > 0) & ((size <= SHORT_LINE) | (found * 100 >= size * LARGE_PART)) if phrases else F.lit(False)
    return ~(navigation | (noise & (stray > 1)) | shouting | runs_on | furniture)


def apply_quality_rules(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 20, max_repeated: int = 30, max_lost: int = 50,
                        phrases: Sequence[str] = BOILERPLATE) -> DataFrame:
    """Measure, clean and judge each document.

    Returns ``key``; the counts ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier one) and ``n_repeat_words`` (words inside eight-word passages found
    twice or more); ``base_failed`` (under ``min_words`` words, or over
    ``max_repeated`` percent of them repeated); ``cleaned``, the text without
    failing lines (``phrases`` are those of page furniture); and ``kept``: the document passes and loses at most
    ``max_lost`` percent of its characters. Null text has no words and fails.
    Repeated rows are judged each.
    """
    space = "[\\x20\\x09-\\x0D]+"
    trimmed = F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(SPACES))
    words = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .select("key", "text", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, space)).alias("words"))
        .select("key", "text", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    )
    words = words.withColumn("n", F.size("h"))
    # Hashes of 2, 4 and 8 words, each from two of the shorter ones.
    words = words.withColumn("h", F.transform("h", lambda x, i: F.xxhash64(x, F.get("h", i + 1))))
    words = words.withColumn("h", F.transform("h", lambda x, i: F.xxhash64(x, F.get("h", i + 2))))
    words = words.withColumn("h", F.transform("h", lambda x, i: F.xxhash64(x, F.get("h", i + 4))))
    repeated = (
        words.withColumn("h", F.slice("h", 1, F.greatest(F.col("n") - (WINDOW - 1), F.lit(0))))
        .withColumn("again", F.size(F.array_distinct("h")) < F.size("h"))
        .withColumn("sorted", F.when(F.col("again"), F.array_sort(F.transform("h", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
        .withColumn("at", F.array_sort(F.transform(F.filter(
            "sorted",
            lambda s, k: (s.x == F.get("sorted", k - 1).x) | (s.x == F.get("sorted", k + 1).x),
        ), lambda s: s.i)))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform("at", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda a, x: a + x,
        ), F.lit(0).cast("long")))
        .select("key", "text", "n", "n_repeat_words")
    )
    full = F.coalesce(F.col("text"), F.lit(""))
    lines = repeated.withColumn("lines", F.split(full, "\n")).withColumn("with_words", F.filter("lines", lambda x: F.btrim(x, F.lit(SPACES)) != ""))
    counted = lines.select(
        "key",
        F.col("n").cast("long").alias("n_words"),
        F.length(F.translate(full, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(full) - F.length(F.translate(full, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("with_words") - F.size(F.array_distinct("with_words"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.length(full).alias("size"),
        F.array_join(F.filter("lines", lambda x: good_line(x, phrases)), "\n").alias("cleaned"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    lost = F.col("size") - F.length("cleaned")
    return counted.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "cleaned", (~failed & (100 * lost <= max_lost * F.col("size"))).alias("kept"),
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(table(spark, tables_dir, "documents")).drop("cleaned")
