"""Corpus preparation: from raw documents to token ids.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, and returns the ones it keeps; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.llm.common import document_name, written
from framevault.llm.jaccard_join import near_duplicate_groups
from framevault.llm.line_dedup import drop_shared_lines
from framevault.llm.phrase_index import find_leaks
from framevault.llm.piece_tokens import encode_pieces, vocabulary
from framevault.llm.quality_classifier import learn_quality, score_quality
from framevault.sources.tables import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = learn_quality(docs, table(spark, sf_dir, "labels"))
    judged = score_quality(docs, model, carry=docs.columns)
    return judged.where("predicted = 1").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left."""
    others = [x for x in docs.columns if x not in ("doc_id", "text", "n_chars")]
    kept = drop_shared_lines(docs, carry=others).withColumn("n_chars", F.length("text").cast("long"))
    return kept.where("n_chars > 0 or n_dropped = 0").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, in one row."""
    named = docs.withColumn("name", document_name())
    first = near_duplicate_groups(named, key="name").where("component_id = name").select(F.col("name").alias("first"))
    return named.join(first, F.col("name") == F.col("first"), "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    named = docs.withColumn("name", document_name())
    leaking = find_leaks(named, table(spark, sf_dir, "benchmark"), key="name").where("n_hit > 0").select(F.col("name").alias("leaking"))
    return named.join(leaking, F.col("name") == F.col("leaking"), "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_pieces(docs, vocabulary(), carry=["lang", "source"]).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
