"""Removal of lines that many documents share.

Lines are normalised, hashed and counted once per document; a line found in too
many documents stays only in the smallest document that holds it. Only hashes
and positions are shuffled by line, so one line in a third of all documents is
counted in parts before the shuffle and joined in parts after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from framevault.llm.common import slices
from framevault.sources.tables import table


def _line_hashes(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Position and hash of each line whose normalised form is long enough, with its row's key and text hash."""
    for batch in slices(batches):
        of, at, hashes = [], [], []
        for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
            for i, line in enumerate(text.lower().split(b"\n")):
                form = line.strip()
                if len(form) >= min_chars and (len(form) >= 4 * min_chars or len(form.decode()) >= min_chars):
                    of.append(row)
                    at.append(i)
                    hashes.append(xxh3_64_intdigest(form))
        columns = [*(batch.column(i).take(pa.array(of, pa.int32())) for i in (0, 2)), pa.array(at, pa.int32()), pa.array(np.array(hashes, np.uint64).view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "row", "at", "line"])


def drop_shared_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_documents: int = 2, min_chars: int = 10, carry: list[str] | None = None) -> DataFrame:
    """Drop lines whose normalised form occurs in ``min_documents`` or more.

    Lines end at ``\\n``; their form is stripped of white space at both ends and
    A-Z lower-cased, and forms under ``min_chars`` characters always stay. The
    document with the smallest ``key`` keeps all its copies of a shared line.

    Returns ``key``, ``text`` (the kept lines joined by ``\\n``), ``n_lines`` and
    ``n_dropped``, then the columns of ``docs`` named in ``carry``. Null or empty text is one empty line. ``key`` names a
    document: rows that repeat it count as one document when lines are counted,
    and each loses the lines of its own text. Without a key, each text is a
    document of its own, larger than all that have one.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), full.alias("text"), F.xxhash64(full).alias("row"), F.struct(F.lit(0), *(carry or [])).alias("rest"))
    kind = rows.schema["key"].dataType.simpleString()
    lines = rows.select("key", "text", "row").mapInArrow(lambda batches: _line_hashes(batches, min_chars), f"key {kind}, row long, at int, line long")
    shared = (
        lines.groupBy("line", "key", F.when(F.col("key").isNull(), F.col("row")).alias("unnamed")).agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count("*").alias("documents"), F.min("key").alias("keeper"), F.min("unnamed").alias("unnamed"))
        .where(F.col("documents") >= min_documents)
        .select("line", "keeper", "unnamed")
    )
    unnamed = F.col("keeper").isNotNull() | (F.col("row") != F.col("unnamed"))
    dropped = (
        lines.join(shared, "line")
        .where(F.when(F.col("key").isNull(), unnamed).otherwise(F.col("key") != F.col("keeper")))
        .groupBy("key", "row").agg(F.collect_set("at").alias("dropped"))
        .select(F.col("key").alias("of"), F.col("row").alias("of_row"), "dropped")
    )
    split = F.split("text", "\n")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda i: F.element_at("lines", i + 1))
    return (
        rows.join(dropped, F.col("key").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row")), "left")
        .select("key", split.alias("lines"), gone.alias("gone"), "rest")
        .select(F.col("key").alias(key), F.array_join(kept, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"), *(F.col("rest")[x].alias(x) for x in carry or []))
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and digest of every document once shared lines are gone."""
    kept = drop_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
