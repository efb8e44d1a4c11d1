"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevault.session import new_work_dir

#: Characters that separate words and are stripped from lines.
SPACES = " \t\n\x0b\x0c\r"
#: Bytes of text that a task handles at once, besides one whole document.
SLICE_BYTES = 4 << 20


def fold(key: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of the key's text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds, F.lit(0))


def document_name(key: str = "doc_id", text: str = "text") -> Column:
    """Name of a document that is never null: its key and a hash of its text.

    Documents without a key, or with one key and different texts, stay apart.
    Names sort by key, those without one last."""
    return F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of column
    ``text``; a longer document forms a batch of its own."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist() if batch.nbytes > limit else []
        for i, n in enumerate(sizes):
            if held and held + n > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage: later steps reread files that outlive any executor.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
