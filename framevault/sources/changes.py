"""Changes to a published archive: files replaced, added or taken out after they were written.

A manifest only grows. What later upkeep does to its files is kept beside it as
numbered changes, each a small table of files ``added`` and ``removed`` that
becomes visible with one rename. A reader of ``current_files`` therefore sees
an archive before a change or after it, never between.

An upkeep job writes its new files first, under names that carry the number of
the change, then shows the change, and deletes replaced files last. Stopped
anywhere and started again, it ends in the same state. Only files below folders
that this process made are deleted; files of earlier runs stay in the table
``replaced_files`` for their owner to delete.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framevault.session import made_by_this_process
from framevault.sources import folders
from framevault.sources.archive_files import MANIFEST_SCHEMA
from framevault.sources.files import Storage

CHANGE_SCHEMA = T.StructType([T.StructField("action", T.StringType()), *MANIFEST_SCHEMA.fields])


def shown_changes(spark: SparkSession, changes: str) -> list[int]:
    """Numbers of the changes that readers see."""
    return sorted(int(n.removeprefix("change=")) for n in folders.list_folder(spark, changes) if n.startswith("change="))


def next_change(spark: SparkSession, changes: str) -> int:
    """Number of the change that comes next; one that was never shown is done again under its number."""
    return max(shown_changes(spark, changes), default=-1) + 1


def _changed(spark: SparkSession, changes: str, numbers: list[int]) -> DataFrame:
    """Rows of the numbered changes. One folder each: upkeep runs daily at most, so they are few."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(*[os.path.join(changes, f"change={n}") for n in numbers])


def current_files(spark: SparkSession, manifest: DataFrame, changes: str) -> DataFrame:
    """The manifest as all changes left it; its other columns are null for files that a change added."""
    numbers = shown_changes(spark, changes)
    if not numbers:
        return manifest
    changed = _changed(spark, changes, numbers)
    added = changed.filter("action = 'added'").drop("action")
    removed = changed.filter("action = 'removed'").select("path")
    return manifest.unionByName(added, allowMissingColumns=True).join(removed, "path", "left_anti").select(manifest.columns)


def show_change(spark: SparkSession, changes: str, number: int, added: DataFrame, removed: DataFrame) -> None:
    """Make change ``number`` visible. Writing ``added`` may be what writes the files, so it runs once."""
    hidden = os.path.join(changes, f"_writing-{number}")
    columns = [f.name for f in MANIFEST_SCHEMA.fields]
    rows = added.select(F.lit("added").alias("action"), *columns).unionByName(removed.select(F.lit("removed").alias("action"), *columns))
    rows.write.mode("overwrite").parquet(hidden)
    folders.move(spark, hidden, os.path.join(changes, f"change={number}"))


def delete_replaced(spark: SparkSession, changes: str) -> None:
    """Delete the files that changes took out, as far as this process made them; also those of a run that was stopped."""
    for number in shown_changes(spark, changes):
        done = os.path.join(changes, f"_deleted-{number}")
        if folders.exists(spark, done):
            continue
        storage, own = Storage.of(spark), made_by_this_process()

        def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path in batch.column(0).to_pylist():
                    if ".." not in path and any(path.startswith(f"{folder}/") for folder in own):
                        fs, name = storage.open(path)
                        if fs.get_file_info(name).is_file:
                            fs.delete_file(name)
                yield batch

        _changed(spark, changes, [number]).filter("action = 'removed'").select("path").mapInArrow(delete, "path string").count()
        folders.write_text(spark, done, "")


def replaced_files(spark: SparkSession, changes: str) -> DataFrame:
    """Paths of all files that changes took out of the archive."""
    numbers = shown_changes(spark, changes)
    return _changed(spark, changes, numbers).filter("action = 'removed'").select("path") if numbers else spark.createDataFrame([], "path string")
