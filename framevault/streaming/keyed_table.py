"""A compacted topic as a table: the newest record per partition and key.

Each batch of the topic is reduced to one row per key and stored as a small
change; a reader takes the row with the largest offset over the last whole table
and the changes since. Tombstones are kept as rows like any other, so an older
record that arrives after its deletion doesn't return. After some batches the
changes are folded into a new whole table, without going back to the log::

    <work>/checkpoint            Spark's offsets and commits
    <work>/changes/batch_id=b    newest row per key in batch b
    <work>/whole/through=b       newest row per key in batches up to b
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.operators.decode import decode_as
from framevault.operators.frames import classify_frames
from framevault.sources import folders
from framevault.sources.tables import spread

KEY = ["partition", "key"]


def newest(rows: DataFrame) -> DataFrame:
    """The row with the largest offset per partition and key; copies of it are equal."""
    rest = [c for c in rows.columns if c not in KEY]
    return rows.groupBy(*KEY).agg(F.max_by(F.struct(*rest), "offset").alias("_row")).select(*KEY, "_row.*")


def latest_per_key(messages: DataFrame, registry: DataFrame, full_name: str) -> DataFrame:
    """The newest ``full_name`` record or tombstone per partition and key of one topic's messages, as ``partition, key,
    offset, timestamp, deleted, schema_id, body``.

    Messages without a key, undecodable ones and other records are passed over, as if they weren't there."""
    keyed = classify_frames(spread(messages.filter("key is not null")), registry, keep=["partition", "key", "offset", "timestamp"])
    deleted = F.coalesce(F.col("error_class") == "tombstone", F.lit(False))
    counted = keyed.filter(deleted | (F.col("error_class").isNull() & (F.col("full_name") == full_name)))
    return newest(counted.select(*KEY, "offset", "timestamp", deleted.alias("deleted"), "schema_id", "body"))


def deleted_users(latest: DataFrame, prefix: str = "U") -> DataFrame:
    """Column ``value``: ids whose key, ``prefix`` and the id in plain decimal, ends in a tombstone in some partition."""
    # Hex keeps keys that aren't text, or end in white space, apart from real ids.
    pattern = "^" + prefix.encode("ascii").hex().upper() + "(30|3[1-9](3[0-9]){0,18})$"
    gone = latest.filter(F.col("deleted") & F.hex("key").rlike(pattern))
    return gone.select(F.expr(f"try_cast(substring(cast(key as string), {len(prefix) + 1}) as bigint)").alias("value")).filter(
        "value is not null").distinct()


@dataclass
class KeyedTable:
    """``foreachBatch`` handler that keeps the table of ``full_name`` records; ``reader`` sets their columns."""

    work: str
    full_name: str
    reader: str
    registry: Callable[[], DataFrame]
    # Batches between two whole tables.
    fold_every: int = 20

    def _path(self, *parts: str) -> str:
        return os.path.join(self.work, *parts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, registry = batch.sparkSession, self.registry()
        latest = latest_per_key(batch, registry, self.full_name)
        decode_as(latest, registry, self.reader, [*KEY, "offset", "timestamp", "deleted"]).write.mode("overwrite").parquet(
            self._path("changes", f"batch_id={batch_id}"))
        last = self._whole(spark, batch_id - 1)
        if batch_id - (-1 if last is None else last) >= self.fold_every:
            hidden = self._path("whole", f"_writing-{batch_id}")
            self._rows(spark, batch_id).write.mode("overwrite").parquet(hidden)
            folders.move(spark, hidden, self._path("whole", f"through={batch_id}"))

    def _whole(self, spark: SparkSession, until: int) -> int | None:
        """Last batch in the newest whole table that covers no batch after ``until``."""
        ends = [int(n.removeprefix("through=")) for n in folders.list_folder(spark, self._path("whole")) if n.startswith("through=")]
        return max((e for e in ends if e <= until), default=None)

    def _rows(self, spark: SparkSession, until: int) -> DataFrame:
        last = self._whole(spark, until - 1)
        numbers = [int(n.removeprefix("batch_id=")) for n in folders.list_folder(spark, self._path("changes")) if n.startswith("batch_id=")]
        parts = [self._path("changes", f"batch_id={n}") for n in numbers if n <= until and (last is None or n > last)]
        parts += [] if last is None else [self._path("whole", f"through={last}")]
        return newest(spark.read.parquet(*parts))

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per partition and key that isn't deleted: ``partition, key, offset, timestamp, record``."""
        return self._rows(spark, 2**62).filter("not deleted").drop("deleted")


def run_keyed_table(stream: DataFrame, keyed: KeyedTable, every: str | None = None) -> KeyedTable:
    """Bring the table up to date with all available input, or with ``every`` keep it so until stopped."""
    stream.writeStream.foreachBatch(keyed).option("checkpointLocation", os.path.join(keyed.work, "checkpoint")).trigger(
        **({"processingTime": every} if every else {"availableNow": True})).start().awaitTermination()
    return keyed
