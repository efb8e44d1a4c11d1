"""Destinations, windows and lateness of the valid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.operators.frames import classify_frames
from framevault.operators.windows import CLOCK_BUCKET_OFFSETS, timing, window_end, window_start, with_arrival_clock, with_windows
from framevault.sources.tables import spread, table


def _classified(spark: SparkSession, tables_dir: str, keep=None) -> DataFrame:
    messages = table(spark, tables_dir, "messages")
    registry = table(spark, tables_dir, "schema_versions")
    return classify_frames(spread(messages), registry, keep=keep)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "messages").select("topic", "partition", "offset", "timestamp")


def route_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per archive destination (simple record name, fingerprint)."""
    valid = _classified(spark, tables_dir, keep=["topic"]).filter(F.col("error_class").isNull())
    return valid.groupBy("record_name", "schema_md5").agg(
        F.array_sort(F.collect_set("schema_id")).alias("schema_ids"),
        F.array_sort(F.collect_set("topic")).alias("topics"),
        F.count(F.lit(1)).alias("messages"),
    )


def destination_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema versions, full names and time span per archive directory."""
    valid = _classified(spark, tables_dir, keep=["timestamp"]).filter(F.col("error_class").isNull())
    return valid.groupBy("record_name").agg(
        F.count_distinct("schema_md5").cast("int").alias("versions"),
        F.array_sort(F.collect_set("full_name")).alias("full_names"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def tumbling_windows(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Each valid message's window of ``minutes`` and its date folder."""
    valid = _classified(spark, tables_dir, keep=["topic", "partition", "offset", "timestamp"]).filter(F.col("error_class").isNull())
    return with_windows(valid, minutes).select("topic", "partition", "offset", "timestamp", "window_start", "window_end", "dt")


def classify_lateness(classified: DataFrame, minutes: int = 60, lateness_minutes: int = 60,
                      bucket_offsets: int = CLOCK_BUCKET_OFFSETS, log: DataFrame | None = None) -> DataFrame:
    """Add ``window_start, window_end, clock, timing`` to classified messages.

    The clock runs over every message of a topic partition, whatever its
    class, because a reader passes over bad frames too; the timing is only
    meaningful for valid rows. ``log`` is the raw message log the classified
    rows came from, used for the per-bucket maxima without classifying twice.
    """
    clocked = with_arrival_clock(classified, bucket_offsets, log)
    start = window_start(F.col("timestamp"), minutes)
    return (
        clocked.withColumn("window_start", start)
        .withColumn("window_end", window_end(F.col("window_start"), minutes))
        .withColumn("timing", timing(F.col("window_end"), F.col("clock"), lateness_minutes))
    )


def lateness_classification(spark: SparkSession, tables_dir: str, minutes: int = 60, lateness_minutes: int = 60,
                            bucket_offsets: int = CLOCK_BUCKET_OFFSETS) -> DataFrame:
    """on_time, late or expired for each valid message, from the arrival clock."""
    classified = _classified(spark, tables_dir, keep=["topic", "partition", "offset", "timestamp"])
    timed = classify_lateness(classified, minutes, lateness_minutes, bucket_offsets, _log(spark, tables_dir))
    return timed.filter(F.col("error_class").isNull()).select("topic", "partition", "offset", "window_end", "clock", "timing")


def expired_rows_report(spark: SparkSession, tables_dir: str, minutes: int = 60, lateness_minutes: int = 60,
                        bucket_offsets: int = CLOCK_BUCKET_OFFSETS) -> DataFrame:
    """Per destination and window: messages on time, late, expired, archived."""
    classified = _classified(spark, tables_dir, keep=["topic", "partition", "offset", "timestamp"])
    timed = classify_lateness(classified, minutes, lateness_minutes, bucket_offsets, _log(spark, tables_dir)).filter(
        F.col("error_class").isNull())
    return (
        timed.groupBy("record_name", "schema_md5", "window_start")
        .agg(
            F.count_if(F.col("timing") == "on_time").alias("on_time"),
            F.count_if(F.col("timing") == "late").alias("late"),
            F.count_if(F.col("timing") == "expired").alias("expired"),
        )
        .withColumn("archived", F.col("on_time") + F.col("late"))
    )
