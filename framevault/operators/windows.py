"""Tumbling windows, date folders and the arrival clock behind lateness.

All window arithmetic is done on microseconds since the epoch, so results
do not depend on the session time zone: a window of W minutes starts at a
multiple of W minutes counted from 1970-01-01 00:00 UTC and is half-open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Offsets per bucket when computing the arrival clock. A topic partition is
# cut into buckets of this many offsets so that one hot partition never has
# to be ordered inside a single task.
CLOCK_BUCKET_OFFSETS = 1 << 20

TIMINGS = ("on_time", "late", "expired")


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned window of ``minutes`` holding ``ts``."""
    if minutes <= 0:
        raise ValueError("window length must be a positive number of minutes")
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def window_end(start: Column, minutes: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(minutes * MICROS_PER_MINUTE))


def date_folder(start: Column) -> Column:
    """yyyy-MM-dd of a window start in UTC (also for windows crossing midnight)."""
    days = F.floor(F.unix_micros(start) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def with_windows(df: DataFrame, minutes: int, ts: str = "timestamp") -> DataFrame:
    """Add ``window_start, window_end, dt`` for a time column."""
    start = window_start(F.col(ts), minutes)
    return df.withColumn("window_start", start).withColumn(
        "window_end", window_end(F.col("window_start"), minutes)
    ).withColumn("dt", date_folder(F.col("window_start")))


def _bucket(bucket_offsets: int) -> Column:
    return F.expr(f"offset div {int(bucket_offsets)}")


def with_arrival_clock(df: DataFrame, bucket_offsets: int = CLOCK_BUCKET_OFFSETS, log: DataFrame | None = None) -> DataFrame:
    """Add ``clock``: the largest timestamp among rows of the same topic and
    partition with a smaller offset (null when there are none).

    This is the watermark a reader of the partition had reached when the row
    arrived. It is computed in offset buckets: a running maximum inside each
    bucket, plus the maximum over all earlier buckets of the partition. The
    bucket maxima come from ``log`` (default ``df``), which needs only
    ``topic, partition, offset, timestamp``; passing the raw log keeps that
    side a pruned scan. The prefix table has one row per bucket of
    ``bucket_offsets`` offsets, so its size is bounded and it is broadcast
    back. Repeated rows share an offset and so get the same clock.
    """
    rows = df.withColumn("_bucket", _bucket(bucket_offsets))
    inside = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_clock_in_bucket", F.max("timestamp").over(inside))
    source = df if log is None else log
    bucket_max = source.groupBy("topic", "partition", _bucket(bucket_offsets).alias("_bucket")).agg(
        F.max("timestamp").alias("_bucket_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select(
        "topic", "partition", "_bucket", F.max("_bucket_max").over(earlier).alias("_clock_before_bucket")
    )
    rows = rows.join(F.broadcast(prefix), ["topic", "partition", "_bucket"], "left")
    return rows.withColumn(
        "clock", F.greatest("_clock_in_bucket", "_clock_before_bucket")
    ).drop("_bucket", "_clock_in_bucket", "_clock_before_bucket")


def timing(window_end_col: Column, clock: Column, lateness_minutes: int) -> Column:
    """on_time before the window closes, late within the lateness, else expired."""
    lateness_end = F.timestamp_micros(F.unix_micros(window_end_col) + F.lit(lateness_minutes * MICROS_PER_MINUTE))
    return (
        F.when(clock.isNull() | (clock < window_end_col), "on_time")
        .when(clock < lateness_end, "late")
        .otherwise("expired")
    )
