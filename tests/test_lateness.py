"""The arrival clock, computed in offset buckets, against a plain SQL window."""

from __future__ import annotations

import pytest

from framevault.operators.frames import classify_frames
from framevault.plans.routing import classify_lateness
from framevault.sources.tables import table
from tests.compare import duck, rows_of_spark, rows_of_sql

CLOCK_SQL = """
SELECT topic, "partition", "offset",
       max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
FROM messages
"""


@pytest.mark.parametrize("bucket", [3, 64, 1 << 20])
def test_clock_matches_sql_window(spark, odd, bucket):
    classified = classify_frames(table(spark, odd, "messages"), table(spark, odd, "schema_versions"))
    timed = classify_lateness(classified, 60, 60, bucket_offsets=bucket).select("topic", "partition", "offset", "clock")
    assert rows_of_spark(timed) == rows_of_sql(duck(odd), CLOCK_SQL)


def test_timing_boundaries(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from framevault.operators.windows import timing

    end = dt.datetime(2026, 3, 2, 11)
    cases = [(None, "on_time"), (end - dt.timedelta(microseconds=1), "on_time"), (end, "late"),
             (end + dt.timedelta(minutes=59, seconds=59), "late"), (end + dt.timedelta(hours=1), "expired")]
    df = spark.createDataFrame([(end, c) for c, _ in cases], "window_end timestamp, clock timestamp")
    got = [r[0] for r in df.select(timing(F.col("window_end"), F.col("clock"), 60)).collect()]
    assert got == [t for _, t in cases]


@pytest.mark.parametrize("minutes,crosses", [(90, False), (100, True)])
def test_windows_are_epoch_aligned_and_dated_by_start(spark, odd, minutes, crosses):
    import datetime as dt

    from framevault.plans.routing import tumbling_windows

    rows = tumbling_windows(spark, odd, minutes=minutes).collect()
    epoch = dt.datetime(1970, 1, 1)
    crossing = 0
    for r in rows:
        start = r["window_start"]
        assert ((start - epoch).total_seconds() / 60) % minutes == 0
        assert r["window_end"] - start == dt.timedelta(minutes=minutes)
        assert start <= r["timestamp"] < r["window_end"]
        assert r["dt"] == start.date().isoformat()
        crossing += r["window_end"].date() != start.date() and r["window_end"].time() != dt.time(0)
    # A day is 16 windows of 90 minutes, so those never cross midnight; 100-minute windows do.
    assert (crossing > 0) == crosses
