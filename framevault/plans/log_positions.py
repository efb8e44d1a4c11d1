"""Jobs about where consumers are in the message log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from framevault.operators import offsets
from framevault.session import new_work_dir
from framevault.sources.tables import table

DEFAULT_TOPICS = "payments, transfers,,fx-quotes "


def topic_scan(spark: SparkSession, tables_dir: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """All messages of the listed topics, duplicates and bad frames kept."""
    return offsets.select_topics(table(spark, tables_dir, "messages"), topics)


def start_offsets(spark: SparkSession, tables_dir: str, group: str = "archive-writer", policy: str = "latest") -> DataFrame:
    """Start position of a consumer group in each topic partition."""
    return offsets.start_offsets(table(spark, tables_dir, "messages"), table(spark, tables_dir, "group_offsets"), group, policy)


def read_from_start_offsets(spark: SparkSession, tables_dir: str, group: str = "ledger-sync", policy: str = "earliest",
                            topics: str = "payments,transfers") -> DataFrame:
    """Messages of ``topics`` at or after the group's start position."""
    messages = offsets.select_topics(table(spark, tables_dir, "messages"), topics)
    starts = offsets.start_offsets(messages, table(spark, tables_dir, "group_offsets"), group, policy)
    return offsets.read_from(messages, starts)


def bounded_scan(spark: SparkSession, tables_dir: str, max_records: int = 1000) -> DataFrame:
    """A one-off read of at most ``max_records`` messages over all topics.

    The log is read as a stream from its start with a global limit, under a
    throwaway checkpoint made for this read alone, so no resumable position
    is shared with other readers; returns what the capped read delivered.
    """
    from framevault.streaming.archiver import read_log_stream

    work = new_work_dir(spark, "bounded-scan")
    out = os.path.join(work, "rows")
    schema = table(spark, tables_dir, "messages").schema
    capped = read_log_stream(spark, tables_dir, schema, files="messages.parquet").limit(max_records)
    query = (capped.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(work, "throwaway-checkpoint"))
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(out)


def commit_offsets(spark: SparkSession, tables_dir: str, group: str = "archive-writer") -> DataFrame:
    """Read the whole log as ``group`` and persist the next offset per topic
    partition in the job's checkpoint folder; return the persisted positions."""
    positions = offsets.next_positions(table(spark, tables_dir, "messages"), group)
    path = os.path.join(new_work_dir(spark, "commit-offsets"), "positions")
    positions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of each group's current commit behind the end of the log."""
    return offsets.consumer_lag(table(spark, tables_dir, "messages"), table(spark, tables_dir, "group_offsets"))


def latest_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current committed position per group and topic partition."""
    return offsets.latest_commits(table(spark, tables_dir, "group_offsets"))


def log_offset_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, gaps, repeats and time range per topic partition."""
    return offsets.offset_bounds(table(spark, tables_dir, "messages"))


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the jobs above return; the tests compare against it.

TOPIC_SCAN_SQL = """
SELECT * FROM messages WHERE topic IN ('payments', 'transfers', 'fx-quotes')
"""

LOG_OFFSET_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS "rows",
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM messages GROUP BY topic, "partition"
"""

LATEST_COMMITS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_ts DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
  FROM group_offsets)
SELECT group_id, topic, "partition", "offset", commit_ts, commits FROM ranked WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH bounds AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
                FROM messages GROUP BY ALL),
ranked AS (SELECT group_id, topic, "partition", "offset",
                  row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_ts DESC, "offset" DESC) AS rn
           FROM group_offsets)
SELECT r.group_id, r.topic, r."partition", b.log_end, r."offset" AS committed,
       (r."offset" BETWEEN b.log_start AND b.log_end) AS valid,
       CASE WHEN r."offset" BETWEEN b.log_start AND b.log_end THEN b.log_end - r."offset" END AS lag
FROM ranked r JOIN bounds b USING (topic, "partition") WHERE r.rn = 1
"""

START_OFFSETS_SQL = """
WITH bounds AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
                FROM messages GROUP BY ALL),
ranked AS (SELECT topic, "partition", "offset",
                  row_number() OVER (PARTITION BY topic, "partition" ORDER BY commit_ts DESC, "offset" DESC) AS rn
           FROM group_offsets WHERE group_id = 'archive-writer')
SELECT b.topic, b."partition",
       CASE WHEN r."offset" BETWEEN b.log_start AND b.log_end THEN r."offset" ELSE b.log_end END AS start_offset,
       CASE WHEN r."offset" BETWEEN b.log_start AND b.log_end THEN 'committed' ELSE 'reset' END AS source
FROM bounds b LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (topic, "partition")
"""

READ_FROM_START_OFFSETS_SQL = """
WITH picked AS (SELECT * FROM messages WHERE topic IN ('payments', 'transfers')),
bounds AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end
           FROM picked GROUP BY ALL),
ranked AS (SELECT topic, "partition", "offset",
                  row_number() OVER (PARTITION BY topic, "partition" ORDER BY commit_ts DESC, "offset" DESC) AS rn
           FROM group_offsets WHERE group_id = 'ledger-sync'),
starts AS (SELECT b.topic, b."partition",
                  CASE WHEN r."offset" BETWEEN b.log_start AND b.log_end THEN r."offset" ELSE b.log_start END AS start_offset
           FROM bounds b LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (topic, "partition"))
SELECT m.* FROM picked m JOIN starts s USING (topic, "partition") WHERE m."offset" >= s.start_offset
"""

COMMIT_OFFSETS_SQL = """
SELECT 'archive-writer' AS group_id, topic, "partition", max("offset") + 1 AS "offset" FROM messages GROUP BY ALL
"""
