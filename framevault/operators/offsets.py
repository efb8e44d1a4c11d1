"""Reading positions in the message log: bounds, commits, start points, lag.

Per-partition facts are aggregates with map-side combining, so a hot topic
partition costs one partial row per task, not a skewed shuffle. Per-partition
tables are small (one row per topic partition) and are broadcast back to the
log when a join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLICIES = ("latest", "earliest", "none")


def parse_topic_list(topics: str | list[str]) -> list[str]:
    """Split a comma-separated list, trim each entry and drop blank ones."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in items if t and t.strip()]


def select_topics(messages: DataFrame, topics: str | list[str]) -> DataFrame:
    """Rows of the listed topics, all columns unchanged; the filter reaches the scan."""
    names = sorted(set(parse_topic_list(topics)))
    return messages.filter(F.col("topic").isin(names))


def log_bounds(messages: DataFrame) -> DataFrame:
    """``log_start`` (smallest offset) and ``log_end`` (largest + 1) per topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end"))


def offset_bounds(messages: DataFrame) -> DataFrame:
    """Offset range, row and distinct-offset counts, gaps and time range per topic partition."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .withColumn("gaps", F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets"))
        .select("topic", "partition", "first_offset", "last_offset", "rows", "distinct_offsets", "gaps", "first_ts", "last_ts")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Current position per group and topic partition: the commit with the
    latest ``commit_ts``, ties going to the larger offset, plus the count of
    commits seen."""
    latest = F.max(F.struct("commit_ts", "offset"))
    return (
        commits.groupBy("group_id", "topic", "partition")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("commits"))
        .select("group_id", "topic", "partition",
                F.col("_latest.offset").alias("offset"), F.col("_latest.commit_ts").alias("commit_ts"), "commits")
    )


def start_offsets(messages: DataFrame, commits: DataFrame, group: str, policy: str = "latest") -> DataFrame:
    """Where ``group`` starts in each topic partition of the log.

    A commit is used when ``log_start <= offset <= log_end``; otherwise the
    reset policy applies (``earliest`` or ``latest``). Under ``none`` the
    job fails if any partition lacks a usable commit.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    bounds = log_bounds(messages)
    current = latest_commits(commits.filter(F.col("group_id") == group)).select(
        "topic", "partition", F.col("offset").alias("committed"))
    joined = bounds.join(current, ["topic", "partition"], "left")
    usable = F.col("committed").isNotNull() & (F.col("committed") >= F.col("log_start")) & (F.col("committed") <= F.col("log_end"))
    reset = F.col("log_start") if policy == "earliest" else F.col("log_end")
    if policy == "none":
        reset = F.raise_error(F.concat(F.lit(f"no usable committed offset for group {group} on "),
                                       F.col("topic"), F.lit("/"), F.col("partition").cast("string"))).cast("bigint")
    return joined.select(
        "topic", "partition",
        F.when(usable, F.col("committed")).otherwise(reset).alias("start_offset"),
        F.when(usable, F.lit("committed")).otherwise(F.lit("reset")).alias("source"),
    )


def read_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after the start offset of their topic partition.

    ``starts`` has one row per topic partition, so it is broadcast.
    """
    s = F.broadcast(starts.select("topic", "partition", F.col("start_offset").alias("_start")))
    return messages.join(s, ["topic", "partition"], "inner").filter(F.col("offset") >= F.col("_start")).select(*messages.columns)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group's current commit is behind the end of the log."""
    bounds = log_bounds(messages)
    current = latest_commits(commits).select("group_id", "topic", "partition", F.col("offset").alias("committed"))
    joined = current.join(F.broadcast(bounds), ["topic", "partition"], "inner")
    valid = (F.col("committed") >= F.col("log_start")) & (F.col("committed") <= F.col("log_end"))
    return joined.select(
        "group_id", "topic", "partition", "log_end", "committed",
        valid.alias("valid"),
        F.when(valid, F.col("log_end") - F.col("committed")).alias("lag"),
    )


def next_positions(read: DataFrame, group: str) -> DataFrame:
    """Positions a consumer group keeps after reading ``read``: the largest
    offset read plus one, per topic partition it saw."""
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "offset")
