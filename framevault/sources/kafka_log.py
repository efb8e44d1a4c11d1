"""The message log straight from Kafka, for deployments with the Kafka connector.

Spark's Kafka source yields exactly the columns the archiver consumes
(``key, value, topic, partition, offset, timestamp, timestampType``), so its
stream can be handed to ``framevault.streaming.archiver.run_archive_stream``
unchanged. Offsets are kept in the query's checkpoint (one checkpoint per
consumer group); Spark does not commit offsets back to the brokers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framevault.operators.offsets import parse_topic_list

START_POLICIES = ("latest", "earliest", "none")


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str | list[str], start: str = "latest",
                      checkpoint_exists: bool = False, max_offsets_per_trigger: int | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the listed topics (comma-separated, trimmed, blanks dropped).

    ``start`` applies only when the checkpoint has no saved position:
    ``earliest`` or ``latest``; ``none`` refuses to start without one.
    """
    if start not in START_POLICIES:
        raise ValueError(f"start must be one of {START_POLICIES}")
    if start == "none" and not checkpoint_exists:
        raise ValueError("start policy 'none' needs a checkpoint with saved offsets")
    names = parse_topic_list(topics)
    if not names:
        raise ValueError("no topics to read")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(names))
        .option("startingOffsets", "earliest" if start == "none" else start)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_kafka_batch(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                     max_records: int | None = None) -> DataFrame:
    """A one-off bounded read from the earliest offsets, capped at
    ``max_records`` in total when given (it keeps no position)."""
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topic_list(topics)))
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return df.limit(max_records) if max_records else df
