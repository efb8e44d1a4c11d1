"""The physical plans keep their scale properties."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from framevault.operators.frames import classify_frames
from framevault.plans import archiving, log_positions
from framevault.sources.archive_files import AVRO, COUNT_ONLY_SCHEMA, write_archive
from framevault.sources.tables import table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_broadcasts_the_registry_and_does_not_shuffle(spark, odd):
    classified = classify_frames(table(spark, odd, "messages"), table(spark, odd, "schema_versions"))
    plan = _plan(classified)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "hashpartitioning" not in plan
    assert plan.count("MapInArrow") == 1


def test_archive_write_has_one_payload_shuffle(spark, odd, tmp_path):
    registry = table(spark, odd, "schema_versions")
    classified = classify_frames(table(spark, odd, "messages"), registry, keep=["topic", "partition", "offset", "timestamp"])
    records = archiving.archive_records(classified, 60, 3)
    manifest = write_archive(records, registry, str(tmp_path / "base"), str(tmp_path / "stage"), "tok", 3)
    plan = _plan(manifest)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("MapInArrow") == 2


def test_archive_shuffle_leaves_out_file_paths(spark, odd, tmp_path):
    registry = table(spark, odd, "schema_versions")
    classified = classify_frames(table(spark, odd, "messages"), registry, keep=["topic", "partition", "offset", "timestamp"])
    records = archiving.archive_records(classified, 60, 3)
    plan = _plan(write_archive(records, registry, str(tmp_path / "base"), str(tmp_path / "stage"), "tok", 3))
    # The plan reads from its last step to its first.
    after, before = plan.split("Exchange hashpartitioning")
    assert "events-" in after and "events-" not in before


def test_topic_filter_reaches_the_scan(spark, odd):
    plan = _plan(log_positions.topic_scan(spark, odd))
    assert "PushedFilters: [In(topic" in plan or "PushedFilters: [IsNotNull(topic), In(topic" in plan


def test_projection_is_pruned_at_the_scan(spark, odd):
    plan = _plan(log_positions.log_offset_bounds(spark, odd))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "value" not in scan.split("ReadSchema:")[1] and "key" not in scan.split("ReadSchema:")[1]


def test_single_day_read_lists_only_that_day(spark, odd):
    archive = archiving.archive_of(spark, odd)
    day = "2026-03-07"
    df = spark.read.format(AVRO).option("avroSchema", COUNT_ONLY_SCHEMA).option("pathGlobFilter", "events-*.avro").load(
        os.path.join(archive.base, "*", f"dt={day}"))
    files = df.inputFiles()
    assert files and all(f"/dt={day}/" in f for f in files)
    assert df.select(F.count("*")).first()[0] == archive.manifest_df(spark).filter(F.col("dt") == day).agg(F.sum("rows")).first()[0]
