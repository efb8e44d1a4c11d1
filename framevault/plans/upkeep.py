"""Upkeep of a published archive: merging small files, erasing records and
archiving quarantined messages once the registry is fixed.

Every job takes the archive (the result of ``backfill`` or a ``BatchArchiver``),
writes new files under the archive's naming pattern, and shows them to manifest
readers together with the removal of those they replace (see ``sources.changes``).
Running a job again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framevault.operators.decode import decode_as
from framevault.operators.frames import classify_frames
from framevault.operators.windows import MICROS_PER_MINUTE, with_windows
from framevault.plans.archiving import COORDINATES, Archive, archive_records, backfill, counts_by_window
from framevault.session import new_work_dir
from framevault.sources import folders
from framevault.sources.archive_files import (
    archive_path, merge_files, read_container_bodies, read_version, relative_path, write_archive)
from framevault.sources.changes import delete_replaced, next_change, show_change
from framevault.sources.registry import describe_schemas
from framevault.sources.tables import spread, table
from framevault.streaming.keyed_table import deleted_users, latest_per_key

WINDOW = ["record_name", "schema_md5", "window_start"]


def window_closed(now: Column, lateness_minutes: int) -> Column:
    """Whether no more rows are accepted for a window."""
    return F.unix_micros("window_end") + lateness_minutes * MICROS_PER_MINUTE <= F.unix_micros(now)


def compact(spark: SparkSession, archive, now: dt.datetime, lateness_minutes: int = 60, most: int = 3) -> None:
    """Merge the files of closed windows that have more than ``most`` into at most that many, of about equal size.

    Files are joined block by block without decoding. Windows still open at ``now``, and those with few files, keep
    theirs as they are."""
    delete_replaced(spark, archive.changes)
    number = next_change(spark, archive.changes)
    files = archive.manifest_df(spark)
    window, earlier = Window.partitionBy(*WINDOW), Window.partitionBy(*WINDOW).orderBy("path")
    crowded = files.withColumns({
        "_files": F.count(F.lit(1)).over(window), "_all": F.sum("bytes").over(window),
        "_before": F.sum("bytes").over(earlier) - F.col("bytes")}).filter(
        (F.col("_files") > most) & window_closed(F.lit(now), lateness_minutes))
    # A file belongs to the part of the window's bytes in which it starts.
    dealt = crowded.withColumn("shard", F.floor(F.col("_before") * most / F.col("_all")).cast("int"))
    part = Window.partitionBy(*WINDOW, "shard")
    merged = dealt.withColumns({
        "_files": F.count(F.lit(1)).over(part), "pane_index": F.max("pane_index").over(window),
        "is_final": F.max("is_final").over(window)}).filter("_files > 1").withColumn(
        "target", archive_path(f"{archive.token}c{number}", most)).persist()
    try:
        if merged.isEmpty():
            return
        staging = os.path.join(archive.changes, f"_files-{number}")
        old = files.join(merged.select("path"), "path", "left_semi")
        show_change(spark, archive.changes, number, merge_files(merged, archive.base, staging), old)
        folders.delete(spark, staging)
    finally:
        merged.unpersist()
    delete_replaced(spark, archive.changes)


def one_field(schema: str, field: str) -> str:
    """A reader schema for a single field of a record, whose type must not be named elsewhere in it."""
    record = json.loads(schema)
    return json.dumps({**record, "fields": [f for f in record["fields"] if f["name"] == field]})


def erase(spark: SparkSession, archive, registry: DataFrame, full_name: str, field: str, values: DataFrame) -> None:
    """Remove every archived ``full_name`` record whose ``field`` is in column ``value`` of ``values``.

    Spark's Avro reader looks for the values with that one field as reader schema. Only files that hold one are written
    again, without those records; a file left empty disappears. All others stay byte for byte as they are."""
    delete_replaced(spark, archive.changes)
    number = next_change(spark, archive.changes)
    files = archive.manifest_df(spark)
    # Schema versions of one record: metadata.
    versions = describe_schemas(registry).filter(F.col("full_name") == full_name).orderBy("schema_id").select(
        "record_name", "schema_md5", "schema").collect()
    reader = one_field(versions[-1]["schema"], field)
    archived = {r["schema_md5"] for r in files.select("schema_md5").distinct().collect()}
    unwanted = values.select("value").distinct()
    held = None
    for name, md5 in sorted({(v["record_name"], v["schema_md5"]) for v in versions if v["schema_md5"] in archived}):
        found = read_version(spark, archive.base, name, md5, reader_schema=reader).select(
            F.col(field).alias("value"), relative_path(F.col("_metadata.file_path")).alias("_file"))
        found = found.join(unwanted, "value", "left_semi").select("_file").distinct()
        held = found if held is None else held.unionByName(found)
    if held is None:
        return
    touched = files.join(held, relative_path(files["path"]) == F.col("_file"), "left_semi").persist()
    try:
        if touched.isEmpty():
            return
        texts = spark.createDataFrame([(i, v["schema"], v["schema_md5"]) for i, v in enumerate(versions)],
                                      "schema_id int, schema string, schema_md5 string")
        bodies = read_container_bodies(spread(touched), keep=("path", "schema_md5")).join(
            F.broadcast(texts.dropDuplicates(["schema_md5"]).select("schema_id", "schema_md5")), "schema_md5")
        kept = decode_as(bodies, texts, reader, ["path", "body"]).select("path", "body", F.col(f"record.{field}").alias("value")).join(
            unwanted, "value", "left_anti")
        # Each rewritten file keeps its window, pane and shard; the number of the change sets its name apart.
        places = touched.select("path", *WINDOW, "window_end", "dt", "pane_index", "is_final", "shard")
        staging = os.path.join(archive.changes, f"_files-{number}")
        shards = touched.agg(F.max("shard")).first()[0] + 1
        written = write_archive(kept.join(places, "path").drop("path", "value"), registry, archive.base, staging,
                                f"{archive.token}c{number}", shards)
        show_change(spark, archive.changes, number, written, touched)
        folders.delete(spark, staging)
    finally:
        touched.unpersist()
    delete_replaced(spark, archive.changes)


def replay_quarantine(spark: SparkSession, archive: Archive, registry: DataFrame, minutes: int = 60, shards: int = 3) -> DataFrame:
    """Check all quarantined messages against ``registry`` and archive those that are valid now.

    Returns one row per quarantined message with its class before and after (null if archived) and where it went. The
    same rows are the ledger: once the new files are visible, archived messages are out of the quarantine and the others
    have their new class, so a repeated replay archives nothing twice."""
    number = next_change(spark, archive.changes)
    waiting = archive.quarantine(spark).withColumnRenamed("error_class", "old_class").drop("schema_id")
    # The ledger is written under the number of the change, and counts only once that change is visible.
    checked = with_windows(classify_frames(spread(waiting), registry, keep=[*COORDINATES, "timestamp", "value", "old_class"]), minutes)
    ledger = archive.ledger(number)
    valid = F.col("error_class").isNull()
    checked.select(*COORDINATES, "timestamp", "schema_id", "old_class", F.col("error_class").alias("new_class"),
                   F.when(valid, F.col("record_name")).alias("record_name"), F.when(valid, F.col("schema_md5")).alias("schema_md5"),
                   F.when(valid, F.col("window_start")).alias("window_start"), "body").write.mode("overwrite").parquet(ledger)
    found = spark.read.parquet(ledger)
    recovered = found.filter("new_class is null").withColumn("error_class", F.col("new_class"))
    staging = os.path.join(archive.changes, f"_files-{number}")
    written = write_archive(archive_records(recovered, minutes, shards), registry, archive.base, staging,
                            f"{archive.token}c{number}", shards)
    show_change(spark, archive.changes, number, written, archive.manifest_df(spark).limit(0))
    if folders.exists(spark, staging):
        folders.delete(spark, staging)
    return found.select(*COORDINATES, "schema_id", "old_class", "new_class", *WINDOW)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the log, apply the registry's fixes and replay the quarantine; one row per quarantined message."""
    registry = table(spark, tables_dir, "schema_versions")
    archive = backfill(table(spark, tables_dir, "messages"), registry, new_work_dir(spark, "replay"))
    fixes = table(spark, tables_dir, "registry_fixes")
    fixed = registry.join(fixes.select("schema_id"), "schema_id", "left_anti").select(fixes.columns).unionByName(fixes)
    return replay_quarantine(spark, archive, fixed)


def archive_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the log, then erase every user whose key ends in a tombstone; records kept and erased per destination
    and window."""
    messages, registry = table(spark, tables_dir, "messages"), table(spark, tables_dir, "schema_versions")
    archive = backfill(messages, registry, new_work_dir(spark, "erasure"))
    # The backfill's own manifest, whatever later changes say.
    before = spark.read.parquet(archive.manifest).groupBy(*WINDOW).agg(F.sum("rows").alias("_before"))
    deleted = deleted_users(latest_per_key(messages.filter("topic = 'users'"), registry, "fin.users.User"))
    erase(spark, archive, registry, "fin.users.User", "profile_id", deleted)
    found = counts_by_window(spark, archive.base, archive.manifest_df(spark))
    return before.join(found, WINDOW, "left").select(
        *WINDOW, F.coalesce("rows", F.lit(0)).alias("kept"), (F.col("_before") - F.coalesce("rows", F.lit(0))).alias("erased"))
