"""Batch archive jobs: write the message log as an archive, then read it back.

``backfill`` is the bounded form of the archiver: classify every message,
set aside bad frames and tombstones, window valid records by their message
timestamp and write every destination's files in one job, then save the
manifest. The read-back jobs consume such an archive with Spark's Avro
reader.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.operators.frames import classify_frames
from framevault.operators.windows import with_windows
from framevault.session import new_work_dir
from framevault.sources.archive_files import MAX_ROWS_PER_TASK, read_record_counts, read_version, relative_path, run_archive_write, shard_of
from framevault.sources.changes import current_files, shown_changes
from framevault.sources.folders import exists
from framevault.sources.tables import spread, table

COORDINATES = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class Archive:
    """Where one archive run left its outputs."""

    base: str
    manifest: str
    rejects: str
    token: str

    @property
    def changes(self) -> str:
        return f"{self.manifest}-changes"

    def manifest_df(self, spark: SparkSession) -> DataFrame:
        """One row per file that is in the archive now."""
        return current_files(spark, spark.read.parquet(self.manifest), self.changes)

    def ledger(self, number: int) -> str:
        """Folder of the quarantined messages that change ``number`` checked again."""
        return f"{self.rejects}-replayed/change={number}"

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Undecodable messages with their class (tombstones excluded).

        Replays take recovered messages out and give the others their new class."""
        waiting = spark.read.parquet(self.rejects).filter(F.col("error_class") != "tombstone")
        for number in shown_changes(spark, self.changes):
            if exists(spark, self.ledger(number)):
                # Copies of a message share its position and its class.
                checked = spark.read.parquet(self.ledger(number)).select(*COORDINATES, "new_class").distinct()
                waiting = waiting.join(checked.withColumn("_seen", F.lit(True)), COORDINATES, "left").withColumn(
                    "error_class", F.when(F.col("_seen"), F.col("new_class")).otherwise(F.col("error_class"))).filter(
                    "error_class is not null").drop("_seen", "new_class")
        return waiting

    def tombstones(self, spark: SparkSession) -> DataFrame:
        """Skipped tombstones counted per topic."""
        rejects = spark.read.parquet(self.rejects)
        return rejects.filter(F.col("error_class") == "tombstone").groupBy("topic").agg(F.count(F.lit(1)).alias("tombstones"))


def archive_records(classified: DataFrame, minutes: int | None, shards: int, pane_index: int | Column = 0,
                    is_final: bool = False) -> DataFrame:
    """Valid classified messages as rows for ``write_archive``.

    ``minutes=None`` writes unwindowed (no date folder).
    """
    valid = classified.filter(F.col("error_class").isNull())
    if minutes is None:
        windowed = valid.withColumn("window_start", F.lit(None).cast("timestamp")).withColumn(
            "window_end", F.lit(None).cast("timestamp")).withColumn("dt", F.lit(None).cast("string"))
    else:
        windowed = with_windows(valid, minutes)
    return windowed.select(
        "record_name", "schema_md5", "window_start", "window_end", "dt",
        F.lit(pane_index).cast("long").alias("pane_index"), F.lit(is_final).alias("is_final"),
        shard_of(shards, *COORDINATES).alias("shard"), F.xxhash64(*COORDINATES).alias("spot"), "body",
    )


def backfill(messages: DataFrame, registry: DataFrame, work_dir: str, minutes: int | None = 60, shards: int = 3,
             token: str | None = None, codec: str = "null", max_rows_per_task: int | None = MAX_ROWS_PER_TASK) -> Archive:
    """Archive a bounded message log once.

    The classified log is persisted so the Python body check runs once for
    both outputs: the small rejects table (bad frames and tombstones, written
    first) and the archive files (manifest saved last). ``codec`` compresses
    container blocks ("null", "deflate" or "snappy").
    """
    token = token or uuid.uuid4().hex[:8]
    archive = Archive(base=os.path.join(work_dir, "archive"), manifest=os.path.join(work_dir, "manifest"),
                      rejects=os.path.join(work_dir, "rejects"), token=token)
    classified = classify_frames(spread(messages), registry, keep=COORDINATES + ["timestamp", "value"])
    # A valid message is kept as its body alone, so no payload is stored twice.
    classified = classified.withColumn("value", F.when(F.col("error_class").isNotNull(), F.col("value")))
    classified = classified.drop("subject", "version", "full_name")
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.filter(F.col("error_class").isNotNull()).select(
            *COORDINATES, "timestamp", "value", "error_class", "schema_id",
        ).write.mode("overwrite").parquet(archive.rejects)
        records = archive_records(classified.drop("value"), minutes, shards)
        run_archive_write(records, registry, archive.base, archive.manifest, token, shards, codec=codec,
                          max_rows_per_task=max_rows_per_task)
    finally:
        classified.unpersist()
    return archive


_ARCHIVES: dict[tuple, Archive] = {}


def _version_of(spark: SparkSession, tables_dir: str) -> int:
    """A hash of the paths, sizes and times of the files that the archive is made from."""
    paths = [os.path.join(tables_dir, f"{name}.parquet") for name in ("messages", "schema_versions")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def archive_of(spark: SparkSession, tables_dir: str, minutes: int | None = 60, shards: int = 3) -> Archive:
    """The backfill archive of a table folder, built once per session, settings
    and state of the tables, and reused by the read-back jobs."""
    key = (id(spark.sparkContext), _version_of(spark, tables_dir), minutes, shards)
    found = _ARCHIVES.get(key)
    if found is None or not os.path.exists(found.manifest.replace("file:", "")) and "://" not in found.manifest:
        found = backfill(table(spark, tables_dir, "messages"), table(spark, tables_dir, "schema_versions"),
                         new_work_dir(spark, "archive"), minutes, shards)
        _ARCHIVES[key] = found
    return found


def files_per_window(manifest: DataFrame) -> DataFrame:
    """Rows and files per destination and window, over all panes."""
    return manifest.groupBy("record_name", "schema_md5", "window_start").agg(
        F.first("window_end").alias("window_end"), F.first("dt").alias("dt"),
        F.sum("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("files"),
    )


def counts_by_window(spark: SparkSession, base: str, manifest: DataFrame) -> DataFrame:
    """Records found in the files under ``base`` per destination and window.

    Records are counted per file first, then matched to the manifest's
    window by relative path (one row per file on both sides).
    """
    per_file = read_record_counts(spark, base).groupBy("relative_path").agg(F.count(F.lit(1)).alias("rows"))
    files = manifest.select(relative_path(F.col("path")).alias("relative_path"), "record_name", "schema_md5", "window_start")
    return per_file.join(files, "relative_path", "left").groupBy("record_name", "schema_md5", "window_start").agg(
        F.sum("rows").alias("rows"))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def archive_backfill_event_time(spark: SparkSession, tables_dir: str, minutes: int = 60, shards: int = 3) -> DataFrame:
    """Archive the whole log once; one row per destination and window written."""
    archive = backfill(table(spark, tables_dir, "messages"), table(spark, tables_dir, "schema_versions"),
                       new_work_dir(spark, "backfill"), minutes, shards)
    return files_per_window(archive.manifest_df(spark)).select(
        "record_name", "schema_md5", "window_start", "window_end", "dt", "rows", "files")


def write_dynamic_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of one archive job: one row per file written."""
    manifest = archive_of(spark, tables_dir).manifest_df(spark)
    return manifest.select("path", "record_name", "schema_md5", "dt", "window_start", "shard", "rows")


def fixed_sharding(spark: SparkSession, tables_dir: str, shards: int = 3) -> DataFrame:
    """Rows and files per destination window; files never exceed the shard count."""
    manifest = archive_of(spark, tables_dir, 60, shards).manifest_df(spark)
    return files_per_window(manifest).select("record_name", "schema_md5", "window_start", "rows", "files")


def archive_file_paths(spark: SparkSession, tables_dir: str, minutes: int = 60, shards: int = 3,
                       token: str = "job") -> DataFrame:
    """Directory, prefix and suffix of every destination, window and shard
    (first pane, not final)."""
    from framevault.sources.archive_files import archive_dir, archive_prefix, archive_suffix

    classified = classify_frames(spread(table(spark, tables_dir, "messages")), table(spark, tables_dir, "schema_versions"),
                                 keep=["timestamp"])
    windows = with_windows(classified.filter(F.col("error_class").isNull()), minutes).select(
        "record_name", "schema_md5", "window_start", "dt").distinct()
    return windows.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select(
        "record_name", "schema_md5", "window_start", "shard",
        archive_dir(F.col("record_name"), F.col("dt")).alias("dir"),
        archive_prefix(F.col("schema_md5")).alias("prefix"),
        archive_suffix(F.col("shard"), shards, F.lit(0), F.lit(False)).alias("suffix"),
    )


def archive_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive with one-day windows and one shard, then count the records
    read back from the files per record type and day."""
    archive = backfill(table(spark, tables_dir, "messages"), table(spark, tables_dir, "schema_versions"),
                       new_work_dir(spark, "daily"), minutes=1440, shards=1)
    records = read_record_counts(spark, archive.base)
    return records.groupBy("record_name", "dt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("schema_md5").cast("int").alias("versions"))


def archive_day_read(spark: SparkSession, tables_dir: str, day: str = "2026-03-07") -> DataFrame:
    """Records per record type in one day's folders, listing only that day."""
    archive = archive_of(spark, tables_dir)
    records = read_record_counts(spark, archive.base, day=day)
    return records.groupBy("record_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("schema_md5").cast("int").alias("versions"))


def _versions(spark: SparkSession, archive: Archive, record_name: str) -> list[str]:
    """Fingerprints present for a record type, from the manifest (one row per
    schema version, so the list is as small as the registry)."""
    rows = archive.manifest_df(spark).filter(F.col("record_name") == record_name).select("schema_md5").distinct().collect()
    return sorted(r["schema_md5"] for r in rows)


def read_all_versions(spark: SparkSession, archive: Archive, record_name: str) -> DataFrame:
    """Every archived record of a type, each file read with its own embedded
    schema and the versions combined by column name (missing columns null,
    numeric columns widened)."""
    parts = [read_version(spark, archive.base, record_name, md5) for md5 in _versions(spark, archive, record_name)]
    if not parts:
        raise ValueError(f"no archived files for {record_name}")
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    return combined


def archive_scan(spark: SparkSession, tables_dir: str, record_name: str = "TransferCreated") -> DataFrame:
    """TransferCreated records across all versions, with fingerprint and day."""
    combined = read_all_versions(spark, archive_of(spark, tables_dir), record_name)
    return combined.select(
        "schema_md5", "dt", F.col("transfer_id").cast("bigint"), "from_account", "to_account", "amount", "currency",
        F.col("fx_rate").cast("double"), "created_at", "purpose",
    )


def archive_recursive_passthrough(spark: SparkSession, tables_dir: str, record_name: str = "ApprovalStep",
                                  link_field: str = "next") -> DataFrame:
    """Recursive approval chains read back from the archive files, whole.

    Files are read by the task-side container reader, which follows the
    recursion to any depth (Spark's Avro reader would cut it off).
    """
    from framevault.operators.decode import record_depth
    from framevault.sources.archive_files import read_container_json

    files = archive_of(spark, tables_dir).manifest_df(spark).filter(F.col("record_name") == record_name)
    records = read_container_json(spread(files.select("path")))
    return records.select("record_json", record_depth(F.col("record_json"), link_field).alias("depth"))


def reconcile(source: DataFrame, archived: DataFrame) -> DataFrame:
    """Differences between two multisets of ``record_name, schema_md5,
    record_json`` rows: ``side`` is 'missing' when the source has more
    copies, 'extra' when the archive has more; ``copies`` is the difference.

    Both sides are pre-aggregated to one row per distinct record before the
    join, so a record repeated many times costs one row per task.
    """
    keys = ["record_name", "schema_md5", "record_json"]
    src = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_src"))
    arc = archived.groupBy(*keys).agg(F.count(F.lit(1)).alias("_arc"))
    joined = src.join(arc, keys, "full_outer").select(
        *keys, (F.coalesce("_src", F.lit(0)) - F.coalesce("_arc", F.lit(0))).alias("_diff"))
    return _sides(joined.filter(F.col("_diff") != 0))


def _sides(diffs: DataFrame) -> DataFrame:
    return diffs.select(
        F.when(F.col("_diff") > 0, "missing").otherwise("extra").alias("side"),
        "record_name", "schema_md5", "record_json", F.abs("_diff").alias("copies"),
    )


def reconcile_bodies(source: DataFrame, archived: DataFrame, schemas: dict[str, str]) -> DataFrame:
    """Source-to-archive differences from ``record_name, schema_md5, body`` rows.

    Records with equal bytes are equal, so the multisets are first compared
    by SHA-256 of the body (a 32-byte key; bodies never shuffle). Only the
    records whose hash counts differ are rendered as JSON, with map entries
    sorted so equal values render alike, and compared again by value: a
    faithful archive renders nothing. ``schemas`` maps each fingerprint to
    its schema text.
    """
    key = ["record_name", "schema_md5", "_h"]
    hashed_src = source.select("record_name", "schema_md5", "body", F.sha2("body", 256).alias("_h"))
    hashed_arc = archived.select("record_name", "schema_md5", "body", F.sha2("body", 256).alias("_h"))
    src = hashed_src.groupBy(*key).agg(F.count(F.lit(1)).alias("_src"))
    arc = hashed_arc.groupBy(*key).agg(F.count(F.lit(1)).alias("_arc"))
    residual = src.join(arc, key, "full_outer").select(
        *key, (F.coalesce("_src", F.lit(0)) - F.coalesce("_arc", F.lit(0))).alias("_diff")).filter(F.col("_diff") != 0)
    residual = residual.persist()
    if residual.isEmpty():
        # Equal multisets of bytes: nothing differs, and nothing is rendered.
        residual.unpersist()
        return source.sparkSession.createDataFrame([], RECONCILE_SCHEMA)
    bodies = hashed_src.unionByName(hashed_arc).join(residual.select(*key), key, "left_semi").groupBy(*key).agg(
        F.first("body").alias("body"))
    rendered = render_json_by_fingerprint(bodies.join(residual, key), schemas)
    by_value = rendered.groupBy("record_name", "schema_md5", "record_json").agg(F.sum("_diff").alias("_diff"))
    return _sides(by_value.filter(F.col("_diff") != 0))


RECONCILE_SCHEMA = "side string, record_name string, schema_md5 string, record_json string, copies bigint"


def render_json_by_fingerprint(df: DataFrame, schemas: dict[str, str]) -> DataFrame:
    from framevault.operators.decode import render_json

    keep = [c for c in df.columns if c != "body"]
    return render_json(df, schemas, keep, sort_maps=True, schema_key="schema_md5")


def archived_records_json(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every record in ``files`` (a manifest or ``list_archive``) as ``record_name,
    schema_md5, record_json`` (maps sorted by key so equal records render equally)."""
    from framevault.sources.archive_files import read_container_json

    return read_container_json(spread(files), keep=("record_name", "schema_md5"), sort_maps=True)


def archived_records_bodies(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every record in ``files`` (a manifest or ``list_archive``) as ``record_name, schema_md5, body``."""
    from framevault.sources.archive_files import read_container_bodies

    return read_container_bodies(spread(files), keep=("record_name", "schema_md5"))


def source_records_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid source messages as ``record_name, schema_md5, record_json``."""
    from framevault.operators.decode import render_json
    from framevault.operators.frames import valid_records

    registry = table(spark, tables_dir, "schema_versions")
    valid = valid_records(spread(table(spark, tables_dir, "messages")), registry)
    return render_json(valid, registry, ["record_name", "schema_md5"], sort_maps=True)


def reconcile_archive(spark: SparkSession, messages: DataFrame, registry: DataFrame, base: str) -> DataFrame:
    """Records that the files now under ``base`` lack or hold beyond the valid
    ``messages``, so deleted and copied files show as well."""
    from framevault.operators.frames import valid_records
    from framevault.sources.archive_files import destination_schemas, list_archive

    source = valid_records(spread(messages), registry).select("record_name", "schema_md5", "body")
    return reconcile_bodies(source, archived_records_bodies(spark, list_archive(spark, base)), destination_schemas(registry))


def reconcile_source_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records missing from or extra in the archive, per destination."""
    archive = archive_of(spark, tables_dir)
    return reconcile_archive(spark, table(spark, tables_dir, "messages"), table(spark, tables_dir, "schema_versions"), archive.base)


def read_typed(spark: SparkSession, archive: Archive, registry: DataFrame, reader_schema: str) -> DataFrame:
    """All archived versions of the reader schema's record, read through it.

    Spark's Avro reader resolves each file's writer schema to the reader
    schema (aliases, defaults, promotions). Only versions whose full name is
    the reader's are read; a reader of another record is rejected.
    """
    from framevault.functions import avro_codec
    from framevault.sources.registry import describe_schemas

    reader = avro_codec.parse_schema(reader_schema)
    full_name = reader["fullname"]
    registered = {r["schema_md5"]: r["full_name"] for r in
                  describe_schemas(registry).filter(F.col("record_name") == reader["name"]).select("schema_md5", "full_name").collect()}
    if full_name not in registered.values():
        raise ValueError(f"reader schema {full_name} names no registered record")
    versions = [md5 for md5 in _versions(spark, archive, reader["name"]) if registered.get(md5) == full_name]
    parts = [read_version(spark, archive.base, reader["name"], md5, reader_schema=reader_schema) for md5 in versions]
    if not parts:
        raise ValueError(f"no archived files for {full_name}")
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined


def read_payments_typed(spark: SparkSession, tables_dir: str, full_name: str = "fin.payments.PaymentMessage") -> DataFrame:
    """Archived payment messages of every version through the consumer's reader schema."""
    readers = table(spark, tables_dir, "reader_schemas").filter(F.col("full_name") == full_name).select("schema").collect()
    if len(readers) != 1:
        raise KeyError(f"expected one reader schema for {full_name}")
    typed = read_typed(spark, archive_of(spark, tables_dir), table(spark, tables_dir, "schema_versions"), readers[0]["schema"])
    return typed.select("payment_id", "account_key", "amount", "currency", "status", "created_at", "value_date",
                        "reference", "tags", "beneficiary", "memo", "channel", "priority")


def archive_profiles_unwindowed(spark: SparkSession, tables_dir: str, schema_id: int = 7) -> DataFrame:
    """Encode conforming profiles with User schema 7, write them unwindowed
    with one shard, and read the rows back from the files."""
    from framevault.operators.encode import encode_bodies
    from framevault.plans.producing import split_conforming, write_quarantine
    from framevault.sources.registry import describe_schemas, record_schema_json

    registry = table(spark, tables_dir, "schema_versions")
    schema = record_schema_json(registry, schema_id)
    good, bad = split_conforming(table(spark, tables_dir, "profiles"), schema)
    work = new_work_dir(spark, "profiles-unwindowed")
    bad.write.mode("overwrite").parquet(os.path.join(work, "quarantine"))
    dest = describe_schemas(registry).filter(F.col("schema_id") == schema_id).select("record_name", "schema_md5").first()
    bodies = encode_bodies(spread(good), schema, ["profile_id"])
    records = bodies.select(
        F.lit(dest["record_name"]).alias("record_name"), F.lit(dest["schema_md5"]).alias("schema_md5"),
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("timestamp").alias("window_end"),
        F.lit(None).cast("string").alias("dt"), F.lit(0).cast("long").alias("pane_index"), F.lit(False).alias("is_final"),
        F.lit(0).alias("shard"), "body",
    )
    base = os.path.join(work, "archive")
    run_archive_write(records, registry, base, os.path.join(work, "manifest"), uuid.uuid4().hex[:8], shards=1)
    back = read_version(spark, base, dest["record_name"], dest["schema_md5"])
    return back.select("profile_id", "name", "type", F.col("details.detailsId").alias("details_id"), "email")


def check_consistency(spark: SparkSession, base: str, manifest: DataFrame) -> DataFrame:
    """Compare the files under ``base`` with the manifest, file by file.

    ``status`` is 'ok' when a listed file is present with the listed row
    count, 'row_mismatch' when its count differs, 'missing_file' when a
    listed file is absent, and 'unlisted_file' for a file no manifest row
    names (left by an interrupted run, or copied in). Records are counted
    with an empty reader schema, so nothing is decoded.
    """
    found = read_record_counts(spark, base).groupBy("relative_path", "record_name").agg(F.count(F.lit(1)).alias("found_rows"))
    listed = manifest.select(relative_path(F.col("path")).alias("relative_path"),
                             F.col("record_name").alias("_listed_name"), F.col("rows").alias("listed_rows"))
    joined = found.join(listed, "relative_path", "full_outer")
    status = (
        F.when(F.col("listed_rows").isNull(), "unlisted_file")
        .when(F.col("found_rows").isNull(), "missing_file")
        .when(F.col("found_rows") != F.col("listed_rows"), "row_mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "relative_path", F.coalesce("record_name", "_listed_name").alias("record_name"), status.alias("status"),
        F.col("listed_rows"), F.col("found_rows"))


def archive_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the backfill archive of the log against its manifest: files and
    rows per record type and status."""
    archive = archive_of(spark, tables_dir)
    checked = check_consistency(spark, archive.base, archive.manifest_df(spark))
    return checked.groupBy("record_name", "status").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("found_rows"), F.lit(0)).alias("found_rows"),
        F.coalesce(F.sum("listed_rows"), F.lit(0)).alias("listed_rows"))
