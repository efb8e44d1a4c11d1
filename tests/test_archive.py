"""Writing the archive and reading it back with Spark's own Avro reader."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import functions as F

from framevault.operators.frames import classify_frames
from framevault.plans import archiving, decoding
from framevault.session import new_work_dir
from framevault.session import AVRO
from framevault.sources import archive_files
from framevault.sources.tables import table
from tests.compare import norm


def _valid_per_destination(spark, tables):
    classified = classify_frames(table(spark, tables, "messages"), table(spark, tables, "schema_versions"))
    rows = classified.filter(F.col("error_class").isNull()).groupBy("record_name", "schema_md5").count().collect()
    return {(r[0], r[1]): r[2] for r in rows}


def test_backfill_keeps_every_valid_row(spark, odd):
    archive = archiving.backfill(table(spark, odd, "messages"), table(spark, odd, "schema_versions"),
                                 new_work_dir(spark, "t-backfill"), minutes=60, shards=3)
    found = archive_files.read_record_counts(spark, archive.base).groupBy("record_name", "schema_md5").count().collect()
    assert {(r[0], r[1]): r[2] for r in found} == _valid_per_destination(spark, odd)
    manifest = archive.manifest_df(spark)
    per_window = manifest.groupBy("record_name", "schema_md5", "window_start", "pane_index").agg(
        F.count("*").alias("files"), F.count_distinct("shard").alias("shards"), F.max("shard").alias("top"))
    assert per_window.filter((F.col("files") > 3) | (F.col("files") != F.col("shards")) | (F.col("top") > 2)).count() == 0
    assert manifest.filter(~F.col("path").rlike(r"/dt=\d{4}-\d{2}-\d{2}/events-[0-9a-f]{32}-.*-\d{5}-of-00003-pane-0\.avro$")).count() == 0
    quarantined = archive.quarantine(spark).groupBy("error_class").count().collect()
    assert {r[0] for r in quarantined} <= {"bad_magic", "short_header", "unknown_schema", "not_a_record", "bad_body"}


def test_jvm_reader_agrees_with_task_decoder(spark, odd):
    """TransferCreated read by Spark's Avro reader equals the bodies decoded in Python."""
    scanned = archiving.archive_scan(spark, odd).drop("schema_md5", "dt")
    decoded = decoding.decode_transfers_typed(spark, odd).drop("topic", "partition", "offset", "schema_id")
    a = Counter(tuple(norm(v) for v in r) for r in scanned.collect())
    b = Counter(tuple(norm(v) for v in r) for r in decoded.collect())
    assert a == b and sum(a.values()) > 0


def test_reader_schema_read_back(spark, odd):
    typed = archiving.read_payments_typed(spark, odd)
    assert typed.filter(F.col("priority") != 0).count() == 0
    assert typed.filter(F.length("reference") != 16).count() == 0
    from framevault.sources.registry import describe_schemas

    valid = _valid_per_destination(spark, odd)
    fps = {r["schema_md5"] for r in describe_schemas(table(spark, odd, "schema_versions"))
           .filter(F.col("full_name") == "fin.payments.PaymentMessage").collect()}
    assert len(fps) == 2
    assert typed.count() == sum(n for (_, md5), n in valid.items() if md5 in fps)
    assert typed.filter(F.col("channel").isNull()).count() == 0


def test_file_name_of_fixture_window(spark):
    row = spark.createDataFrame(
        [("PaymentMessage", "99914b932bd37a50b983c5e7c90ae93b", dt.datetime(2017, 10, 9, 16, 10), dt.datetime(2017, 10, 9, 17, 10),
          "2017-10-09", 0, False, 1)],
        "record_name string, schema_md5 string, window_start timestamp, window_end timestamp, dt string, pane_index long, is_final boolean, shard int",
    ).select(archive_files.archive_path("tok", 3).alias("p")).first()["p"]
    assert row.startswith("PaymentMessage/dt=2017-10-09/events-99914b932bd37a50b983c5e7c90ae93b-")
    assert row.endswith("-20171009T161000Z-20171009T171000Z-00001-of-00003-pane-0.avro")
    assert ":" not in row


def test_profiles_round_trip_through_files(spark, odd):
    from framevault.plans import producing

    back = archiving.archive_profiles_unwindowed(spark, odd)
    direct = producing.frame_round_trip(spark, odd).drop("schema_id")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, direct.collect()))


def test_recursive_chains_survive(spark, odd):
    from framevault.plans.archiving import archive_recursive_passthrough, source_records_json

    archived = Counter(r["record_json"] for r in archive_recursive_passthrough(spark, odd).collect())
    source = Counter(r["record_json"] for r in source_records_json(spark, odd).filter(F.col("record_name") == "ApprovalStep").collect())
    assert archived == source and max(t.count('"next":{') for t in archived) >= 1


def test_reconcile_reports_deleted_and_copied_records(spark, odd):
    from framevault.operators.frames import valid_records
    from framevault.sources.archive_files import destination_schemas

    archive = archiving.archive_of(spark, odd)
    manifest = archive.manifest_df(spark)
    registry = table(spark, odd, "schema_versions")
    schemas = destination_schemas(registry)
    source_bodies = valid_records(table(spark, odd, "messages"), registry).select("record_name", "schema_md5", "body")
    bodies = archiving.archived_records_bodies(spark, manifest)
    assert archiving.reconcile_bodies(source_bodies, bodies, schemas).count() == 0
    assert archiving.reconcile(archiving.source_records_json(spark, odd), archiving.archived_records_json(spark, manifest)).count() == 0

    # Alter the archive: drop every copy of one record, add three copies of it.
    one = bodies.limit(1).collect()[0]
    altered = bodies.filter(F.col("body") != one["body"]).unionByName(spark.createDataFrame([one, one, one], bodies.schema))
    fast = sorted(tuple(r) for r in archiving.reconcile_bodies(source_bodies, altered, schemas).collect())
    as_json = archiving.render_json_by_fingerprint(altered, schemas).select("record_name", "schema_md5", "record_json")
    slow = sorted(tuple(r) for r in archiving.reconcile(archiving.source_records_json(spark, odd), as_json).collect())
    assert fast == slow and fast


def test_reconcile_finds_deleted_and_copied_files(spark, odd):
    import shutil

    messages, registry = table(spark, odd, "messages"), table(spark, odd, "schema_versions")
    archive = archiving.backfill(messages, registry, new_work_dir(spark, "t-reconcile"), minutes=1440, shards=1)
    assert archiving.reconcile_archive(spark, messages, registry, archive.base).count() == 0
    files = archive.manifest_df(spark).filter("record_name = 'PaymentMessage'").orderBy("path").collect()
    deleted, copied = files[0], files[1]
    os.remove(deleted["path"].removeprefix("file:"))
    path = copied["path"].removeprefix("file:")
    shutil.copyfile(path, path.replace("-00000-of-00001-", "-00000-of-00001-copy-"))
    found = archiving.reconcile_archive(spark, messages, registry, archive.base).groupBy("side").agg(F.sum("copies")).collect()
    assert dict(map(tuple, found)) == {"missing": deleted["rows"], "extra": copied["rows"]}


def test_read_back_notices_changed_tables(spark, odd, tmp_path):
    tables = str(tmp_path / "tables")
    messages = table(spark, odd, "messages")
    table(spark, odd, "schema_versions").write.parquet(os.path.join(tables, "schema_versions.parquet"))
    counts = []
    for part in (F.col("offset") % 2 == 0, F.col("offset") % 2 == 1):
        messages.filter(part).write.mode("append").parquet(os.path.join(tables, "messages.parquet"))
        counts.append(archiving.archive_of(spark, tables).manifest_df(spark).agg(F.sum("rows")).first()[0])
    assert 0 < counts[0] < counts[1] == sum(_valid_per_destination(spark, odd).values())


def test_reader_of_another_record_is_rejected(spark, odd):
    import json

    import pytest

    archive = archiving.archive_of(spark, odd)
    registry = table(spark, odd, "schema_versions")
    reader = json.loads(table(spark, odd, "reader_schemas").filter("full_name = 'fin.payments.PaymentMessage'").first()["schema"])
    reader["namespace"] = "elsewhere"
    with pytest.raises(ValueError, match="names no registered record"):
        archiving.read_typed(spark, archive, registry, json.dumps(reader))


def test_daily_counts_match_valid_messages_per_day(spark, odd):
    counts = {(r[0], r[1]): (r[2], r[3]) for r in archiving.archive_daily_counts(spark, odd).collect()}
    classified = classify_frames(table(spark, odd, "messages"), table(spark, odd, "schema_versions"), keep=["timestamp"])
    want = classified.filter(F.col("error_class").isNull()).groupBy(
        "record_name", F.date_format("timestamp", "yyyy-MM-dd").alias("dt")).agg(
        F.count("*").alias("rows"), F.count_distinct("schema_md5").alias("versions")).collect()
    assert counts == {(r[0], r[1]): (r[2], r[3]) for r in want}


def test_day_read_lists_only_that_day(spark, odd):
    day = "2026-03-07"
    got = {r[0]: r[1] for r in archiving.archive_day_read(spark, odd, day=day).collect()}
    manifest = archiving.archive_of(spark, odd).manifest_df(spark).filter(F.col("dt") == day)
    want = {r[0]: r[1] for r in manifest.groupBy("record_name").agg(F.sum("rows")).collect()}
    assert got == want and got


def test_consistency_finds_missing_unlisted_and_mismatched_files(spark, odd, tmp_path):
    import shutil

    archive = archiving.backfill(table(spark, odd, "messages"), table(spark, odd, "schema_versions"),
                                 new_work_dir(spark, "t-consistency"), minutes=1440, shards=1)
    manifest = archive.manifest_df(spark)
    assert {r["status"] for r in archiving.check_consistency(spark, archive.base, manifest).collect()} == {"ok"}
    paths = sorted(r["path"] for r in manifest.collect())
    removed, copied_from = paths[0], paths[1]
    os.remove(removed)
    shutil.copyfile(copied_from, copied_from.replace("-00000-of-00001-", "-00000-of-00001-copy-"))
    statuses = Counter(r["status"] for r in archiving.check_consistency(spark, archive.base, manifest).collect())
    assert statuses["missing_file"] == 1 and statuses["unlisted_file"] == 1
    assert statuses["ok"] == len(paths) - 1


def test_compressed_archives_read_back_alike(spark, odd):
    import pytest

    counts = {}
    for codec in ("null", "deflate", "snappy"):
        archive = archiving.backfill(table(spark, odd, "messages"), table(spark, odd, "schema_versions"),
                                     new_work_dir(spark, f"t-codec-{codec}"), minutes=1440, shards=1, codec=codec)
        rows = archive_files.read_record_counts(spark, archive.base).groupBy("record_name", "schema_md5").count().collect()
        counts[codec] = {(r[0], r[1]): r[2] for r in rows}
        json_rows = archiving.archived_records_json(spark, archive.manifest_df(spark)).count()
        assert json_rows == sum(counts[codec].values())
    assert counts["null"] == counts["deflate"] == counts["snappy"]
    with pytest.raises(ValueError):
        archive_files.run_archive_write(spark.range(0).select(F.lit(None).alias("x")), table(spark, odd, "schema_versions"),
                                        "/unused", "/unused", "tok", codec="lz4")


def test_hot_files_are_split_across_tasks_and_joined(spark, odd):
    """With a tiny per-task row limit every file is written as parts and joined."""
    plain = archiving.backfill(table(spark, odd, "messages"), table(spark, odd, "schema_versions"),
                               new_work_dir(spark, "t-plain"), minutes=1440, shards=1, max_rows_per_task=None)
    for codec in ("null", "snappy"):
        split = archiving.backfill(table(spark, odd, "messages"), table(spark, odd, "schema_versions"),
                                   new_work_dir(spark, f"t-split-{codec}"), minutes=1440, shards=1, max_rows_per_task=7,
                                   codec=codec)
        a = Counter((r["record_name"], r["schema_md5"], r["dt"], r["rows"]) for r in plain.manifest_df(spark).collect())
        b = Counter((r["record_name"], r["schema_md5"], r["dt"], r["rows"]) for r in split.manifest_df(spark).collect())
        assert a == b
        found = archive_files.read_record_counts(spark, split.base).groupBy("record_name", "schema_md5", "dt").count().collect()
        assert Counter((r[0], r[1], r[2], r[3]) for r in found) == a
        bodies_plain = Counter(bytes(r["body"]) for r in archiving.archived_records_bodies(spark, plain.manifest_df(spark)).collect())
        bodies_split = Counter(bytes(r["body"]) for r in archiving.archived_records_bodies(spark, split.manifest_df(spark)).collect())
        assert bodies_plain == bodies_split
        leftovers = [p for p in os.listdir(split.base) if p.startswith("_staging")]
        assert leftovers == []


def test_hot_unwindowed_file_is_split_too(spark, odd):
    from framevault.plans.producing import split_conforming
    from framevault.operators.encode import encode_bodies
    from framevault.sources.registry import describe_schemas, record_schema_json

    registry = table(spark, odd, "schema_versions")
    schema = record_schema_json(registry, 7)
    good, _ = split_conforming(table(spark, odd, "profiles"), schema)
    dest = describe_schemas(registry).filter("schema_id = 7").first()
    records = encode_bodies(good, schema, ["profile_id"]).select(
        F.lit(dest["record_name"]).alias("record_name"), F.lit(dest["schema_md5"]).alias("schema_md5"),
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("timestamp").alias("window_end"),
        F.lit(None).cast("string").alias("dt"), F.lit(0).cast("long").alias("pane_index"), F.lit(False).alias("is_final"),
        F.lit(0).alias("shard"), "body")
    work = new_work_dir(spark, "t-split-unwindowed")
    base = os.path.join(work, "archive")
    manifest = archive_files.run_archive_write(records, registry, base, os.path.join(work, "manifest"), "tok", shards=1,
                                               max_rows_per_task=10)
    assert manifest.count() == 1 and manifest.first()["rows"] == good.count()
    back = spark.read.format(AVRO).load(os.path.join(base, dest["record_name"]))
    assert back.count() == good.count()
    assert os.path.isdir(os.path.join(work, "archive")) and not [p for p in os.listdir(base) if p.startswith("_staging")]


def test_bodies_are_appended_in_runs_and_cut_into_blocks(tmp_path, monkeypatch):
    monkeypatch.setattr(archive_files, "BLOCK_RECORDS", 4)
    monkeypatch.setattr(archive_files, "BLOCK_BYTES", 10)
    bodies = [b"skipped", b"aa", b"", b"b" * 25, b"c", b"dd", b"e", b"f", b"g" * 9, b"h", b"left"]
    places, data = archive_files.binary_places(pa.array(bodies, pa.binary()).slice(1, 9))
    writer = archive_files._FileWriter(pafs.LocalFileSystem(), str(tmp_path), f"{tmp_path}/x.avro", '"bytes"')
    writer.add(data, places[:2])
    writer.add(data, places[1:])
    writer.close()
    with open(tmp_path / "x.avro", "rb") as file:
        blocks = [(bytes(block), count) for _, block, count in archive_files.iter_container(file)]
    assert writer.rows == 9
    assert blocks == [(b"aa" + b"b" * 25, 3), (b"cddef", 4), (b"g" * 9 + b"h", 2)]
