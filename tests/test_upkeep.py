"""Upkeep of an archive: nothing is lost, repeated or touched without need, and a second run changes nothing."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from framevault.plans import archiving, upkeep
from framevault.plans.archiving import archived_records_json, backfill, counts_by_window
from framevault.session import new_work_dir
from framevault.sources.archive_files import run_archive_write
from framevault.sources.tables import table
from framevault.operators.frames import classify_frames
from tests.compare import rows_of_spark


def digests(base):
    """SHA-256 of every archive file by path."""
    return {os.path.join(folder, name): hashlib.sha256(open(os.path.join(folder, name), "rb").read()).hexdigest()
            for folder, _, names in os.walk(base) for name in names if name.endswith(".avro")}


def records(spark, archive) -> Counter:
    return rows_of_spark(archived_records_json(spark, archive.manifest_df(spark)))


@pytest.fixture
def grown(spark, small):
    """An archive of one-day windows that eight batches wrote one file each for."""
    registry = table(spark, small, "schema_versions")
    classified = classify_frames(table(spark, small, "messages"), registry, keep=archiving.COORDINATES + ["timestamp"])
    rows = archiving.archive_records(classified, 1440, 1).withColumn("pane_index", F.pmod("spot", F.lit(8)))
    work = new_work_dir(spark, "t-grown")
    archive = archiving.Archive(f"{work}/archive", f"{work}/manifest", f"{work}/rejects", "grown")
    run_archive_write(rows, registry, archive.base, archive.manifest, archive.token, shards=1)
    return archive


def test_compaction(spark, grown):
    now = dt.datetime(2026, 3, 10, 1)
    before, files, old = records(spark, grown), digests(grown.base), grown.manifest_df(spark).collect()
    upkeep.compact(spark, grown, now, most=3)
    after = grown.manifest_df(spark).collect()
    assert records(spark, grown) == before
    count = Counter((r["record_name"], r["schema_md5"], r["window_start"]) for r in old)
    for key, n in Counter((r["record_name"], r["schema_md5"], r["window_start"]) for r in after).items():
        closed = key[2] + dt.timedelta(days=1, hours=1) <= now
        assert n <= 3 if closed else n == count[key]
    left = digests(grown.base)
    # The folder holds what the manifest lists, and files of windows that weren't merged are as they were.
    assert sorted(left) == sorted(r["path"].removeprefix("file:") for r in after)
    assert all(files[p] == h for p, h in left.items() if p in files) and set(left) & set(files)
    upkeep.compact(spark, grown, now, most=3)
    assert digests(grown.base) == left


def test_compaction_stopped_before_the_change_is_visible(spark, grown, monkeypatch):
    before = records(spark, grown)

    def stop(*_):
        raise RuntimeError("stopped here")

    with monkeypatch.context() as patch:
        patch.setattr("framevault.sources.folders.move", stop)
        with pytest.raises(RuntimeError, match="stopped here"):
            upkeep.compact(spark, grown, dt.datetime(2026, 4, 1))
    assert records(spark, grown) == before
    upkeep.compact(spark, grown, dt.datetime(2026, 4, 1))
    assert records(spark, grown) == before
    assert len(digests(grown.base)) == grown.manifest_df(spark).count()


def test_erasure_touches_only_files_with_erased_records(spark, small):
    registry = table(spark, small, "schema_versions")
    archive = backfill(table(spark, small, "messages"), registry, new_work_dir(spark, "t-erase"))
    before, files = records(spark, archive), digests(archive.base)
    ids = [int(r.split('"profile_id":')[1].split(",")[0]) for name, _, r in before if name == "User"]
    gone = set(ids[:3])
    upkeep.erase(spark, archive, registry, "fin.users.User", "profile_id", spark.createDataFrame([(i,) for i in gone], "value long"))
    want = Counter({k: n for k, n in before.items() if k[0] != "User" or int(k[2].split('"profile_id":')[1].split(",")[0]) not in gone})
    assert records(spark, archive) == want != before
    left = digests(archive.base)
    assert all(files[p] == h for p, h in left.items() if p in files)
    assert len(left) == archive.manifest_df(spark).count() and len(set(files) - set(left)) <= sum(before.values()) - sum(want.values())
    upkeep.erase(spark, archive, registry, "fin.users.User", "profile_id", spark.createDataFrame([(i,) for i in gone], "value long"))
    assert digests(archive.base) == left


def test_replay_archives_recovered_messages_once(spark, small):
    registry, fixes = table(spark, small, "schema_versions"), table(spark, small, "registry_fixes")
    messages = table(spark, small, "messages")
    fixed = registry.join(fixes.select("schema_id"), "schema_id", "left_anti").select(fixes.columns).unionByName(fixes)
    archive = backfill(messages, registry, new_work_dir(spark, "t-replay"))
    files = digests(archive.base)
    old = rows_of_spark(archive.quarantine(spark).select(*archiving.COORDINATES, "error_class"))
    result = upkeep.replay_quarantine(spark, archive, fixed)
    assert rows_of_spark(result.select(*archiving.COORDINATES, "old_class")) == old
    # With the fixed registry alone, these messages have the new classes.
    classes = classify_frames(messages, fixed).select(*archiving.COORDINATES, "error_class").distinct()
    assert result.join(classes, archiving.COORDINATES).filter("not (new_class <=> error_class)").count() == 0
    recovered = result.filter("new_class is null")
    assert recovered.count() > 0
    assert rows_of_spark(archive.quarantine(spark).select(*archiving.COORDINATES, "error_class")) == rows_of_spark(
        result.filter("new_class is not null").select(*archiving.COORDINATES, "new_class"))
    left = digests(archive.base)
    assert files.items() < left.items()
    total = sum(r["rows"] for r in counts_by_window(spark, archive.base, archive.manifest_df(spark)).collect())
    assert total == spark.read.parquet(archive.manifest).agg(F.sum("rows")).first()[0] + recovered.count()
    again = upkeep.replay_quarantine(spark, archive, fixed)
    assert again.filter("new_class is null").count() == 0 and digests(archive.base) == left
