"""Pages written to WARC bundles and read back."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import zstandard

from framevault.llm.web_archive import archived_pages, find_records, list_frames, read_frames, write_bundles
from framevault.session import new_work_dir

# Made-up pages: shared, short, empty, missing and very long payloads, line ends as in the format itself, repeated rows,
# rows without an id, and a URL that would break a header line.
LONG = "<p>é shared page</p>" * 60
ROWS = [(1, "http://a.example/", LONG), (7, "http://b.example/x y\r\nWARC-Type: none", LONG), (3, None, LONG), (None, "u", LONG),
        (4, "u", "short"), (5, "u", "short"), (6, "u", ""), (8, "u", None), (9, "u", "WARC/1.1\r\n\r\n" * 100), (10, "u", "x" * 3_000_000),
        (11, "u", "twice" * 300), (11, "u", "twice" * 300), (None, "u", "no id" * 300), (None, "u", "no id" * 300)]


@pytest.fixture(scope="module")
def archive(spark):
    base = os.path.join(new_work_dir(spark, "t-pages"), "bundles")
    pages = spark.createDataFrame([(*r, "extra") for r in ROWS], "page_id long, url string, html string, name string").repartition(3)
    return base, write_bundles(pages, base)


def test_every_page_comes_back(spark, archive):
    base, _ = archive
    got = read_frames(spark, base, list_frames(spark, base)).collect()
    want = []
    for key, _, html in ROWS:
        original = "7" if html == LONG and key != 7 else None
        data = (html or "").encode()
        want.append((str(key or ""), "revisit" if original else "response", original or "", len(data), hashlib.sha1(data).hexdigest(),
                     b"" if original else data))
    assert sorted((r["name"] or "", r["record_type"], r["refers_to"] or "", r["payload_bytes"], r["payload_digest"],
                   bytes(r["payload"] or b"")) for r in got) == sorted(want)
    assert {r["url"] for r in got if r["name"] == "7"} == {"http://b.example/x%20y%0D%0AWARC-Type:%20none"}


def test_single_pages_are_found_by_the_index(spark, archive):
    base, index = archive
    found = find_records(spark, base, index, spark.createDataFrame([(9,), (4,), (99,)], "name long")).collect()
    assert {r["name"]: bytes(r["payload"]).decode() for r in found} == {"4": "short", "9": ROWS[8][2]}


def test_bundles_are_plain_zstandard_files(archive):
    base, _ = archive
    text = b""
    for name in os.listdir(base):
        with open(os.path.join(base, name), "rb") as file:
            text += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.count(b"WARC-Type: response\r\n") + text.count(b"WARC-Type: revisit\r\n") == len(ROWS)


def test_empty_table(spark):
    base = os.path.join(new_work_dir(spark, "t-no-pages"), "bundles")
    assert write_bundles(spark.createDataFrame([], "page_id long, url string, html string"), base).count() == 0
    assert read_frames(spark, base, list_frames(spark, base)).count() == 0


def test_odd_pages_follow_the_rule(spark, odd):
    rows = pq.read_table(os.path.join(odd, "pages.parquet")).to_pylist()
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in rows]
    holders = defaultdict(int)
    for key, data in pages:
        holders[data] = max(holders[data], key)
    want = [(key, len(data), hashlib.sha1(data).hexdigest(), *(("response", None) if len(data) < 1000 or holders[data] == key
                                                              else ("revisit", holders[data]))) for key, data in pages]
    assert sorted(map(str, map(tuple, archived_pages(spark, odd).collect()))) == sorted(map(str, want))
