"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is an ordinary ``.warc.zst`` file: any Zstandard and WARC reader can
stream it. Records are packed into independent frames of about ``FRAME_BYTES``,
and the file ends with a seek table in a skippable frame, so a reader can open
any frame without what comes before it. The index table that comes with the
bundles maps every record to its frame and to its place in the unpacked frame.

Pages with the same payload are stored once: the one with the largest id is a
``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.llm.common import slices, written
from framevault.session import new_work_dir
from framevault.sources.files import Storage
from framevault.sources.tables import spread, table

#: Unpacked bytes after which a frame is closed; a longer record has a frame of its own.
FRAME_BYTES = 1 << 19
#: Packed bytes after which a task starts its next bundle.
BUNDLE_BYTES = 1 << 30
#: Payloads shorter than this are stored each time.
SHARED_BYTES = 1000

RECORD_NAME = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Marks of the seekable format: the skippable frame of the seek table, and the end of the file.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX = "name string, bundle string, frame int, record_start long, record_bytes long"
FRAMES = "bundle string, frame int, frame_start long, packed_bytes long"
RECORDS = "name string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def mark_copies(pages: DataFrame, key: str, payload: str, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Add ``original``: the largest key with the same payload, null for rows that are to hold their payload.

    Only payload hashes and keys are grouped, first within ``salt``, so that a payload which a third of all pages
    share is spread over all tasks, here and in the join."""
    salts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = pages.withColumn("_hash", F.when(F.octet_length(payload) >= shared_bytes, F.sha2(payload, 256))).withColumn(
        "_salt", F.pmod(F.xxhash64(key), F.lit(salts)).cast("int"))
    parts = hashed.filter(F.col("_hash").isNotNull()).groupBy("_hash", "_salt").agg(
        F.max(key).alias("_largest"), F.count(F.lit(1)).alias("_rows"))
    parts = written(parts.filter("_largest is not null"), "page-payloads")
    shared = parts.groupBy("_hash").agg(F.max("_largest").alias("original"), F.sum("_rows").alias("_rows")).filter("_rows > 1")
    # Written first, so Spark knows the size: it broadcasts a small list and deals out a large one.
    places = written(parts.select("_hash", "_salt").join(shared.drop("_rows"), "_hash"), "shared-payloads")
    return hashed.join(places, ["_hash", "_salt"], "left").withColumn(
        "original", F.when(~F.col("original").eqNullSafe(F.col(key)), F.col("original"))).drop("_hash", "_salt")


def _head(fields: dict[str, str | int | None]) -> bytes:
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode("utf-8")


def _record(name: str | None, url: str | None, payload: bytes | None, size: int, digest: str, original: str | None,
            date: str) -> bytes:
    """One response record, or a revisit record if ``original`` names the page that holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode("ascii")
    block = http if original is not None else http + payload
    return _head({
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_NAME}{name or ''}>",
        "WARC-Date": date,
        # A header line can't hold white space or control characters of a broken URL.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode("ascii"),
        "WARC-Profile": REVISIT_PROFILE if original is not None else None,
        "WARC-Refers-To": f"<{RECORD_NAME}{original}>" if original is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


class _Bundle:
    """One bundle being written by a task."""

    def __init__(self, fs: pafs.FileSystem, folder: str, date: str):
        # Attempts of a task never share a file, so a slow copy can't overwrite what the index describes.
        self.name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        self.out = fs.open_output_stream(f"{folder}/{self.name}", compression=None)
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self.sizes: list[tuple[int, int]] = []
        self.frame, self.held = bytearray(), []
        about = b"software: framevault\r\nformat: WARC File Format 1.1\r\n"
        self.frame += _head({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                             "Content-Type": "application/warc-fields", "Content-Length": len(about)}) + about + b"\r\n\r\n"

    def add(self, name: str | None, record: bytes) -> None:
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self.end_frame()
        self.held.append((name, self.name, len(self.sizes), len(self.frame), len(record)))
        self.frame += record

    def end_frame(self) -> None:
        packed = self.pack(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + 9) + entries
                       + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC))
        self.out.close()

    def index(self) -> pa.RecordBatch:
        rows, self.held = self.held, []
        kinds = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                          [field.split()[0] for field in INDEX.split(", ")])


def write_bundles(pages: DataFrame, base: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  shared_bytes: int = SHARED_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write one WARC record per row into bundles in the new folder ``base`` and return the saved index.

    A null payload counts as empty, a null URL leaves out its header. Rows that repeat the largest key of a payload
    all hold it; rows without a key refer to the largest one, or hold their payload if no row with it has a key. Other
    columns are neither read nor stored. An empty table gives an empty index."""
    spark = pages.sparkSession
    storage = Storage.of(spark)
    fs, folder = storage.open(base)
    if fs.get_file_info(folder).type != pafs.FileType.NotFound:
        raise ValueError(f"{base} exists; bundles are written to a new folder")
    fs.create_dir(folder, recursive=True)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = mark_copies(pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                                    F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")), "key", "payload",
                       shared_bytes)
    ready = rows.select(
        F.col("key").cast("string"), F.when(F.col("original").isNull(), F.col("payload")).alias("payload"), "url",
        F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"), F.col("original").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = storage.open(base)
        bundle = None
        for batch in batches:
            for part in slices([batch]):
                for row in part.to_pylist():
                    bundle = bundle or _Bundle(fs, folder, date)
                    bundle.add(row["key"], _record(row["key"], row["url"], row["payload"], row["size"], row["digest"],
                                                   row["original"], date))
                if bundle and bundle.held:
                    yield bundle.index()
                if bundle and bundle.out.tell() >= bundle_bytes:
                    bundle.close()
                    bundle = None
        if bundle:
            bundle.close()

    index_path = f"{base.rstrip('/')}-index"
    ready.mapInArrow(write, INDEX).write.parquet(index_path)
    index = spark.read.schema(INDEX).parquet(index_path)
    # Attempts that failed leave bundles that the index doesn't know. There is one name per bundle of up to a gigabyte.
    listed = {r["bundle"] for r in index.select("bundle").distinct().collect()}
    for info in fs.get_file_info(pafs.FileSelector(folder)):
        if info.base_name not in listed:
            fs.delete_file(info.path)
    return index


def list_frames(spark: SparkSession, base: str) -> DataFrame:
    """All frames of the bundles in ``base``, from the seek tables at their ends alone."""
    storage = Storage.of(spark)
    fs, folder = storage.open(base)
    names = [(i.base_name,) for i in fs.get_file_info(pafs.FileSelector(folder)) if i.base_name.endswith(".warc.zst")]

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = storage.open(base)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with fs.open_input_file(f"{folder}/{name}") as file:
                    end = file.size()
                    count, flags, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
                    if magic != SEEKABLE_MAGIC:
                        raise ValueError(f"{name} has no seek table")
                    # An entry has two sizes, and a checksum if the flag says so.
                    width = 12 if flags & 0x80 else 8
                    entries = file.read_at(count * width, end - 9 - count * width)
                sizes = [struct.unpack_from("<I", entries, i * width)[0] for i in range(count)]
                starts = [0, *accumulate(sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * count), pa.array(range(count), pa.int32()), pa.array(starts[:count], pa.int64()),
                     pa.array(sizes, pa.int64())], ["bundle", "frame", "frame_start", "packed_bytes"])

    return spread(spark.createDataFrame(names, "bundle string")).mapInArrow(frames, FRAMES)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _parse(data: bytes, start: int, payloads: bool) -> tuple[tuple | None, int]:
    """The record at ``start`` of an unpacked frame (None for one without a page) and the place after it."""
    body = data.index(b"\r\n\r\n", start) + 4
    fields = _fields(data[start:body - 4])
    end = body + int(fields["content-length"])
    kind = fields["warc-type"]
    if kind not in ("response", "revisit"):
        return None, end + 4
    content = data.index(b"\r\n\r\n", body, end) + 4
    if kind == "response":
        payload = data[content:end]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        # The HTTP head of a revisit still tells the length of the payload it leaves out.
        payload, size = None, int(_fields(data[body:content - 4])["content-length"])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()

    def name(field: str) -> str | None:
        return fields.get(field, "").strip("<>").removeprefix(RECORD_NAME) or None

    return (name("warc-record-id"), kind, name("warc-refers-to"), fields.get("warc-target-uri"), size, digest,
            payload if payloads else None), end + 4


def read_frames(spark: SparkSession, base: str, frames: DataFrame, payloads: bool = True) -> DataFrame:
    """The records in the listed ``frames``: all, or those starting at column ``starts`` (an array) if there is one.

    Each frame is opened at its own place, so tasks share a bundle freely and hold one frame at a time. A revisit has
    the length and digest of the full payload and no payload; ``refers_to`` names the record that has it."""
    storage = Storage.of(spark)
    picked = "starts" in frames.columns
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = storage.open(base)
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{folder}/{row['bundle']}") as file:
                    data = unpack(file.read_at(row["packed_bytes"], row["frame_start"]))
                found, place = [], 0
                if picked:
                    found = [_parse(data, start, payloads)[0] for start in row["starts"]]
                while not picked and place < len(data):
                    record, place = _parse(data, place, payloads)
                    found += [record] if record else []
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)],
                                                 [field.split()[0] for field in RECORDS.split(", ")])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return frames.repartition(tasks, "bundle", "frame").mapInArrow(read, RECORDS)


def find_records(spark: SparkSession, base: str, index: DataFrame, names: DataFrame) -> DataFrame:
    """The records whose page ids are in column ``name`` of ``names``; only their frames are read."""
    wanted = index.join(names.select(F.col("name").cast("string")).distinct(), "name", "left_semi")
    places = wanted.groupBy("bundle", "frame").agg(F.collect_list("record_start").alias("starts"))
    return read_frames(spark, base, list_frames(spark, base).join(places, ["bundle", "frame"]))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back from the bundles."""
    base = os.path.join(new_work_dir(spark, "web-archive"), "bundles")
    write_bundles(spread(table(spark, tables_dir, "pages")), base)
    records = read_frames(spark, base, list_frames(spark, base), payloads=False)
    return records.select(F.col("name").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("bigint").alias("refers_to"))
