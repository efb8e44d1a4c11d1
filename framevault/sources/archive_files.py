"""The archive: Avro container files per record type, schema version,
window, pane and shard, plus a manifest of the files written.

Layout (``archive_path`` builds it as a column)::

    <base>/<RecordName>/dt=<yyyy-MM-dd>/events-<md5>-<token>-<start>-<end>-<shard>-of-<N>-pane-<i>[-final].avro
    <base>/<RecordName>/events-<md5>-<token>-global-<shard>-of-<N>-pane-<i>[-final].avro   (unwindowed)

Writing is one Spark job for all destinations: records are shuffled once
on the file key (destination, window, pane, shard), sorted inside each
partition, and a ``mapInArrow`` function streams every key's bodies into
its own container file. The body bytes are copied as they are (they were
validated and trimmed by ``classify_frames``), so any Avro type, recursive
records included, reaches the archive unchanged. Each file is written
under a staging folder and moved to its final name only when complete;
names are deterministic, so a retried task or a rerun replaces a file
instead of adding a copy. Reading uses Spark's own Avro file reader.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framevault.functions.avro_codec import write_long
from framevault.operators.windows import MICROS_PER_DAY
from framevault.session import AVRO
from framevault.sources.files import Storage
from framevault.sources.registry import compact_schema_text

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_name", T.StringType()),
    T.StructField("schema_md5", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("pane_index", T.LongType()),
    T.StructField("is_final", T.BooleanType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bytes", T.LongType()),
])

# Records per container block; blocks are written as soon as they fill, so a
# task holds at most one block of one file in memory.
BLOCK_RECORDS = 4096
BLOCK_BYTES = 4 << 20

# Rows of one archive file a single task writes before the file is split
# into parts written by several tasks.
MAX_ROWS_PER_TASK = 2_000_000


# --------------------------------------------------------------------------
# File names
# --------------------------------------------------------------------------


def _compact_instant(ts: Column) -> Column:
    """yyyyMMdd'T'HHmmss'Z' of a timestamp in UTC, independent of the session zone."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    seconds = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    clock = (seconds / 3600).cast("int") * 10_000 + ((seconds % 3600) / 60).cast("int") * 100 + seconds % 60
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lit("T"), F.lpad(clock.cast("string"), 6, "0"), F.lit("Z"))


def pad_width(shards: int) -> int:
    """Digits of shard numbers: at least 5, more when N needs them."""
    return max(5, len(str(shards)))


def archive_dir(record_name: Column, dt: Column) -> Column:
    """``<record_name>/dt=<dt>``, or ``<record_name>`` when unwindowed (dt null)."""
    return F.when(dt.isNull(), record_name).otherwise(F.concat(record_name, F.lit("/dt="), dt))


def archive_prefix(schema_md5: Column) -> Column:
    return F.concat(F.lit("events-"), schema_md5, F.lit("-"))


def archive_suffix(shard: Column, shards: int, pane_index: Column, is_final: Column) -> Column:
    """``-<shard>-of-<N>-pane-<i>[-final].avro`` with zero-padded numbers."""
    width = pad_width(shards)
    return F.concat(
        F.lit("-"), F.lpad(F.lit(shard).cast("string"), width, "0"), F.lit(f"-of-{shards:0{width}d}-pane-"),
        F.lit(pane_index).cast("string"), F.when(F.lit(is_final), F.lit("-final")).otherwise(F.lit("")), F.lit(".avro"),
    )


def archive_window_text(window_start: Column, window_end: Column) -> Column:
    return F.when(window_start.isNull(), F.lit("global")).otherwise(
        F.concat(_compact_instant(window_start), F.lit("-"), _compact_instant(window_end)))


def archive_path(token: str, shards: int) -> Column:
    """Relative file path for rows holding the file key columns plus
    ``window_end``, ``dt`` and ``is_final``."""
    return F.concat(
        archive_dir(F.col("record_name"), F.col("dt")), F.lit("/"),
        archive_prefix(F.col("schema_md5")), F.lit(token), F.lit("-"),
        archive_window_text(F.col("window_start"), F.col("window_end")),
        archive_suffix(F.col("shard"), shards, F.col("pane_index"), F.col("is_final")),
    )


def shard_of(shards: int, *coordinates: str) -> Column:
    """A shard in [0, N) from a hash of the source coordinates.

    Deterministic, so a replayed batch puts every record in the same file.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in coordinates]), F.lit(shards)).cast("int")


# --------------------------------------------------------------------------
# Container writer (runs inside tasks)
# --------------------------------------------------------------------------


CODECS = ("null", "deflate", "snappy")


def _compress(codec: str, raw: bytes) -> bytes:
    """One block's bytes under an Avro codec."""
    import zlib

    if codec == "null":
        return raw
    if codec == "deflate":
        packer = zlib.compressobj(6, zlib.DEFLATED, -15)
        return packer.compress(raw) + packer.flush()
    if codec == "snappy":
        # Raw snappy, then the big-endian CRC-32 of the uncompressed bytes.
        return pa.compress(raw, codec="snappy", asbytes=True) + zlib.crc32(raw).to_bytes(4, "big")
    raise ValueError(f"codec must be one of {CODECS}")


def _container_header(schema_json: str, sync: bytes, codec: str = "null") -> bytes:
    out = bytearray(b"Obj\x01")
    meta = {"avro.schema": schema_json.encode("utf-8"), "avro.codec": codec.encode("ascii")}
    write_long(out, len(meta))
    for k, v in meta.items():
        kb = k.encode("utf-8")
        write_long(out, len(kb))
        out += kb
        write_long(out, len(v))
        out += v
    out.append(0)
    out += sync
    return bytes(out)


class _FileWriter:
    """One open container file under staging; moved to its final path on close."""

    def __init__(self, fs, staging: str, final: str, schema_json: str, made_dirs: set | None = None,
                 codec: str = "null", part_of: str | None = None):
        self.fs = fs
        self.codec = codec
        self.made_dirs = set() if made_dirs is None else made_dirs
        self.final = final
        self.temp = f"{staging}/{uuid.uuid4().hex}.avro.tmp"
        # A part holds blocks only; it takes the sync marker of the file it joins.
        self.sync = hashlib.md5((part_of or final).encode("utf-8")).digest()
        self.stream = fs.open_output_stream(self.temp)
        if part_of is None:
            self.stream.write(_container_header(schema_json, self.sync, codec))
        self.block = bytearray()
        self.block_count = 0
        self.rows = 0
        self.bytes = 0

    def add(self, data: memoryview, places: np.ndarray) -> None:
        """Append bodies that follow each other in ``data``: each starts at one of ``places`` and ends at the next."""
        first, last = 0, len(places) - 1
        while first < last:
            full = int(np.searchsorted(places, places[first] + BLOCK_BYTES - len(self.block)))
            end = min(last, first + BLOCK_RECORDS - self.block_count, max(full, first + 1))
            self.block += data[places[first]:places[end]]
            self.block_count += end - first
            self.rows += end - first
            if self.block_count >= BLOCK_RECORDS or len(self.block) >= BLOCK_BYTES:
                self._flush()
            first = end

    def _flush(self) -> None:
        if not self.block_count:
            return
        self._write(_compress(self.codec, bytes(self.block)), self.block_count)
        self.block = bytearray()
        self.block_count = 0

    def add_block(self, data: bytes, count: int) -> None:
        """Append a block that is already compressed."""
        self.rows += count
        self._write(data, count)

    def _write(self, data: bytes, count: int) -> None:
        head = bytearray()
        write_long(head, count)
        write_long(head, len(data))
        self.stream.write(bytes(head))
        self.stream.write(data)
        self.stream.write(self.sync)
        self.bytes += len(head) + len(data) + len(self.sync)

    def close(self) -> None:
        self._flush()
        self.stream.close()
        parent = self.final.rsplit("/", 1)[0]
        if parent not in self.made_dirs:
            self.fs.create_dir(parent, recursive=True)
            self.made_dirs.add(parent)
        self.fs.move(self.temp, self.final)


def binary_places(values: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Where each value of a binary column starts in the column's bytes, with the end of the last, and these bytes."""
    _, places, data = values.buffers()
    width = np.dtype(np.int64 if pa.types.is_large_binary(values.type) else np.int32)
    starts = np.frombuffer(places, width, len(values) + 1, values.offset * width.itemsize) if len(values) else np.zeros(1, width)
    return starts.astype(np.int64), memoryview(data or b"")


def _file_writer_task(storage: Storage, base: str, staging: str, schemas: dict[str, str],
                      interrupt_after_files: int | None = None, codec: str = "null", parts: bool = False):
    """mapInArrow function: stream sorted rows into one file per path.

    ``interrupt_after_files`` simulates a crash for tests: the task fails
    while its next file is half written, after that many files were published.
    """

    def write(batches):
        fs, base_path = storage.open(base)
        _, staging_path = storage.open(staging)
        fs.create_dir(staging_path, recursive=True)
        made_dirs: set = set()
        current = None
        current_path = None
        meta = None
        done = []
        published = 0

        def finish():
            current.close()
            if parts:
                done.append(meta[:9] + (current.rows, current.bytes, meta[9]))
            else:
                done.append(meta + (current.rows, current.bytes))

        for batch in batches:
            cols = {name: batch.column(name) for name in batch.schema.names}
            places, data = binary_places(cols["body"])
            # Rows are sorted, so those of one file follow each other.
            ends = {e for k in (("path", "part") if parts else ("path",)) for e in pc.run_end_encode(cols[k]).run_ends.to_pylist()}
            first = 0
            for end in sorted(ends):
                path, part = cols["path"][first].as_py(), cols["part"][first].as_py() if parts else None
                if current is None or (path, part) != current_path:
                    if current is not None:
                        finish()
                    keys = [cols[k][first].as_py() for k in
                            ("record_name", "schema_md5", "dt", "window_start", "window_end", "pane_index", "is_final", "shard")]
                    current_path = (path, part)
                    if parts:
                        target = _part_path(staging_path, path, part)
                        current = _FileWriter(fs, staging_path, target, schemas[keys[1]], made_dirs, codec, part_of=f"{base_path}/{path}")
                    else:
                        current = _FileWriter(fs, staging_path, f"{base_path}/{path}", schemas[keys[1]], made_dirs, codec)
                    if interrupt_after_files is not None and len(done) + published >= interrupt_after_files:
                        current.stream.flush()
                        raise RuntimeError("archive write interrupted")
                    meta = (path if parts else f"{base.rstrip('/')}/{path}", *keys)
                    if parts:
                        meta = meta + (part,)
                current.add(data, places[first:end + 1])
                first = end
            if len(done) >= 256:
                published += len(done)
                yield _manifest_batch(done, parts)
                done = []
        if current is not None:
            finish()
        if done:
            yield _manifest_batch(done, parts)

    return write


def _part_path(staging_path: str, path: str, part: int) -> str:
    return f"{staging_path}/parts/{hashlib.md5(path.encode('utf-8')).hexdigest()}/{part:05d}.blocks"


def _join_parts_task(storage: Storage, base: str, staging: str, schemas: dict[str, str], codec: str):
    """mapInArrow function over part rows sorted by (path, part): write each
    file's header, then copy its parts' blocks in order, and publish it."""

    def join(batches):
        fs, base_path = storage.open(base)
        _, staging_path = storage.open(staging)
        made_dirs: set = set()
        groups: dict = {}
        order: list = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] not in groups:
                    groups[row["path"]] = []
                    order.append(row["path"])
                groups[row["path"]].append(row)
            if len(order) > 1:
                for path in order[:-1]:
                    yield _manifest_batch([_join_one(fs, base_path, staging_path, path, groups.pop(path), schemas, codec,
                                                     made_dirs, base)])
                order = order[-1:]
        for path in order:
            yield _manifest_batch([_join_one(fs, base_path, staging_path, path, groups.pop(path), schemas, codec,
                                             made_dirs, base)])

    return join


def _join_one(fs, base_path, staging_path, path, rows, schemas, codec, made_dirs, base):
    rows.sort(key=lambda r: r["part"])
    final = f"{base_path}/{path}"
    sync = hashlib.md5(final.encode("utf-8")).digest()
    temp = f"{staging_path}/{uuid.uuid4().hex}.avro.tmp"
    size = 0
    with fs.open_output_stream(temp) as out:
        header = _container_header(schemas[rows[0]["schema_md5"]], sync, codec)
        out.write(header)
        size += len(header)
        for r in rows:
            with fs.open_input_stream(_part_path(staging_path, path, r["part"])) as src:
                while True:
                    chunk = src.read(1 << 22)
                    if not chunk:
                        break
                    out.write(chunk)
                    size += len(chunk)
    parent = final.rsplit("/", 1)[0]
    if parent not in made_dirs:
        fs.create_dir(parent, recursive=True)
        made_dirs.add(parent)
    fs.move(temp, final)
    first = rows[0]
    return (f"{base.rstrip('/')}/{path}", first["record_name"], first["schema_md5"], first["dt"], first["window_start"],
            first["window_end"], first["pane_index"], first["is_final"], first["shard"], sum(r["rows"] for r in rows), size)


PART_SCHEMA = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("part", T.IntegerType())])


def _manifest_batch(rows, parts: bool = False) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrow = [
        pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string()),
        pa.array(columns[3], pa.string()),
        pa.array(columns[4], pa.timestamp("us", tz="UTC")), pa.array(columns[5], pa.timestamp("us", tz="UTC")),
        pa.array(columns[6], pa.int64()), pa.array(columns[7], pa.bool_()), pa.array(columns[8], pa.int32()),
        pa.array(columns[9], pa.int64()), pa.array(columns[10], pa.int64()),
    ]
    if parts:
        arrow.append(pa.array(columns[11], pa.int32()))
        return pa.RecordBatch.from_arrays(arrow, names=[f.name for f in PART_SCHEMA.fields])
    return pa.RecordBatch.from_arrays(arrow, names=[f.name for f in MANIFEST_SCHEMA.fields])


def destination_schemas(registry: DataFrame) -> dict[str, str]:
    """``{schema_md5: compact schema text}`` for embedding in file headers.

    Bounded by the registry size (schema metadata, not data).
    """
    from framevault.sources.registry import schema_fingerprint

    rows = registry.select(
        schema_fingerprint(F.col("schema")).alias("md5"), compact_schema_text(F.col("schema")).alias("text")
    ).distinct().collect()
    return {r["md5"]: r["text"] for r in rows}


def write_archive(records: DataFrame, registry: DataFrame, base: str, staging: str, token: str, shards: int = 3,
                  partitions: int | None = None, interrupt_after_files: int | None = None,
                  codec: str = "null", max_rows_per_task: int | None = None) -> DataFrame:
    """Write archive files for ``records`` and return the manifest (lazily).

    ``records`` holds ``record_name, schema_md5, window_start, window_end,
    dt, pane_index, is_final, shard, body``; window columns are null for
    unwindowed input. One shuffle on the file key spreads files across
    tasks; the sort keeps each file's rows together so a task streams one
    file at a time. A destination window never has more than ``shards``
    files per pane. With ``max_rows_per_task``, a file holding more rows is
    written as parts by several tasks and joined without decoding, so no
    task writes more than about that many rows of a hot destination window.
    Parts are told apart by column ``spot``, a hash of the row's source
    coordinates, or by a hash of the body if there is none, so a retried task
    puts every row in the same part.
    """
    schemas = destination_schemas(registry)
    storage = Storage.of(records.sparkSession)
    file_key = ["window_start", "schema_md5", "shard", "pane_index", "record_name", "window_end", "dt", "is_final"]
    n = int(partitions or records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["path", "record_name", "schema_md5", "dt", "window_start", "window_end", "pane_index", "is_final", "shard", "body"]

    def write_whole(rows: DataFrame) -> DataFrame:
        # The path is longer than most bodies, so it is added after the shuffle.
        shuffled = rows.repartition(n, *file_key).sortWithinPartitions(*file_key).withColumn("path", archive_path(token, shards))
        return shuffled.select(*columns).mapInArrow(
            _file_writer_task(storage, base, staging, schemas, interrupt_after_files, codec), MANIFEST_SCHEMA)

    if max_rows_per_task is None:
        return write_whole(records)
    # Files with more rows than one task should write are split into parts
    # written by several tasks, then joined byte-wise (headers and blocks only).
    # Rows per file, counted on the file key; the path is formatted only for
    # the aggregated rows.
    sizes = records.groupBy(*file_key).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per hot file, and a hot file holds more than max_rows_per_task
    # rows, so this list has at most total rows / max_rows_per_task entries.
    hot_rows = sizes.filter(F.col("_rows") > max_rows_per_task).select(
        archive_path(token, shards).alias("path"),
        F.ceil(F.col("_rows") / F.lit(max_rows_per_task)).cast("int").alias("_parts")).collect()
    if not hot_rows:
        return write_whole(records)
    hot = records.sparkSession.createDataFrame(hot_rows, "path string, _parts int")
    marked = records.withColumn("path", archive_path(token, shards)).join(F.broadcast(hot), "path", "left")
    written = write_whole(marked.filter(F.col("_parts").isNull()))
    spot = F.col("spot") if "spot" in records.columns else F.xxhash64("body")
    split = marked.filter(F.col("_parts").isNotNull()).withColumn("part", F.pmod(F.xxhash64(spot), F.col("_parts")).cast("int"))
    part_rows = split.repartition(n, "path", "part").sortWithinPartitions("path", "part").select(*columns, "part").mapInArrow(
        _file_writer_task(storage, base, staging, schemas, None, codec, parts=True), PART_SCHEMA)
    joined = part_rows.repartition(n, "path").sortWithinPartitions("path", "part").mapInArrow(
        _join_parts_task(storage, base, staging, schemas, codec), MANIFEST_SCHEMA)
    return written.unionByName(joined)


def run_archive_write(records: DataFrame, registry: DataFrame, base: str, manifest_path: str, token: str,
                      shards: int = 3, staging: str | None = None, codec: str = "null",
                      max_rows_per_task: int | None = None) -> DataFrame:
    """Write the files, then save the manifest last; return the saved manifest.

    The staging folder is created for this run and removed once every file
    has been moved out of it.
    """
    spark = records.sparkSession
    staging = staging or f"{base.rstrip('/')}-staging-{uuid.uuid4().hex[:12]}"
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {CODECS}")
    manifest = write_archive(records, registry, base, staging, token, shards, codec=codec,
                             max_rows_per_task=max_rows_per_task)
    manifest.write.mode("append").parquet(manifest_path)
    fs, staging_path = Storage.of(spark).open(staging)
    info = fs.get_file_info(staging_path)
    if info.type == pafs.FileType.Directory:
        fs.delete_dir(staging_path)
    return spark.read.parquet(manifest_path)


# --------------------------------------------------------------------------
# Reading the archive
# --------------------------------------------------------------------------


def read_version(spark: SparkSession, base: str, record_name: str, schema_md5: str,
                 reader_schema: str | None = None, day: str | None = None) -> DataFrame:
    """Records of one destination, each file read with its embedded schema
    (or resolved to ``reader_schema``); ``dt`` comes from the folder and
    ``schema_md5`` from the file name. ``day`` limits the listing to that
    date folder."""
    reader = spark.read.format(AVRO).option("pathGlobFilter", f"events-{schema_md5}-*.avro")
    if reader_schema:
        reader = reader.option("avroSchema", reader_schema)
    root = f"{base.rstrip('/')}/{record_name}"
    if day:
        df = reader.load(f"{root}/dt={day}").withColumn("dt", F.lit(day))
    else:
        df = reader.load(root)
    if "dt" in df.columns:
        df = df.withColumn("dt", F.col("dt").cast("string"))
    return df.withColumn("schema_md5", F.lit(schema_md5))


# A reader schema with no fields: every file resolves to it whatever its own
# schema (recursive ones included), so records are counted without decoding.
COUNT_ONLY_SCHEMA = '{"type":"record","name":"AnyRecord","fields":[]}'


def read_record_counts(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """One row per archived record with ``record_name, dt, schema_md5`` taken
    from its file's path; no field is decoded."""
    reader = spark.read.format(AVRO).option("pathGlobFilter", "events-*.avro").option("avroSchema", COUNT_ONLY_SCHEMA)
    root = base.rstrip("/")
    df = reader.load(f"{root}/*/dt={day}") if day else reader.option("recursiveFileLookup", "true").load(root)
    path = F.col("_metadata.file_path")
    return df.select(
        *_destination(path), F.nullif(F.regexp_extract(path, r"/dt=([0-9-]+)/events-", 1), F.lit("")).alias("dt"),
        relative_path(path).alias("relative_path"),
    ).select("record_name", "dt", "schema_md5", "relative_path")


def _destination(path: Column) -> list[Column]:
    """Record name and fingerprint of an archive file, from its path."""
    return [
        F.regexp_extract(path, r"/([^/]+)/(?:dt=[0-9-]+/)?events-[0-9a-f]{32}-[^/]*\.avro$", 1).alias("record_name"),
        F.regexp_extract(path, r"events-([0-9a-f]{32})-", 1).alias("schema_md5"),
    ]


def list_archive(spark: SparkSession, base: str) -> DataFrame:
    """The archive files that are under ``base`` now, whatever a manifest says:
    ``path, record_name, schema_md5``. Only the folders are listed; Spark packs
    the files into partitions by size."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "events-*.avro")
    return files.load(base).select("path", *_destination(F.col("path")))


def relative_path(path) -> Column:
    """``<record_name>[/dt=<day>]/events-….avro`` of a full file path or URI."""
    return F.regexp_extract(path, r"([^/]+/(?:dt=[0-9-]+/)?events-[0-9a-f]{32}-[^/]*\.avro)$", 1)


# --------------------------------------------------------------------------
# Reading container files generically (any schema, recursive ones included)
# --------------------------------------------------------------------------


class _Stream:
    """Buffered reader over a pyarrow input stream."""

    def __init__(self, stream, chunk: int = 1 << 20):
        self.stream = stream
        self.chunk = chunk
        self.buf = b""
        self.pos = 0

    def _fill(self, need: int) -> None:
        while len(self.buf) - self.pos < need:
            more = self.stream.read(max(self.chunk, need))
            if not more:
                raise EOFError("truncated container file")
            self.buf = self.buf[self.pos:] + more
            self.pos = 0

    def at_end(self) -> bool:
        if self.pos < len(self.buf):
            return False
        more = self.stream.read(self.chunk)
        if not more:
            return True
        self.buf, self.pos = more, 0
        return False

    def read(self, n: int) -> bytes:
        self._fill(n)
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def read_long(self) -> int:
        from framevault.functions.avro_codec import read_long

        self._fill(1)
        while True:
            try:
                value, end = read_long(self.buf, self.pos)
                self.pos = end
                return value
            except Exception:
                self._fill(len(self.buf) - self.pos + 1)


def _decompress(codec: str, data: bytes) -> bytes:
    """Undo an Avro block codec (null, deflate, snappy, zstandard, bzip2, xz)."""
    import zlib

    if codec == "null":
        return data
    if codec == "deflate":
        return zlib.decompress(data, -15)
    if codec == "snappy":
        # Raw snappy, then the big-endian CRC-32 of the uncompressed bytes.
        from framevault.functions.avro_codec import AvroError

        body, crc = data[:-4], data[-4:]
        size, shift, pos = 0, 0, 0
        while True:
            b = body[pos]
            size |= (b & 0x7F) << shift
            pos += 1
            shift += 7
            if not b & 0x80:
                break
        out = pa.decompress(body, decompressed_size=size, codec="snappy", asbytes=True)
        if zlib.crc32(out).to_bytes(4, "big") != bytes(crc):
            raise AvroError("snappy block checksum mismatch")
        return out
    if codec == "zstandard":
        import zstandard

        return zstandard.ZstdDecompressor().decompressobj().decompress(data)
    if codec == "bzip2":
        import bz2

        return bz2.decompress(data)
    if codec == "xz":
        import lzma

        return lzma.decompress(data)
    raise ValueError(f"unsupported codec {codec}")


def _read_header(s: _Stream) -> tuple[str, str, bytes]:
    """Schema text, codec and sync marker of a container file."""
    if s.read(4) != b"Obj\x01":
        raise ValueError("not an Avro container file")
    meta = {}
    while (n := s.read_long()) != 0:
        if n < 0:
            n = -n
            s.read_long()
        for _ in range(n):
            key = s.read(s.read_long()).decode("utf-8")
            meta[key] = s.read(s.read_long())
    return meta["avro.schema"].decode("utf-8"), meta.get("avro.codec", b"null").decode("utf-8"), s.read(16)


def iter_blocks(stream):
    """Yield ``(schema_json, codec, stored_bytes, count)`` for each block of a container file, as stored."""
    s = _Stream(stream)
    schema, codec, sync = _read_header(s)
    while not s.at_end():
        count = s.read_long()
        size = s.read_long()
        data = s.read(size)
        if s.read(16) != sync:
            raise ValueError("sync marker mismatch")
        yield schema, codec, data, count


def iter_container(stream):
    """Yield ``(schema_json, block_bytes, count)`` for each block of a container file."""
    for schema, codec, data, count in iter_blocks(stream):
        yield schema, _decompress(codec, data), count


def merge_files(files: DataFrame, base: str, staging: str) -> DataFrame:
    """Join archive files of one schema without decoding them; returns manifest rows.

    ``files`` are manifest rows with ``target``, the relative path of the merged file, and that file's ``pane_index,
    is_final`` and ``shard``. Blocks are copied one at a time, so a task needs little memory for files of any size. A
    merged file appears under its name when it is complete; a rerun writes the same files again."""
    storage = Storage.of(files.sparkSession)
    names = [f.name for f in MANIFEST_SCHEMA.fields]

    def merge(batches):
        fs, base_path = storage.open(base)
        _, staging_path = storage.open(staging)
        fs.create_dir(staging_path, recursive=True)
        writer = row = None

        def finish():
            writer.close()
            return _manifest_batch([(f"{base.rstrip('/')}/{row['target']}", *(row[n] for n in names[1:9]), writer.rows, writer.bytes)])

        for batch in batches:
            for source in batch.to_pylist():
                if writer and source["target"] != row["target"]:
                    yield finish()
                    writer = None
                row = source
                from_fs, path = storage.open(source["path"])
                with from_fs.open_input_stream(path) as stream:
                    for schema, codec, data, count in iter_blocks(stream):
                        if writer is None:
                            writer = _FileWriter(fs, staging_path, f"{base_path}/{row['target']}", schema, codec=codec)
                        writer.add_block(data if codec == writer.codec else _compress(writer.codec, _decompress(codec, data)), count)
        if writer:
            yield finish()

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "target").sortWithinPartitions("target", "path").select("target", *names).mapInArrow(
        merge, MANIFEST_SCHEMA)


def embedded_schemas(files: DataFrame) -> DataFrame:
    """``path, schema`` of container files: the schema in each file's header, which is all that is read of it."""
    storage = Storage.of(files.sparkSession)

    def read(batches):
        for batch in batches:
            paths, schemas = batch.column(0).to_pylist(), []
            for path in paths:
                fs, name = storage.open(path)
                with fs.open_input_stream(name) as stream:
                    schemas.append(_read_header(_Stream(stream, 1 << 14))[0])
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(schemas, pa.string())], ["path", "schema"])

    return files.select("path").mapInArrow(read, "path string, schema string")


def _read_container_records(files: DataFrame, keep: tuple[str, ...], column: str, kind: T.DataType, reader_of) -> DataFrame:
    """Every record of the container files in column ``path``, with the
    ``keep`` columns (strings) of its file.

    Each task streams its files block by block. ``reader_of`` makes a function
    for a file's embedded schema; given a block and a position, it returns the
    record there and the position after it."""
    from pyspark.sql.pandas.types import to_arrow_type

    from framevault.functions import avro_codec

    arrow_kind = to_arrow_type(kind)
    storage = Storage.of(files.sparkSession)

    def run(batches):
        avro_codec.allow_deep_nesting()
        readers: dict = {}
        for batch in batches:
            for file in batch.to_pylist():
                fs, path = storage.open(file["path"])
                with fs.open_input_stream(path) as stream:
                    for schema, data, count in iter_container(stream):
                        if schema not in readers:
                            readers[schema] = reader_of(avro_codec.parse_schema(schema))
                        read, pos, records = readers[schema], 0, []
                        for _ in range(count):
                            record, pos = read(data, pos)
                            records.append(record)
                        named = [pa.array([file[k]] * count, pa.string()) for k in keep]
                        yield pa.RecordBatch.from_arrays([*named, pa.array(records, arrow_kind)], [*keep, column])

    out_schema = T.StructType([*(T.StructField(k, T.StringType()) for k in keep), T.StructField(column, kind)])
    return files.select(*dict.fromkeys(("path", *keep))).mapInArrow(run, out_schema)


def read_container_json(files: DataFrame, keep: tuple[str, ...] = ("path",), sort_maps: bool = False) -> DataFrame:
    """Every record of the listed container files as ``record_json``, rendered
    with the schema embedded in its file; nothing limits nesting depth."""
    from framevault.functions import avro_codec

    return _read_container_records(files, keep, "record_json", T.StringType(),
                                   lambda schema: avro_codec.compile_json_reader(schema, sort_maps=sort_maps))


def read_container_bodies(files: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Every record of the listed container files as ``body`` (its exact Avro
    binary bytes), found by walking each block with the file's embedded schema."""
    from framevault.functions import avro_codec

    def cutter(schema):
        skip = avro_codec.compile_fast_skipper(schema)

        def cut(data, pos):
            end = skip(data, pos)
            return data[pos:end], end

        return cut

    return _read_container_records(files, keep, "body", T.BinaryType(), cutter)
