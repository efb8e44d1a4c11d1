"""Our Avro bytes against Spark's own JVM Avro reader and writer, both ways,
for a record covering the Avro types (so a symmetric mistake cannot hide)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from framevault.functions import avro_codec
from framevault.session import AVRO, new_work_dir
from framevault.sources import archive_files

ALL_TYPES = json.dumps({
    "type": "record", "name": "AllTypes", "namespace": "tests",
    "fields": [
        {"name": "b", "type": "boolean"},
        {"name": "i", "type": "int"},
        {"name": "l", "type": "long"},
        {"name": "f", "type": "float"},
        {"name": "d", "type": "double"},
        {"name": "s", "type": "string"},
        {"name": "raw", "type": "bytes"},
        {"name": "fx", "type": {"type": "fixed", "name": "Four", "size": 4}},
        {"name": "e", "type": {"type": "enum", "name": "Color", "symbols": ["RED", "GREEN"]}},
        {"name": "arr", "type": {"type": "array", "items": "long"}},
        {"name": "m", "type": {"type": "map", "values": "string"}},
        {"name": "opt", "type": ["null", "string"]},
        {"name": "amount", "type": {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 3}},
        {"name": "day", "type": {"type": "int", "logicalType": "date"}},
        {"name": "at", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "inner", "type": {"type": "record", "name": "Inner", "fields": [{"name": "x", "type": ["null", "long"]}]}},
    ],
})

# Values chosen to hit edges: extremes, NaN, negative zero, empty and
# non-ASCII text, empty and multi-element collections, negative decimals,
# dates and times before 1970, nulls.
ROWS = [
    {"b": True, "i": 2**31 - 1, "l": -(2**63), "f": -0.0, "d": float("nan"), "s": "", "raw": b"", "fx": b"\x00\xff\x10\x01",
     "e": "GREEN", "arr": [], "m": {}, "opt": None, "amount": Decimal("-123456789.125"), "day": -1, "at": -1,
     "inner": {"x": None}},
    {"b": False, "i": -(2**31), "l": 2**63 - 1, "f": 1.5, "d": -math.inf, "s": "zażółć ✓", "raw": b"\x00" * 3,
     "fx": b"abcd", "e": "RED", "arr": list(range(300)), "m": {"k": "v", "ü": ""}, "opt": "x",
     "amount": Decimal("0.000"), "day": 20000, "at": 1_700_000_000_123_456, "inner": {"x": 7}},
]


def _registry(spark):
    return spark.createDataFrame([(1, "t", 1, ALL_TYPES)], "schema_id int, subject string, version int, schema string")


def _expected_spark_value(row):
    out = dict(row)
    out["day"] = dt.date(1970, 1, 1) + dt.timedelta(days=row["day"])
    out["at"] = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row["at"])
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))
    if isinstance(a, (bytes, bytearray)) or isinstance(b, (bytes, bytearray)):
        return bytes(a) == bytes(b)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def test_spark_reads_what_we_write(spark):
    node = avro_codec.parse_schema(ALL_TYPES)
    bodies = [bytearray(avro_codec.encode(node, r)) for r in ROWS]
    from framevault.sources.registry import schema_fingerprint

    md5 = spark.createDataFrame([(ALL_TYPES,)], "schema string").select(schema_fingerprint(F.col("schema"))).first()[0]
    records = spark.createDataFrame([(b,) for b in bodies], "body binary").select(
        F.lit("AllTypes").alias("record_name"), F.lit(md5).alias("schema_md5"),
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("timestamp").alias("window_end"),
        F.lit(None).cast("string").alias("dt"), F.lit(0).cast("long").alias("pane_index"), F.lit(False).alias("is_final"),
        F.lit(0).alias("shard"), "body")
    work = new_work_dir(spark, "t-interop")
    base = os.path.join(work, "archive")
    archive_files.run_archive_write(records, _registry(spark), base, os.path.join(work, "manifest"), "tok", shards=1)
    back = spark.read.format(AVRO).load(os.path.join(base, "AllTypes")).collect()
    got = sorted((r.asDict(recursive=True) for r in back), key=lambda r: r["i"])
    want = sorted((_expected_spark_value(r) for r in ROWS), key=lambda r: r["i"])
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)


def test_we_read_what_spark_writes(spark):
    work = new_work_dir(spark, "t-interop-back")
    rows = [_expected_spark_value(r) for r in ROWS]
    df = spark.createDataFrame(rows, schema=(
        "b boolean, i int, l long, f float, d double, s string, raw binary, fx binary, e string, arr array<long>, "
        "m map<string,string>, opt string, amount decimal(12,3), day date, at timestamp, inner struct<x:long>"))
    out = os.path.join(work, "spark-written")
    df.coalesce(1).write.format(AVRO).option("avroSchema", ALL_TYPES).save(out)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.avro").load(out).select("path")
    texts = [json.loads(r["record_json"]) for r in archive_files.read_container_json(files).collect()]
    texts.sort(key=lambda r: r["i"])
    want = sorted(ROWS, key=lambda r: r["i"])
    for t, w in zip(texts, want):
        assert t["l"] == w["l"] and t["s"] == w["s"] and t["e"] == w["e"] and t["arr"] == w["arr"]
        assert t["m"] == w["m"] and t["opt"] == w["opt"] and t["inner"] == w["inner"]
        assert Decimal(str(t["amount"])) == w["amount"]
        assert t["day"] == (dt.date(1970, 1, 1) + dt.timedelta(days=w["day"])).isoformat()
    # Map entry order is not fixed by Avro, so bodies are compared as decoded values.
    bodies = archive_files.read_container_bodies(files).collect()
    read = avro_codec.compile_reader(avro_codec.parse_schema(ALL_TYPES))
    decoded = sorted((read(bytes(b["body"]), 0)[0] for b in bodies), key=lambda r: r["i"])
    for d, w in zip(decoded, want):
        assert _same(d, w), (d, w)
