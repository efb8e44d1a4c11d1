"""Frame splitting, schema lookup and frame classification.

``classify_frames`` is the gate every archiving job passes through: each
message gets the first reason it cannot be archived, or none. The header
checks and the registry lookup are JVM expressions and a broadcast join;
only the body check (does the body start with one complete record of its
schema?) runs in Python, on Arrow batches, inside ``mapInArrow``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framevault.functions import avro_codec
from framevault.functions.frame_columns import frame_body, frame_schema_id, has_magic
from framevault.sources.registry import describe_schemas, schema_map

ERROR_CLASSES = ("tombstone", "bad_magic", "short_header", "unknown_schema", "not_a_record", "bad_body")

_REGISTRY_COLUMNS = ["schema_id", "subject", "version", "is_record", "full_name", "record_name", "schema_md5"]


def split_frames(messages: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Rows with a non-null payload of at least 5 bytes starting with 0x00,
    as the columns ``keep``, ``schema_id`` and ``body`` (body unchecked)."""
    value = F.col("value")
    return messages.filter(has_magic(value) & (F.length(value) >= 5)).select(
        *keep,
        frame_schema_id(value).alias("schema_id"),
        frame_body(value).alias("body"),
    )


def registry_dimension(registry: DataFrame) -> DataFrame:
    """The registry with derived names and fingerprints, marked for broadcast.

    The registry is metadata whose size does not grow with the message log;
    ``schema_map`` enforces the bound before its text is shipped to tasks.
    """
    return F.broadcast(describe_schemas(registry).select(*_REGISTRY_COLUMNS))


def lookup_schemas(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the registry row each split frame's schema id names."""
    dim = registry_dimension(registry).withColumn("found", F.lit(True))
    return frames.join(dim, "schema_id", "left").select(
        "topic", "partition", "offset", "schema_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        "subject", "version", "full_name",
    )


def _header_class(value, found, is_record):
    return (
        F.when(value.isNull(), "tombstone")
        .when(~has_magic(value), "bad_magic")
        .when(F.length(value) < 5, "short_header")
        .when(~found, "unknown_schema")
        .when(~is_record, "not_a_record")
    )


def _body_checker(schemas: dict[int, str] | None):
    """mapInArrow function adding ``error_class`` and ``body_len``.

    Rows whose header already failed keep that class. For the others the
    body is walked with the writer schema; a body that runs out of bytes or
    holds an out-of-range enum or union index or a negative length is
    ``bad_body``. ``body_len`` is the length of the complete record, so
    bytes after it can be trimmed.
    """

    def check(batches):
        avro_codec.allow_deep_nesting()
        compiled: dict = {}

        def skipper(schema_id, text):
            key = schema_id if text is None else text
            if key not in compiled:
                compiled[key] = avro_codec.compile_fast_skipper(avro_codec.parse_schema(text if text is not None else schemas[schema_id]))
            return compiled[key]

        for batch in batches:
            n = batch.num_rows
            pre = batch.column("_header_class").to_pylist()
            ids = batch.column("schema_id").to_pylist()
            texts = batch.column("_schema_text").to_pylist() if schemas is None else None
            values = batch.column("value")
            bufs = values.buffers()
            width = np.int64 if pa.types.is_large_binary(values.type) else np.int32
            # Plain bytes and numbers are faster to index than views and arrays.
            offsets = np.frombuffer(bufs[1], width, n + 1, values.offset * np.dtype(width).itemsize).tolist() if n else [0]
            data = bufs[2].slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if offsets[-1] else b""
            offsets = [x - offsets[0] for x in offsets]
            classes = []
            lengths = []
            for i in range(n):
                if pre[i] is not None:
                    classes.append(pre[i])
                    lengths.append(None)
                    continue
                row = data[offsets[i]:offsets[i + 1]]
                try:
                    end = skipper(ids[i], None if texts is None else texts[i])(row, 5)
                    classes.append(None)
                    lengths.append(end - 5)
                except avro_codec.AvroError:
                    classes.append("bad_body")
                    lengths.append(None)
            keep = [c for c in batch.schema.names if c not in ("_header_class", "_schema_text")]
            arrays = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(classes, pa.string()), pa.array(lengths, pa.int32())],
                names=keep + ["error_class", "body_len"],
            )

    return check


def classify_frames(messages: DataFrame, registry: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Classify every message; repeated rows stay repeated.

    Output: the ``keep`` columns of ``messages`` (default: topic, partition,
    offset, timestamp, timestampType), ``schema_id`` (null for tombstone,
    bad_magic and short_header), ``error_class`` (null when valid), the
    registry's ``subject, version, full_name, record_name, schema_md5``, and
    ``body``, the complete record's bytes with anything after it trimmed
    (null unless valid).
    """
    keep = list(keep or ["topic", "partition", "offset", "timestamp", "timestampType"])
    value = F.col("value")
    header_ok = has_magic(value) & (F.length(value) >= 5)
    with_id = messages.select(
        *[c for c in keep if c != "value"], "value",
        F.when(header_ok, frame_schema_id(value)).alias("schema_id"),
    )
    described = describe_schemas(registry)
    schemas = schema_map(registry)
    dim_cols = _REGISTRY_COLUMNS if schemas is not None else _REGISTRY_COLUMNS + ["schema"]
    dim = described.select(*dim_cols).withColumn("_found", F.lit(True))
    if schemas is not None:
        dim = F.broadcast(dim)
    joined = with_id.join(dim, "schema_id", "left")
    staged = joined.select(
        *joined.columns,
        _header_class(value, F.coalesce("_found", F.lit(False)), F.coalesce("is_record", F.lit(False))).alias("_header_class"),
        (F.col("schema") if schemas is None else F.lit(None).cast("string")).alias("_schema_text"),
    ).drop("_found", "schema", "is_record")
    out_schema = T.StructType(
        [f for f in staged.schema.fields if f.name not in ("_header_class", "_schema_text")]
        + [T.StructField("error_class", T.StringType()), T.StructField("body_len", T.IntegerType())]
    )
    checked = staged.mapInArrow(_body_checker(schemas), out_schema)
    body = F.when(F.col("error_class").isNull(), F.substring(value, 6, F.col("body_len")))
    cols = [c for c in keep if c != "value"] + (["value"] if "value" in keep else [])
    return checked.select(
        *cols, "schema_id", "error_class",
        "subject", "version", "full_name", "record_name", "schema_md5",
        body.alias("body"),
    )


def valid_records(messages: DataFrame, registry: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Only the archivable messages (error_class null), with trimmed bodies."""
    return classify_frames(messages, registry, keep).filter(F.col("error_class").isNull()).drop("error_class")


def require_no_bad_frames(classified: DataFrame) -> DataFrame:
    """Fail the job on the first undecodable message (quarantine switched off).

    Tombstones are skipped, never an error.
    """
    bad = F.col("error_class").isNotNull() & (F.col("error_class") != "tombstone")
    message = F.concat(
        F.lit("undecodable message: "), F.col("error_class"), F.lit(" at "),
        F.col("topic"), F.lit("/"), F.col("partition").cast("string"), F.lit("@"), F.col("offset").cast("string"),
        F.lit(" schema id "), F.coalesce(F.col("schema_id").cast("string"), F.lit("-1")),
    )
    return classified.withColumn("_ok", F.when(bad, F.raise_error(message)).otherwise(F.lit(True))).filter("_ok").drop("_ok")
