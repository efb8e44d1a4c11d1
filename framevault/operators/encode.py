"""Checking table rows against a writer schema and encoding them as frames.

``violations`` turns an Avro schema into one JVM column expression listing
the fields a row breaks, so checking never leaves whole-stage codegen.
Encoding conforming rows is per-row work and runs in ``mapInArrow``; values
with logical types are first turned into their Avro representation in
Spark (microseconds, days, unscaled decimals) so Python only packs bytes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framevault.functions import avro_codec
from framevault.functions.avro_types import is_nullable_union, non_null_branch
from framevault.functions.frame_columns import frame_header


def _value_problems(node, col: Column, path: str) -> list[Column]:
    """Columns that hold ``path`` when the (non-null) value breaks ``node``."""
    t = node["type"]
    if t == "union":
        if is_nullable_union(node):
            inner = non_null_branch(node)
            return [F.when(col.isNotNull(), p) for p in _value_problems(inner, col, path)]
        return []
    checks: list[Column] = []
    if t == "enum":
        checks.append(F.when(col.isNotNull() & ~col.isin(node["symbols"]), F.lit(path)))
    elif t == "fixed":
        checks.append(F.when(col.isNotNull() & (F.length(col) != node["size"]), F.lit(path)))
    elif t == "record":
        for f in node["fields"]:
            checks.extend(_field_problems(f, col.getField(f["name"]), f"{path}.{f['name']}", guard=col.isNotNull()))
    elif t == "array":
        checks.append(F.when(~F.forall(col, lambda x: _fits(node["items"], x)), F.lit(path)))
    elif t == "map":
        checks.append(F.when(~F.forall(F.map_values(col), lambda x: _fits(node["values"], x)), F.lit(path)))
    return checks


def _nullable(node) -> bool:
    return node["type"] == "null" or (node["type"] == "union" and any(b["type"] == "null" for b in node["branches"]))


def _fits(node, x: Column) -> Column:
    """Whether a value inside an array or map, or inside a record there, fits at every depth (never null)."""
    inner = non_null_branch(node) if is_nullable_union(node) else node
    t = inner["type"]
    fits = F.lit(True)
    if t == "enum":
        fits = x.isin(inner["symbols"])
    elif t == "fixed":
        fits = F.length(x) == inner["size"]
    elif t == "record":
        for f in inner["fields"]:
            fits = fits & _fits(f["type"], x.getField(f["name"]))
    elif t == "array":
        fits = F.forall(x, lambda item: _fits(inner["items"], item))
    elif t == "map":
        fits = F.forall(F.map_values(x), lambda value: _fits(inner["values"], value))
    return F.when(x.isNull(), F.lit(_nullable(node))).otherwise(fits)


def _field_problems(field, col: Column, path: str, guard: Column | None = None) -> list[Column]:
    node = field["type"]
    checks = []
    if not _nullable(node):
        checks.append(F.when(col.isNull(), F.lit(path)))
    checks.extend(_value_problems(node, col, path))
    if guard is not None:
        checks = [F.when(guard, c) for c in checks]
    return checks


def violations(df: DataFrame, schema_json: str) -> Column:
    """Sorted, distinct names of the fields a row breaks (empty when it conforms).

    A field fails when it is null but the schema admits no null, when an enum
    value is not exactly a symbol, when a fixed value has another size, or
    when an array or map holds a value that fails at any depth. Nested fields are
    named by path, those in arrays and maps by the array or map; a null record is named by itself only. A schema field
    missing from the table fails unless it has a default.
    """
    node = avro_codec.parse_schema(schema_json)
    columns = set(df.columns)
    checks: list[Column] = []
    for f in node["fields"]:
        if f["name"] not in columns:
            if "default" not in f:
                checks.append(F.lit(f["name"]))
            continue
        checks.extend(_field_problems(f, F.col(f["name"]), f["name"]))
    listed = F.array(*checks) if checks else F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.filter(listed, lambda x: x.isNotNull())))


def conformance(df: DataFrame, schema_json: str, key: str) -> DataFrame:
    """``key, violations, conforms`` for every row, repeats included."""
    v = violations(df, schema_json)
    return df.select(F.col(key), v.alias("violations")).withColumn("conforms", F.size("violations") == 0)


def encode_bodies(df: DataFrame, schema_json: str, keep: list[str], column: str = "body") -> DataFrame:
    """Encode each row as an Avro binary body of ``schema_json``.

    Rows must conform (see ``violations``); ``keep`` columns pass through.
    """
    node = avro_codec.parse_schema(schema_json)
    ready = _ready_columns(df, node)
    fields = [f["name"] for f in node["fields"] if f["name"] in set(df.columns)]
    prepared = df.select(*[F.col(k).alias(f"_keep_{i}") for i, k in enumerate(keep)], *ready)
    keep_fields = [T.StructField(k, df.schema[k].dataType, True) for k in keep]
    out_schema = T.StructType(keep_fields + [T.StructField(column, T.BinaryType(), True)])

    def run(batches):
        write = avro_codec.compile_writer(avro_codec.parse_schema(schema_json))
        for batch in batches:
            rows = batch.select(fields).to_pylist() if fields else [{}] * batch.num_rows
            bodies = []
            for row in rows:
                out = bytearray()
                write(row, out)
                bodies.append(bytes(out))
            arrays = [batch.column(f"_keep_{i}") for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(bodies, pa.binary())], names=keep + [column])

    return prepared.mapInArrow(run, out_schema)


def _ready_columns(df: DataFrame, node) -> list[Column]:
    """Top-level logical values as Avro stores them: timestamps as
    microseconds, dates as days, decimals as unscaled integers."""
    columns = set(df.columns)
    out = []
    for f in node["fields"]:
        if f["name"] not in columns:
            continue
        t = f["type"]
        inner = non_null_branch(t) if is_nullable_union(t) else t
        c = F.col(f["name"])
        logical = inner.get("logical")
        if logical in ("timestamp-micros", "local-timestamp-micros", "timestamp-millis", "local-timestamp-millis"):
            c = F.unix_micros(c)
        elif logical == "date":
            c = F.unix_date(c)
        elif logical == "decimal" and inner.get("precision", 38) <= 18:
            c = (c * F.lit(10 ** inner["scale"])).cast("long")
        out.append(c.alias(f["name"]))
    return out


def encode_frames(df: DataFrame, schema_json: str, schema_id: int, keep: list[str], column: str = "frame") -> DataFrame:
    """Frames (0x00, big-endian id, body) for conforming rows."""
    bodies = encode_bodies(df, schema_json, keep, "_body")
    return bodies.select(*keep, F.concat(frame_header(F.lit(schema_id)), F.col("_body")).alias(column))
