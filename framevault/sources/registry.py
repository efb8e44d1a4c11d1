"""The schema registry as a small Spark table.

A registry row is ``schema_id, subject, version, schema`` (Avro schema JSON).
Everything the archive needs from it (is it a record, full and simple name,
fingerprint of the compact text) is derived with JVM-side expressions, so
the table can be broadcast-joined to messages by ``schema_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest registry shipped to tasks inside the task closure. Registries are
# schema metadata (thousands of rows at most); beyond this bound the schema
# text travels as a joined column instead (see ``schema_source``).
MAX_INLINE_SCHEMA_BYTES = 32 * 1024 * 1024

# Matches a JSON string token, or a run of white space outside any string.
_JSON_STRING_OR_SPACE = r'("(?:[^"\\]|\\.)*")|\s+'


def compact_schema_text(schema: Column) -> Column:
    """Schema text with every white space run outside JSON strings removed."""
    return F.regexp_replace(schema, _JSON_STRING_OR_SPACE, "$1")


def schema_fingerprint(schema: Column) -> Column:
    """Lowercase hex MD5 of the compact schema text (UTF-8)."""
    return F.md5(F.encode(compact_schema_text(schema), "UTF-8"))


def _top(schema: Column, key: str) -> Column:
    return F.get_json_object(schema, f"$.{key}")


def describe_schemas(registry: DataFrame) -> DataFrame:
    """Add ``is_record, full_name, record_name, schema_md5`` to registry rows.

    A dotted ``name`` is already a full name; otherwise the namespace (when
    non-empty) is prefixed. Non-records keep null names but get a fingerprint.
    """
    name = _top(F.col("schema"), "name")
    namespace = F.nullif(_top(F.col("schema"), "namespace"), F.lit(""))
    kind = _top(F.col("schema"), "type")
    is_record = F.coalesce(kind.isin("record", "error"), F.lit(False))
    full_name = F.when(name.contains("."), name).otherwise(F.concat_ws(".", namespace, name))
    return registry.select(
        F.col("schema_id").cast("int").alias("schema_id"),
        "subject",
        F.col("version").cast("int").alias("version"),
        "schema",
        is_record.alias("is_record"),
        F.when(is_record, full_name).alias("full_name"),
        F.when(is_record, F.substring_index(name, ".", -1)).alias("record_name"),
        schema_fingerprint(F.col("schema")).alias("schema_md5"),
    )


def schema_map(registry: DataFrame, limit_bytes: int = MAX_INLINE_SCHEMA_BYTES) -> dict[int, str] | None:
    """Collect ``{schema_id: schema}`` when the registry is small enough to ship
    to tasks; return None when it is not, so callers join the text instead."""
    schemas: dict[int, str] = {}
    size = 0
    for row in registry.select("schema_id", "schema").toLocalIterator():
        size += len(row["schema"] or "")
        if size > limit_bytes:
            return None
        schemas[int(row["schema_id"])] = row["schema"]
    return schemas


def record_schema_json(registry: DataFrame, schema_id: int) -> str:
    """The schema text of one registered id (a single-row lookup)."""
    rows = registry.filter(F.col("schema_id") == schema_id).select("schema").limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"schema id {schema_id} is not registered exactly once")
    return rows[0]["schema"]
