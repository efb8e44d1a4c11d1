"""Producer-side jobs: check table rows against a registered schema, encode
the conforming ones as frames, and set the others aside."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.functions.avro_codec import parse_schema
from framevault.operators.decode import decode_as
from framevault.operators.encode import conformance, encode_frames, violations
from framevault.operators.frames import split_frames
from framevault.session import new_work_dir
from framevault.sources.registry import record_schema_json
from framevault.sources.tables import spread, table

PAYMENT_SCHEMA_ID = 5
PROFILE_SCHEMA_ID = 7
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def _source(spark: SparkSession, tables_dir: str, name: str, schema_id: int):
    rows = table(spark, tables_dir, name)
    schema = record_schema_json(table(spark, tables_dir, "schema_versions"), schema_id)
    return rows, schema


def split_conforming(rows: DataFrame, schema_json: str) -> tuple[DataFrame, DataFrame]:
    """(conforming rows, rejected rows with their ``violations``)."""
    checked = rows.withColumn("violations", violations(rows, schema_json))
    good = checked.filter(F.size("violations") == 0).drop("violations")
    bad = checked.filter(F.size("violations") > 0)
    return good, bad


def write_quarantine(spark: SparkSession, rejected: DataFrame, label: str) -> str:
    """Persist rejected rows under the shared folder; return the path."""
    path = os.path.join(new_work_dir(spark, label), "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return path


def conformance_check_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields each payment row breaks under payment schema 5."""
    rows, schema = _source(spark, tables_dir, "payments", PAYMENT_SCHEMA_ID)
    return conformance(rows, schema, "payment_id")


def conformance_check_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields each profile row breaks under User schema 7."""
    rows, schema = _source(spark, tables_dir, "profiles", PROFILE_SCHEMA_ID)
    return conformance(rows, schema, "profile_id")


def _encode(spark: SparkSession, tables_dir: str, name: str, schema_id: int, key: str) -> DataFrame:
    rows, schema = _source(spark, tables_dir, name, schema_id)
    good, bad = split_conforming(rows, schema)
    write_quarantine(spark, bad, f"{name}-rejected")
    return encode_frames(spread(good), schema, schema_id, [key])


def encode_payment_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with schema id 5 for every conforming payment row."""
    return _encode(spark, tables_dir, "payments", PAYMENT_SCHEMA_ID, "payment_id")


def encode_profile_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with schema id 7 for every conforming profile row."""
    return _encode(spark, tables_dir, "profiles", PROFILE_SCHEMA_ID, "profile_id")


def frame_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode conforming profiles, then decode the frames through the registry."""
    registry = table(spark, tables_dir, "schema_versions")
    frames = encode_profile_frames(spark, tables_dir)
    split = split_frames(frames.select(F.col("frame").alias("value"), F.lit("profiles").alias("topic"),
                                       F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset")))
    schema = record_schema_json(registry, PROFILE_SCHEMA_ID)
    decoded = decode_as(split, registry, schema, ["schema_id"])
    return decoded.select("schema_id", "record.profile_id", "record.name", "record.type",
                          F.col("record.details.detailsId").alias("details_id"), "record.email")


def json_export_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conforming payments as JSON documents in schema 5's field order, nulls included."""
    rows, schema = _source(spark, tables_dir, "payments", PAYMENT_SCHEMA_ID)
    good, _ = split_conforming(rows, schema)
    fields = [f["name"] for f in parse_schema(schema)["fields"]]
    return good.select("payment_id", F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json"))


# Reference SQL (DuckDB dialect) for the conformance checks above, spelled out
# for payment schema 5 and User schema 7.

CONFORMANCE_CHECK_PAYMENTS_SQL = """
SELECT payment_id, v AS violations, len(v) = 0 AS conforms
FROM (SELECT payment_id, list_sort(list_distinct(list_filter([
        CASE WHEN payment_id IS NULL THEN 'payment_id' END,
        CASE WHEN account_key IS NULL THEN 'account_key' END,
        CASE WHEN amount IS NULL THEN 'amount' END,
        CASE WHEN currency IS NULL THEN 'currency' END,
        CASE WHEN status IS NULL OR status NOT IN ('CREATED', 'AUTHORISED', 'SETTLED', 'FAILED', 'REFUNDED') THEN 'status' END,
        CASE WHEN created_at IS NULL THEN 'created_at' END,
        CASE WHEN value_date IS NULL THEN 'value_date' END,
        CASE WHEN reference IS NULL OR octet_length(reference) <> 16 THEN 'reference' END,
        CASE WHEN tags IS NULL OR len(list_filter(tags, lambda x: x IS NULL)) > 0 THEN 'tags' END,
        CASE WHEN beneficiary IS NULL THEN 'beneficiary' END,
        CASE WHEN beneficiary IS NOT NULL AND beneficiary.name IS NULL THEN 'beneficiary.name' END,
        CASE WHEN beneficiary IS NOT NULL AND beneficiary.country IS NULL THEN 'beneficiary.country' END,
        CASE WHEN channel IS NULL THEN 'channel' END
      ], lambda x: x IS NOT NULL))) AS v
      FROM payments)
"""

CONFORMANCE_CHECK_PROFILES_SQL = """
SELECT profile_id, v AS violations, len(v) = 0 AS conforms
FROM (SELECT profile_id, list_sort(list_filter([
        CASE WHEN profile_id IS NULL THEN 'profile_id' END,
        CASE WHEN name IS NULL THEN 'name' END,
        CASE WHEN type IS NULL OR type NOT IN ('ADMIN', 'REGULAR') THEN 'type' END,
        CASE WHEN details IS NULL THEN 'details' END
      ], lambda x: x IS NOT NULL)) AS v
      FROM profiles)
"""
