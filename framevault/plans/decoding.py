"""Decode jobs: valid messages of one record type as a typed table, or any
message as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.operators.decode import decode_as, render_json
from framevault.operators.frames import valid_records
from framevault.functions.frame_columns import frame_schema_id
from framevault.sources.registry import describe_schemas
from framevault.sources.tables import spread, table

COORDINATES = ["topic", "partition", "offset"]


def newest_schema(registry: DataFrame, full_name: str) -> str:
    """Schema text of the highest registered id for a record's full name."""
    rows = (
        describe_schemas(registry).filter(F.col("full_name") == full_name)
        .orderBy(F.col("schema_id").desc()).select("schema").limit(1).collect()
    )
    if not rows:
        raise KeyError(f"no registered schema for {full_name}")
    return rows[0]["schema"]


def decode_typed(spark: SparkSession, tables_dir: str, full_name: str, keep: list[str] | None = None) -> DataFrame:
    """Valid messages of ``full_name`` decoded at the newest version's types,
    as ``keep`` columns plus a ``record`` struct."""
    keep = keep or COORDINATES + ["schema_id"]
    messages = table(spark, tables_dir, "messages")
    registry = table(spark, tables_dir, "schema_versions")
    # The header names the schema, so other record types are dropped in the
    # JVM before any body is checked in Python (a pushed-down filter on a
    # header expression; rows with a bad header have a null id and go too).
    ids = [r["schema_id"] for r in describe_schemas(registry).filter(F.col("full_name") == full_name).select("schema_id").collect()]
    framed = messages.filter(frame_schema_id(F.col("value")).isin(ids))
    valid = valid_records(spread(framed), registry).filter(F.col("full_name") == full_name)
    return decode_as(valid, registry, newest_schema(registry, full_name), keep)


def decode_records_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid message rendered as JSON with its own writer schema."""
    messages = table(spark, tables_dir, "messages")
    registry = table(spark, tables_dir, "schema_versions")
    valid = valid_records(spread(messages), registry)
    rendered = render_json(valid, registry, COORDINATES + ["schema_id", "full_name", "record_name"])
    return rendered.select(*COORDINATES, "schema_id", "full_name", "record_name", "record_json")


def decode_transfers_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TransferCreated messages of every version at the newest version's types."""
    typed = decode_typed(spark, tables_dir, "fin.transfers.TransferCreated")
    return typed.select(*COORDINATES, "schema_id", "record.transfer_id", "record.from_account", "record.to_account",
                        "record.amount", "record.currency", "record.fx_rate", "record.created_at", "record.purpose")


def decode_users_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User messages of both versions, nested details flattened."""
    typed = decode_typed(spark, tables_dir, "fin.users.User")
    return typed.select(*COORDINATES, "schema_id", "record.profile_id", "record.name", "record.type",
                        F.col("record.details.detailsId").alias("details_id"), "record.email")


def decode_login_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login attempts with their free-form attribute map."""
    typed = decode_typed(spark, tables_dir, "fin.auth.LoginAttempt")
    return typed.select(*COORDINATES, "record.user_key", "record.success", "record.method", "record.device_id",
                        "record.at", "record.attrs")


def decode_quotes_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency quotes with special floating-point values kept bit-exact."""
    typed = decode_typed(spark, tables_dir, "fin.fx.QuoteIssued")
    return typed.select(*COORDINATES, "record.quote_id", "record.pair", "record.bid", "record.ask",
                        "record.valid_until", "record.indicative")
