"""What consumers do with an archive when they have little more than its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.plans.archiving import archive_of
from framevault.sources import folders
from framevault.sources.archive_files import embedded_schemas, read_container_json
from framevault.sources.registry import describe_schemas
from framevault.sources.tables import spread


def find_files(spark: SparkSession, base: str, patterns: list[str]) -> DataFrame:
    """``path, dt, full_name, schema_md5`` of the Avro files below ``base`` that fit any of ``patterns``.

    Names and fingerprints come from the schema in each file's header, so the files may be from any job or a copy.
    ``*`` stands for any characters except ``/``, ``[67]`` for either digit, ``{a,b}`` for either text. A file that fits
    two patterns is listed once; a pattern that fits none adds nothing."""
    found = [p for p in (f"{base.rstrip('/')}/{pattern}" for pattern in patterns) if folders.matches(spark, p)]
    if not found:
        return spark.createDataFrame([], "path string, dt string, full_name string, schema_md5 string")
    paths = spark.read.format("binaryFile").load(found).select("path").distinct()
    schemas = embedded_schemas(spread(paths))
    described = describe_schemas(schemas.select(
        F.lit(0).alias("schema_id"), F.col("path").alias("subject"), F.lit(0).alias("version"), "schema"))
    day = F.nullif(F.regexp_extract("subject", r"/dt=([0-9-]+)/[^/]*$", 1), F.lit(""))
    return described.select(F.col("subject").alias("path"), day.alias("dt"), "full_name", "schema_md5")


def read_patterns(spark: SparkSession, base: str, patterns: list[str]) -> DataFrame:
    """Every record in the files that fit ``patterns``, rendered as JSON with the schema of its own file."""
    files = find_files(spark, base, patterns)
    return read_container_json(spread(files), keep=("full_name", "schema_md5", "dt"))


def archive_read_paths(spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = (
        "PaymentMessage/dt=2026-03-0[67]/events-*.avro", "User/dt=*/events-*.avro")) -> DataFrame:
    """Payments of two days and all users, read from the archive's files alone."""
    return read_patterns(spark, archive_of(spark, tables_dir).base, list(patterns))
