"""Can the consumer's reader schema read each registered writer version?"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framevault.functions import avro_codec, avro_types
from framevault.sources.registry import describe_schemas
from framevault.sources.tables import table


@F.pandas_udf(T.ArrayType(T.StringType()))
def resolution_problems(writer: pd.Series, reader: pd.Series) -> pd.Series:
    """Reader field paths the writer's data cannot fill (Avro resolution rules)."""
    out = []
    for w, r in zip(writer, reader):
        out.append(avro_types.resolve_problems(avro_codec.parse_schema(w), avro_codec.parse_schema(r)))
    return pd.Series(out)


def compatibility(registry: DataFrame, readers: DataFrame) -> DataFrame:
    """One row per registered record schema whose full name has a reader."""
    writers = describe_schemas(registry).filter(F.col("is_record")).select("schema_id", "full_name", F.col("schema").alias("writer"))
    pairs = writers.join(readers.select("full_name", F.col("schema").alias("reader")), "full_name")
    checked = pairs.withColumn("problems", F.array_sort(resolution_problems("writer", "reader")))
    return checked.select("schema_id", "full_name", (F.size("problems") == 0).alias("readable"), "problems")


def reader_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readability of every registered writer version by its record's reader schema."""
    return compatibility(table(spark, tables_dir, "schema_versions"), table(spark, tables_dir, "reader_schemas"))
