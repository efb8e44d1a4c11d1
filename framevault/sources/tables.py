"""Loading the archiver's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Jobs load their inputs here, so this is also where the package is made
    importable by the session's Python workers (once per SparkContext).
    """
    from framevault.session import ship_package

    ship_package(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Give Python-heavy steps at least one partition per core.

    Large inputs already arrive in many splits and pass through untouched;
    only an input with fewer partitions than the cluster's default
    parallelism (a small file, a single row group) is redistributed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
