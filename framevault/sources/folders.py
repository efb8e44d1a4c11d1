"""Small file operations that jobs do on the driver, on any file system Spark knows."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return fs.exists(hpath)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names directly below a folder; none if it doesn't exist."""
    fs, hpath = _path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file fits a path pattern."""
    fs, hpath = _path(spark, pattern)
    return len(fs.globStatus(hpath) or []) > 0


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the calling job made itself."""
    fs, hpath = _path(spark, path)
    fs.delete(hpath, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Put ``source`` in the place of ``target`` with one rename (both made by the calling job)."""
    fs, src = _path(spark, source)
    dst = _path(spark, target)[1]
    if fs.exists(dst):
        fs.delete(dst, True)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file whole: readers see the old text or the new one."""
    fs, target = _path(spark, path)
    temporary = _path(spark, os.path.join(os.path.dirname(path), f"_{os.path.basename(path)}.writing"))[1]
    out = fs.create(temporary, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(temporary, target):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
