"""Session defaults and the shared scratch location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def build_session(master: str | None = None, app_name: str = "framevault", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC time, AQE and Arrow transfer turned on.

    On a cluster leave ``master`` unset so spark-submit decides; the shuffle
    partition count then comes from the cluster configuration, and AQE
    coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # Local runs only: one machine, so a local folder is shared by all tasks.
        local = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"framevault-{uuid.uuid4().hex}")
        spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, staging files and written tables below it,
    so that work survives the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


_MADE: set[str] = set()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    path = os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    _MADE.add(path)
    return path


def made_by_this_process() -> list[str]:
    """The work folders this process named, the only places where it deletes archive files."""
    return sorted(_MADE)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` does).

    Needed when the application is started from a folder that does not hold
    the package; it zips the installed package once per SparkContext.
    """
    import shutil
    import tempfile

    import framevault

    sc = spark.sparkContext
    if getattr(sc, "_framevault_shipped", False):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(framevault.__file__)))
    staging = tempfile.mkdtemp(prefix="framevault-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "framevault"), "zip", root_dir=root, base_dir="framevault")
    sc.addPyFile(archive)
    sc._framevault_shipped = True
