"""Opening files inside tasks, on any storage that Spark itself can use.

Python workers can't call Hadoop's file systems, so tasks go through Arrow's.
Arrow knows some stores by other names and reads none of Hadoop's settings;
``Storage`` carries the settings that matter from the session to the tasks and
picks the matching file system for each URI:

* no scheme, ``file:``: the local file system;
* ``s3://``, ``s3a://``, ``s3n://``: S3, with the session's ``fs.s3a.*`` settings
  (keys, endpoint, region, path style), those of the bucket first;
* ``gs://``: Google Cloud Storage with the machine's credentials;
* ``abfs://``, ``abfss://``: Azure, with the account key of the session if it has one;
* anything else (``hdfs://``, ``viewfs://``, other stores): Hadoop's own client
  library, which finds the file system by its scheme as Spark does.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

_SETTINGS = ("fs.s3a.", "fs.azure.account.key.")


@dataclass(frozen=True)
class Storage:
    """The session's storage settings, small enough to travel with every task."""

    settings: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> Storage:
        entries = spark.sparkContext._jsc.hadoopConfiguration().iterator()
        found = {}
        while entries.hasNext():
            entry = entries.next()
            if entry.getKey().startswith(_SETTINGS):
                found[entry.getKey()] = entry.getValue()
        return cls(found)

    def open(self, uri: str) -> tuple[pafs.FileSystem, str]:
        """The file system of ``uri`` and the path in it, without a slash at its end."""
        parts = urlsplit(uri)
        if len(parts.scheme) < 2 or parts.scheme == "file":
            local = unquote(parts.path) if parts.scheme == "file" else uri
            return pafs.LocalFileSystem(), os.path.abspath(local)
        if parts.scheme in ("s3", "s3a", "s3n"):
            return self._s3(parts.netloc), (parts.netloc + parts.path).rstrip("/")
        if parts.scheme == "gs":
            return pafs.GcsFileSystem(), (parts.netloc + parts.path).rstrip("/")
        if parts.scheme in ("abfs", "abfss"):
            container, _, host = parts.netloc.partition("@")
            key = self.settings.get(f"fs.azure.account.key.{host}")
            return pafs.AzureFileSystem(host.split(".")[0], account_key=key), (container + parts.path).rstrip("/")
        return pafs.HadoopFileSystem(f"{parts.scheme}://{parts.netloc}", port=0), parts.path.rstrip("/")

    def _s3(self, bucket: str) -> pafs.FileSystem:
        def setting(name: str) -> str | None:
            return self.settings.get(f"fs.s3a.bucket.{bucket}.{name}") or self.settings.get(f"fs.s3a.{name}") or None

        secure = setting("connection.ssl.enabled") != "false"
        return pafs.S3FileSystem(
            access_key=setting("access.key"), secret_key=setting("secret.key"), session_token=setting("session.token"),
            # Arrow asks the bucket for its region if none is given here or in the environment.
            region=setting("endpoint.region"), endpoint_override=setting("endpoint"), scheme="https" if secure else "http",
            force_virtual_addressing=setting("path.style.access") != "true" and setting("endpoint") is not None,
        )
