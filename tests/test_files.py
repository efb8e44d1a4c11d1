"""Which file system and path each kind of storage address leads to."""

from __future__ import annotations

from framevault.sources.files import Storage

# Made-up keys: nothing is contacted.
S3 = {"fs.s3a.access.key": "made-up", "fs.s3a.secret.key": "made-up", "fs.s3a.endpoint.region": "eu-west-1",
      "fs.s3a.bucket.other.endpoint.region": "eu-north-1"}


def test_s3a_addresses_take_the_session_settings():
    storage = Storage(S3)
    fs, path = storage.open("s3a://archive/base/User/dt=2026-03-02/")
    assert (fs.type_name, path, fs.region) == ("s3", "archive/base/User/dt=2026-03-02", "eu-west-1")
    assert storage.open("s3a://other/base")[0].region == "eu-north-1"


def test_local_addresses():
    for uri in ("/tmp/a b/", "file:/tmp/a%20b", "file:///tmp/a%20b/"):
        fs, path = Storage().open(uri)
        assert (fs.type_name, path) == ("local", "/tmp/a b")


def test_hadoop_settings_reach_the_tasks(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.s3a.endpoint.region", "eu-central-1")
    try:
        assert Storage.of(spark).settings["fs.s3a.endpoint.region"] == "eu-central-1"
    finally:
        conf.unset("fs.s3a.endpoint.region")
