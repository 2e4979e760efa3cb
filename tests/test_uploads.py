"""The landing zone as a data source: batch reads, and streams that deliver each new object once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from silverkiln.session import ship_to_executors
from silverkiln.sources.uploads import UploadSource
from test_pipelines import _put

T0 = dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc)
# Made-up objects with names, sizes and ages that Spark's file sources pass over.
FIRST = {"a/intrinsics.json": b"{}", "a/.DS_Store": b"x", "_tmp/upload.part": b"", "with space/[1] ñ.csv": b"abc", "loose.txt": b"1"}
SECOND = {"a/older": b"22", "b/deep/er/x": b"333"}


@pytest.fixture
def root(spark, tmp_path):
    ship_to_executors(spark)
    spark.dataSource.register(UploadSource)
    for name, data in FIRST.items():
        _put(str(tmp_path), f"uploads/{name}", data, T0)
    _put(str(tmp_path), "data/not/landing", b"x", T0)
    return str(tmp_path)


def drain(spark, root, tasks):
    """Run the stream until it has delivered what is there, and return its output so far."""
    stream = spark.readStream.format("uploads").option("state", f"{root}/_state").option("tasks", tasks).load(root)
    (stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start(f"{root}/_out").awaitTermination())
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/_out").select("rel_key", "n_bytes").collect())


def sizes(*objects):
    return sorted((name, len(data)) for some in objects for name, data in some.items())


def test_batch_read(spark, root):
    rows = spark.read.format("uploads").load(root)
    assert sorted(tuple(r) for r in rows.select("rel_key", "n_bytes").collect()) == sizes(FIRST)
    assert {(r.key, r.t) for r in rows.selectExpr("key", "unix_seconds(last_modified) t").collect()} == {
        (f"uploads/{name}", int(T0.timestamp())) for name in FIRST}
    assert spark.read.format("uploads").option("prefix", "none/").load(root).count() == 0


def test_stream_delivers_each_object_once(spark, root):
    assert drain(spark, root, 3) == sizes(FIRST)
    assert drain(spark, root, 3) == sizes(FIRST)
    for name, data in SECOND.items():
        _put(root, f"uploads/{name}", data, T0 - dt.timedelta(days=900))
    # Another number of tasks must not deliver anything again.
    assert drain(spark, root, 5) == sizes(FIRST, SECOND)
    again = {"a/.DS_Store": b"longer"}
    _put(root, "uploads/a/.DS_Store", again["a/.DS_Store"], T0 + dt.timedelta(hours=1))
    assert drain(spark, root, 5) == sizes(FIRST, SECOND, again)


def test_stopped_micro_batch_is_repeated_as_it_was(spark, root):
    drain(spark, root, 2)
    _put(root, "uploads/c/1", b"1", T0)
    drain(spark, root, 2)
    # The last micro-batch counts as unfinished: the output's log and the commit are taken away by renaming.
    for log in ("_checkpoint/commits/1", "_out/_spark_metadata/1"):
        os.rename(f"{root}/{log}", f"{root}/{log.replace('/', '-')}")
        crc = os.path.join(os.path.dirname(f"{root}/{log}"), f".{os.path.basename(log)}.crc")
        if os.path.exists(crc):
            os.rename(crc, f"{root}/{log.replace('/', '-')}.crc")
    _put(root, "uploads/c/2", b"22", T0)
    assert drain(spark, root, 2) == sizes(FIRST, {"c/1": b"1"})
    assert drain(spark, root, 2) == sizes(FIRST, {"c/1": b"1", "c/2": b"22"})


def test_a_continuous_stream_drops_its_old_listings(spark, root):
    stream = spark.readStream.format("uploads").option("state", f"{root}/_state").option("tasks", 2).load(root)
    query = (stream.writeStream.format("memory").queryName("uploads_seen").option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(processingTime="0 seconds").start())
    try:
        while (query.lastProgress or {"batchId": 0})["batchId"] < 6:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert spark.table("uploads_seen").count() == len(FIRST)
    assert len(os.listdir(f"{root}/_state")) <= 3
