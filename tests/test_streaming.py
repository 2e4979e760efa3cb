"""Streaming jobs fed in two waves with a restart between them give the
batch answer: no event or row is lost or counted twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from silverkiln.operators import loaded as LD
from silverkiln.operators import notifications as N
from silverkiln.streaming import events as SE
from silverkiln.streaming import summary as SS

T0 = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def _wave(spark, rows, schema, folder, n):
    df = spark.createDataFrame(rows, schema).coalesce(1)
    path = f"{folder}/wave-{n}"
    df.write.parquet(path)
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"part-{n:05d}.parquet")
    os.rename(os.path.join(path, part), target)
    os.utime(target, (1_600_000_000 + n, 1_600_000_000 + n))


def _ev(i, name, key, received_s, event_s=0, size=1):
    # Made-up notification: id, event time, type, bucket, key, size, sequencer, receipt.
    return (f"e{i}", T0 + dt.timedelta(seconds=event_s), name, "b", key, size, f"{i:08X}",
            T0 + dt.timedelta(seconds=received_s))


def test_event_dedup_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed, ckpt, sink = f"{root}/feed", f"{root}/ckpt", f"{root}/sink"
    os.makedirs(feed)
    w1 = [_ev(1, "ObjectCreated:Put", "uploads/a+b/x", 5), _ev(2, "ObjectCreated:Put", "uploads/a/y", 6),
          _ev(1, "ObjectCreated:Put", "uploads/a+b/x", 9)]
    w2 = [_ev(1, "ObjectCreated:Put", "uploads/a+b/x", 5000),
          _ev(3, "ObjectRemoved:Delete", "uploads/a/y", 7000, size=None)]
    _wave(spark, w1, SE.EVENT_SCHEMA, feed, 1)
    SE.run_event_dedup(spark, feed, ckpt, sink)
    _wave(spark, w2, SE.EVENT_SCHEMA, feed, 2)
    SE.run_event_dedup(spark, feed, ckpt, sink)
    got = sorted(tuple(r) for r in SE.emitted_events(spark, sink).collect())
    batch = N.event_dedup(spark.createDataFrame(w1 + w2, SE.EVENT_SCHEMA)).drop("n_deliveries")
    assert got == sorted(tuple(r) for r in batch.collect())
    assert len(got) == 3 and {r[3] for r in got} == {"uploads/a b/x", "uploads/a/y"}


def test_event_dedup_starts_again_after_a_stop_in_its_first_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed, sink = f"{root}/feed", f"{root}/sink"
    os.makedirs(feed)
    # What a write leaves behind that was stopped before it finished.
    os.makedirs(f"{sink}/batch_id=0/_temporary/0")
    _wave(spark, [_ev(1, "ObjectCreated:Put", "uploads/a/x", 5)], SE.EVENT_SCHEMA, feed, 1)
    SE.run_event_dedup(spark, feed, f"{root}/ckpt", sink)
    assert [r.event_id for r in SE.emitted_events(spark, sink).collect()] == ["e1"]


def test_event_batches_apply_outermost_rule_across_waves(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed = f"{root}/feed"
    os.makedirs(feed)
    ledger = spark.createDataFrame([("ingest_job", "ingest_uploads/z/")], "job_name string, run_key string")
    w1 = [_ev(1, "ObjectCreated:Put", "uploads/a/sub/intrinsics.json", 1, 1),
          _ev(2, "ObjectCreated:Put", "uploads/b/intrinsics.json", 2, 2),
          _ev(3, "ObjectCreated:Put", "uploads/z/intrinsics.json", 3, 3)]
    w2 = [_ev(4, "ObjectCreated:Put", "uploads/a/intrinsics.json", 4, 4),
          _ev(5, "ObjectCreated:Put", "uploads/b/INTRINSICS.JSON", 5, 5),
          _ev(6, "ObjectRemoved:Delete", "uploads/b/intrinsics.json", 6, 6),
          _ev(2, "ObjectCreated:Put", "uploads/b/intrinsics.json", 600, 2)]
    for n, w in enumerate((w1, w2), 1):
        _wave(spark, w, SE.EVENT_SCHEMA, feed, n)
        SE.run_event_batches(spark, feed, f"{root}/ckpt", f"{root}/state", ledger)
    got = {r.run_key: (r.marker_key, r.last_modified) for r in
           SE.current_batches(spark, f"{root}/state").collect()}
    assert set(got) == {"ingest_uploads/a/", "ingest_uploads/b/"}
    assert got["ingest_uploads/b/"][0] == "uploads/b/INTRINSICS.JSON"
    emitted = spark.read.parquet(f"{root}/state/emitted").groupBy("run_key").count()
    assert emitted.where(F.col("count") > 1).count() == 0


def test_daily_summary_counts_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed = f"{root}/feed"
    os.makedirs(feed)
    rows = [(f"{i:08d}" if i % 5 else None, "t", None, "r" if i % 2 else None, 2024, 1, 1 + i % 4)
            for i in range(40)]
    for n, chunk in enumerate((rows[:15], rows[15:30], rows[30:]), 1):
        _wave(spark, chunk, SS.ROW_SCHEMA, feed, n)
        SS.run_daily_summary(spark, feed, f"{root}/ckpt", f"{root}/sink")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/sink").collect())
    want = LD.daily_record_summary(spark.createDataFrame(rows, SS.ROW_SCHEMA))
    assert got == sorted(tuple(r) for r in want.collect())
