"""Stream-triggered consolidation ends where a batch backfill of the same days does."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from silverkiln.pipelines import consolidate as C
from silverkiln.streaming import lake as SL
from test_pipelines import _put
from test_streaming import _wave

T0 = dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc)

# Made-up bronze files arriving in two waves; day 6 later gets a late file.
WAVE1 = {"data/2024/03/05/a_1/data.csv": "record_id,results\n1,r\n2,\n",
         "data/2024/03/06/b_2/data.csv": "record_id\n3\n"}
WAVE2 = {"data/2024/03/06/c_3/DATA.CSV": "results,record_id\nx,4\n",
         "data/2024/03/07/d_4/data.csv": ""}


def test_stream_consolidate_replaces_days_in_full(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    lake = C.Lake(root=root, table=f"s{os.path.basename(root).replace('-', '_')}.records",
                  table_location=f"{root}/_table")
    feed, ckpt, report = f"{root}/_feed", f"{root}/_ckpt", f"{root}/_report"
    os.makedirs(feed)
    for n, wave in enumerate((WAVE1, WAVE2), 1):
        rows = []
        for k, v in wave.items():
            _put(root, k, v.encode(), T0)
            rows.append((k, len(v.encode()), T0))
        _wave(spark, rows, SL.ARRIVAL_SCHEMA, feed, n)
        SL.run_stream_consolidate(spark, lake, feed, ckpt, report)
    got = sorted((tuple(r) for r in SL.written_days(spark, lake, report)
                  .select("record_id", "results", "day").collect()), key=repr)
    assert got == sorted([("1", "r", 5), ("2", None, 5), ("3", None, 6), ("4", "x", 6)], key=repr)
    status = {r.day.day: r.status for r in spark.read.parquet(report)
              .where(F.col("batch_id") == 1).collect()}
    assert status == {6: "replaced", 7: "bad_file"}
    assert spark.table(lake.table).where("day = 6").count() == 2


def test_ingest_then_consolidate_stream(spark):
    from silverkiln.pipelines import ingest as I

    root = tempfile.mkdtemp(prefix="lake-")
    # Made-up uploads: two ready folders and one unfinished.
    uploads = {"uploads/u1/intrinsics.json": "{}", "uploads/u1/data.csv": "record_id\n1\n2\n",
               "uploads/u2/intrinsics.json": "{}", "uploads/u2/DATA.CSV": "record_id\n3\n",
               "uploads/u3/data.csv": "record_id\n9\n"}
    for k, v in uploads.items():
        _put(root, k, v.encode(), T0)
    lake = C.Lake(root=root, table=f"s{os.path.basename(root).replace('-', '_')}.records",
                  table_location=f"{root}/_table")
    I.ingest(spark, root, f"{root}/_ledger", f"{root}/_runs")
    SL.run_consolidate_after_ingest(spark, lake, f"{root}/_runs", f"{root}/_ckpt",
                                    f"{root}/_report")
    got = sorted(r.record_id for r in spark.table(lake.table).collect())
    assert got == ["1", "2", "3"]
    assert spark.table(lake.table).select("year", "month", "day").distinct().count() == 1


def test_late_files_follow_their_batch(spark):
    from silverkiln.pipelines import ingest as I

    root = tempfile.mkdtemp(prefix="lake-")
    feed, ledger, runs = f"{root}/_feed", f"{root}/_ledger", f"{root}/_runs"
    os.makedirs(feed)
    # Made-up uploads: the second wave brings late members of a moved batch, one of them a
    # marker in a sub-folder, a key that was moved before, and a batch of its own.
    waves = [{"uploads/a/intrinsics.json": "{}", "uploads/a/data.csv": "record_id\n1\n"},
             {"uploads/a/late.png": "x", "uploads/a/sub/intrinsics.json": "{}", "uploads/a/data.csv": "new",
              "uploads/b/intrinsics.json": "{}", "uploads/c/data.csv": "record_id\n"}]
    for n, wave in enumerate(waves, 1):
        for k, v in wave.items():
            _put(root, k, v.encode(), T0)
        _wave(spark, [(k, len(v), T0) for k, v in wave.items()], SL.ARRIVAL_SCHEMA, feed, n)
        SL.run_stream_ingest(spark, root, feed, f"{root}/_ckpt", ledger, runs, least_gap=0)
    rows = I.run_results(spark, runs).collect()
    assert sorted((r.run_key, r.source_key, r.rel_key) for r in rows) == [
        ("ingest_uploads/a/", "uploads/a/data.csv", "data.csv"),
        ("ingest_uploads/a/", "uploads/a/intrinsics.json", "intrinsics.json"),
        ("ingest_uploads/a/", "uploads/a/late.png", "late.png"),
        ("ingest_uploads/a/", "uploads/a/sub/intrinsics.json", "sub/intrinsics.json"),
        ("ingest_uploads/b/", "uploads/b/intrinsics.json", "intrinsics.json")]
    assert {r.status for r in rows} == {"moved"}
    assert len({r.dest_key.removesuffix(r.rel_key) for r in rows}) == 2
    bodies = {r.source_key: open(os.path.join(root, r.dest_key)).read() for r in rows}
    assert bodies["uploads/a/data.csv"] == "record_id\n1\n"
    released = I.released_originals(spark, root, runs)
    assert sorted(r.key for r in I.FS.list_objects(spark, root, "uploads/").join(released, "key", "left_anti").collect()) == [
        "uploads/a/data.csv", "uploads/c/data.csv"]


def test_one_group_folder_is_listed_by_several_tasks(spark):
    from silverkiln.sources.filesystem import list_objects

    root = tempfile.mkdtemp(prefix="lake-")
    keys = [f"uploads/group/b{i}/x/y/{name}" for i in range(12) for name in ("_a", ".b")] + ["uploads/top", "uploads/group/mid"]
    for k in keys:
        _put(root, k, b"", T0)
    rows = list_objects(spark, root, "uploads/").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.key for r in rows) == sorted(keys)
    assert len({r.task for r in rows if "/x/y/" in r.key}) > 2


def test_one_day_folder_is_listed_by_several_tasks_a_few_files_at_once(spark, monkeypatch):
    from silverkiln.sources import filesystem as FS

    root = tempfile.mkdtemp(prefix="lake-")
    keys = [f"data/2024/03/05/b{i}/img/{name}" for i in range(12) for name in ("_a", ".b", "c")]
    for k in keys:
        _put(root, k, b"", T0)
    rows = FS.list_objects(spark, root, ["data/2024/03/05/", "data/2024/03/06/"]).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.key for r in rows) == sorted(keys)
    assert len({r.task for r in rows}) > 2

    monkeypatch.setattr(FS, "LISTED_AT_ONCE", 5)
    day = FS.pa.RecordBatch.from_pydict(
        {"path": ["data/2024/03/05"], "is_dir": [True], "size": [None], "last_modified": [None]}, schema=FS._ENTRIES)
    sizes = [len(b) for b in FS._expand(root)(iter([day]))]
    assert sum(sizes) == len(keys) and max(sizes) < 5 + 3


def test_arrivals_listed_by_the_last_poll_start_no_other(spark, monkeypatch):
    from silverkiln.pipelines import ingest as I

    root = tempfile.mkdtemp(prefix="lake-")
    feed, runs = f"{root}/_feed", f"{root}/_runs"
    os.makedirs(feed)
    # Made-up uploads, signalled in three files of the feed. The last file tells of a newer upload of one key.
    keys = ["uploads/a/intrinsics.json", "uploads/a/1.png", "uploads/b/intrinsics.json"]
    for n, k in enumerate(keys, 1):
        _put(root, k, b"x", T0)
        _wave(spark, [(k, 1, T0)], SL.ARRIVAL_SCHEMA, feed, n)
    _wave(spark, [(keys[1], 1, T0 + dt.timedelta(seconds=1))], SL.ARRIVAL_SCHEMA, feed, 4)
    listings, list_objects = [], I.FS.list_objects
    monkeypatch.setattr(I.FS, "list_objects", lambda *a, **k: listings.append(a) or list_objects(*a, **k))
    SL.run_stream_ingest(spark, root, feed, f"{root}/_ckpt", f"{root}/_ledger", runs, least_gap=0)
    assert len(listings) == 2
    assert sorted(r.source_key for r in I.run_results(spark, runs).where("status = 'moved'").collect()) == sorted(keys)
