"""Ingest and consolidation on a small made-up lake folder."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from silverkiln.functions import paths as P
from silverkiln.operators import history as H
from silverkiln.operators import landing as L
from silverkiln.operators import records as RC
from silverkiln.pipelines import consolidate as C
from silverkiln.pipelines import exports as X
from silverkiln.pipelines import ingest as I
from silverkiln.pipelines import merge as MG
from silverkiln.pipelines import refresh as RF
from silverkiln.sources import filesystem as FS

T0 = dt.datetime(2024, 3, 10, 22, 30, tzinfo=dt.timezone.utc)  # 23:30 in Madrid


def _put(root, key, data: bytes, when=T0):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    ts = when.timestamp()
    os.utime(path, (ts, ts))


# Made-up upload tree covering the awkward landing cases.
LANDING = {
    "uploads/a/intrinsics.json": b"{}",
    "uploads/a/data.csv": b"record_id,timestamp\n1,t\n",
    "uploads/a/img/1.bin": bytes(range(256)),
    "uploads/a/_x": b"u", "uploads/a/.hidden": b"h", "uploads/a/empty": b"",
    "uploads/b [2]/INTRINSICS.JSON": b"",
    "uploads/b [2]/data.csv": b"x\n",
    "uploads/ab/data.csv": b"sibling without marker\n",
    "uploads/c/intrinsics.json": b"{}", "uploads/c/x/intrinsics.json": b"{}",
    "uploads/c/x/y.txt": b"deep",
    "uploads/intrinsics.json": b"root marker\n",
    "uploads/d/intrinsics.json": b"{}", "uploads/d/data.csv": b"fails\n",
    "uploads/e/intrinsics.json": b"{}",
    "uploads/f/old_intrinsics.json": b"{}",
    "uploads/x/y/intrinsics.json": b"{}", "uploads/x/y/data.csv": b"n\n",
    "uploads/_g/intrinsics.json": b"{}",
}


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    for k, v in LANDING.items():
        _put(root, k, v, T0 + dt.timedelta(seconds=1) if k.endswith("data.csv") else T0)
    ledger = f"{root}/_ledger"
    spark.createDataFrame(
        [("r0", "ingest_job", "ingest_uploads/e/", "uploads/e/", None, "FAILURE", T0, T0)],
        I.LEDGER_SCHEMA).write.parquet(ledger)
    return root, ledger


def test_ingest_moves_ready_batches_once(spark, landing, monkeypatch):
    root, ledger = landing
    manifest = FS.list_objects(spark, root, "uploads/")
    plan = {r.key: r.dest_key for r in
            L.plan_moves(manifest, L.detect_batches(manifest)).collect()}
    # Block one destination of batch d with a folder, so that copy fails. It
    # stands for one that appeared after the run had chosen its folders.
    monkeypatch.setattr(I, "free_uids", lambda *_: None)
    os.makedirs(os.path.join(root, plan["uploads/d/data.csv"]))

    result = {r.source_key: r for r in I.ingest(spark, root, ledger, f"{root}/_runs").collect()}
    moved = {k for k, r in result.items() if r.status == "moved"}
    assert moved == {k for k in LANDING if k.split("/")[1] in ("a", "b [2]", "c", "x", "_g")}
    assert {k for k, r in result.items() if r.status == "failed"} == {
        "uploads/d/intrinsics.json", "uploads/d/data.csv"}
    assert {r.key for r in I.released_originals(spark, root, f"{root}/_runs").collect()} == moved
    for k in moved:
        with open(os.path.join(root, result[k].dest_key), "rb") as f:
            assert f.read() == LANDING[k]
        assert result[k].dest_key.startswith("data/2024/03/10/")
    for k, data in LANDING.items():
        with open(os.path.join(root, k), "rb") as f:
            assert f.read() == data
    assert result["uploads/c/x/y.txt"].rel_key == "x/y.txt"
    assert result["uploads/b [2]/data.csv"].folder == "b [2]"
    assert re.match(r"^data/2024/03/10/y_[0-9a-f]{6}/data.csv$",
                    result["uploads/x/y/data.csv"].dest_key)

    runs = {r.run_key: r.status for r in I.read_ledger(spark, ledger).collect()}
    assert runs["ingest_uploads/d/"] == "FAILURE" and runs["ingest_uploads/a/"] == "SUCCESS"
    again = I.ingest(spark, root, ledger, f"{root}/_runs")
    assert again.count() == len(result)


def test_an_original_uploaded_again_is_not_released(spark, landing):
    root, ledger = landing
    runs = f"{root}/_runs"
    I.ingest(spark, root, ledger, runs)
    # One of other length at the old time, one of the same length at another time.
    _put(root, "uploads/a/_x", b"longer", T0)
    _put(root, "uploads/a/.hidden", b"H", T0 + dt.timedelta(seconds=5))
    released = {r.key for r in I.released_originals(spark, root, runs).collect()}
    assert {k for k in LANDING if k.startswith("uploads/a/")} - released == {"uploads/a/_x", "uploads/a/.hidden"}
    assert not {r.key for r in I.waiting_objects(spark, root, runs).collect()} & {"uploads/a/_x", "uploads/a/.hidden"}


def test_admission_cap_counts_markers(spark, landing):
    root, ledger = landing
    manifest = FS.list_objects(spark, root, "uploads/")
    fresh = L.new_batches(L.detect_batches(manifest), I.read_ledger(spark, ledger))
    admitted = {r.run_key for r in I.admit_batches(manifest, fresh, 2).collect()}
    assert admitted == {"ingest_uploads/_g/", "ingest_uploads/a/"}


def test_many_runs_share_one_listing(spark, landing, monkeypatch):
    root, ledger = landing
    listings, waiting = [], I.waiting_objects
    monkeypatch.setattr(I, "waiting_objects", lambda *a: listings.append(a) or waiting(*a))
    result = I.ingest(spark, root, ledger, f"{root}/_runs", cap=1)
    assert {r.source_key.split("/")[1] for r in result.collect()} == {"a", "b [2]", "c", "d", "x", "_g"}
    runs = [r.run_id for r in I.read_ledger(spark, ledger).where("run_id != 'r0'").collect()]
    assert len(runs) == len(set(runs)) == 6
    # The second finds what came while the runs went on.
    assert len(listings) == 2


def test_runs_of_a_listing_are_carried_out_together(spark, landing):
    root, ledger = landing
    manifest = FS.list_objects(spark, root, "uploads/").checkpoint()
    fresh = L.new_batches(L.detect_batches(manifest), I.read_ledger(spark, ledger)).checkpoint()
    parts, n = I.deal_to_runs(manifest.where(P.is_marker("key")), fresh, 2)
    want, rest = {}, fresh
    for part in range(n):
        admitted = {r.run_key for r in I.admit_batches(manifest, rest, 2).collect()}
        want |= dict.fromkeys(admitted, part)
        rest = rest.where(~F.col("run_key").isin(*admitted))
    assert {r.run_key: r.part for r in parts.collect()} == want and rest.isEmpty()
    I.ingest(spark, root, ledger, f"{root}/_runs", cap=2)
    assert len(os.listdir(f"{root}/_runs")) == 1
    assert I.read_ledger(spark, ledger).where("run_id != 'r0'").select("run_id").distinct().count() == n


def test_stored_rows_are_not_broadcast_to_find_new_ones(spark):
    at = tempfile.mkdtemp(prefix="history-") + "/rows"
    spark.createDataFrame([("1", None), ("2", "b")], "id string, text string").write.parquet(at)
    rows = spark.createDataFrame([("1", None), ("1", "a"), ("1", "a"), (None, None)], "id string, text string")
    new = H.missing_rows(rows, spark.read.parquet(at))
    assert sorted(map(tuple, new.collect()), key=str) == [("1", "a"), (None, None)]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


# Made-up bronze days: quoting and spacing that must survive the CSV export.
DAY5 = {
    "data/2024/03/05/a_1/data.csv":
        'record_id,timestamp,intrinsics,results\n007, spaced ,"{""k"": ""a,b""}","multi\nline"\n'
        'NA,t2,,null\n',
    "data/2024/03/05/b_2/sub/DATA.CSV": "results,record_id\r\nr,00000009\r\n",
    "data/2024/03/05/_consolidated/data_consolidated.csv": "record_id\nold\n",
    "data/2024/03/05/b_2/mydata.csv": "record_id\nignored\n",
}
DAY6 = {"data/2024/03/06/c_3/data.csv": ""}
DAY8 = {"data/2024/03/08/h_4/data.csv": "record_id,timestamp\n"}


@pytest.fixture()
def bronze(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    for k, v in {**DAY5, **DAY6, **DAY8}.items():
        _put(root, k, v.encode("utf-8"))
    name = f"t{os.path.basename(root).replace('-', '_')}.data_consolidated"
    return C.Lake(root=root, table=name, table_location=f"{root}/_table")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_consolidate_day_outputs_round_trip(spark, bronze):
    day = dt.date(2024, 3, 5)
    rows = _rows(C.consolidate_day(spark, bronze, day))
    assert ("007", " spaced ", '{"k": "a,b"}', "multi\nline", 2024, 3, 5) in rows
    assert (None, "t2", None, None, 2024, 3, 5) in rows
    assert ("00000009", None, None, "r", 2024, 3, 5) in rows and len(rows) == 3
    silver = C.read_silver(spark, bronze.path(bronze.silver_day(day)), day)
    assert _rows(silver) == rows
    csv_dir = FS.list_objects(spark, bronze.root, bronze.consolidated_csv(day))
    parts = csv_dir.where(F.col("key").endswith(".csv"))
    back = RC.conform_records(FS.read_texts(parts, bronze.root))
    assert sorted((tuple(r[2:]) for r in back.collect()), key=repr) == sorted(
        (r[:4] for r in rows), key=repr)
    assert _rows(spark.table(bronze.table)) == rows
    C.consolidate_day(spark, bronze, day)
    assert spark.table(bronze.table).count() == 6


def test_consolidate_refuses_bad_days_and_writes_nothing(spark, bronze):
    with pytest.raises(C.BadDataFile):
        C.consolidate_day(spark, bronze, dt.date(2024, 3, 6))
    with pytest.raises(C.NoDataFiles):
        C.consolidate_day(spark, bronze, dt.date(2024, 3, 7))
    assert not os.path.exists(os.path.join(bronze.root, "silver"))
    assert not os.path.exists(os.path.join(bronze.root, "data/2024/03/06/_consolidated"))


def test_backfill_replaces_only_good_days_and_repeats(spark, bronze):
    from silverkiln.pipelines import tables as TB

    TB.ensure_table(spark, bronze.table, bronze.table_location)
    old = spark.createDataFrame(
        [("x", None, None, None, 2024, 3, d) for d in (5, 6, 8, 9)],
        "record_id string, timestamp string, intrinsics string, results string, "
        "year int, month int, day int")
    TB.insert_by_name(spark, bronze.table, old)
    table, report = C.backfill_days(spark, bronze, dt.date(2024, 3, 5), dt.date(2024, 3, 8))
    status = {r.day.day: r.status for r in report.collect()}
    assert status == {5: "replaced", 6: "bad_file", 7: "no_files", 8: "replaced"}
    first = _rows(table)
    assert {(r[0], r[6]) for r in first if r[0] == "x"} == {("x", 6), ("x", 9)}
    assert sum(1 for r in first if r[6] == 5) == 3 and not any(r[6] == 8 for r in first)
    table2, _ = C.backfill_days(spark, bronze, dt.date(2024, 3, 5), dt.date(2024, 3, 8))
    assert _rows(table2) == first
    reg = C.register_silver_table(spark, bronze, bronze.table.replace("data_consolidated", "s"))
    assert _rows(reg) == sorted((r for r in first if r[6] in (5, 8)), key=repr)


def test_interrupted_run_is_finished_from_its_stored_plan(spark, landing):
    root, ledger = landing
    runs = f"{root}/_runs"
    manifest = FS.list_objects(spark, root, "uploads/")
    fresh = L.new_batches(L.detect_batches(manifest), I.read_ledger(spark, ledger))
    only_a = fresh.where(F.col("run_key") == "ingest_uploads/a/")
    # A run that stored its plan and then stopped before copying anything.
    L.plan_moves(manifest, only_a).write.parquet(f"{runs}/interrupted/plan")
    # Another that stopped while storing its plan.
    os.makedirs(f"{runs}/half-planned/plan/_temporary")

    result = I.ingest(spark, root, ledger, runs)
    per_key = result.groupBy("source_key").count().where("count > 1")
    assert per_key.count() == 0
    moved_a = result.where(F.col("run_key") == "ingest_uploads/a/").collect()
    assert len(moved_a) == 6 and all(r.status == "moved" for r in moved_a)
    released = {r.key for r in I.released_originals(spark, root, runs).collect()}
    assert {k for k in LANDING if k.startswith("uploads/a/")} <= released
    launches = I.read_ledger(spark, ledger).where(F.col("run_key") == "ingest_uploads/a/")
    assert launches.count() == 1


@pytest.mark.parametrize("stage", ["_SUCCESS of the result", "ledger"])
def test_run_stopped_late_is_finished_without_failures(spark, landing, stage):
    root, ledger = landing
    runs = f"{root}/_runs"
    before = I.read_ledger(spark, ledger).collect()
    _, _ = I.ingest_poll(spark, root, ledger, runs)
    want = sorted(map(tuple, I.run_results(spark, runs).collect()))
    # Put the ledger back, as if the run had stopped before its last step.
    stopped = f"{root}/_ledger-before"
    spark.createDataFrame(before, I.LEDGER_SCHEMA).write.parquet(stopped)
    run = next(d for d in os.listdir(runs))
    if stage == "_SUCCESS of the result":
        os.remove(f"{runs}/{run}/result/_SUCCESS")
    got = sorted(map(tuple, I.ingest(spark, root, stopped, runs).collect()))
    assert got == want and {r[-1] for r in got} == {"moved"}
    keys = [r.run_key for r in I.read_ledger(spark, stopped).collect()]
    assert len(keys) == len(set(keys)) and "ingest_uploads/a/" in keys
    assert "uploads/a/intrinsics.json" in {r.key for r in I.released_originals(spark, root, runs).collect()}


def test_taken_bronze_folder_gets_another_uid(spark, landing):
    root, ledger = landing
    batches = L.detect_batches(FS.list_objects(spark, root, "uploads/"))
    first = {r.run_key: r.uid for r in I.free_uids(spark, root, batches).collect()}
    _put(root, f"data/2024/03/10/a_{first['ingest_uploads/a/']}/old", b"kept")
    second = {r.run_key: r.uid for r in I.free_uids(spark, root, batches).collect()}
    assert {k for k in first if first[k] != second[k]} == {"ingest_uploads/a/"}


def test_files_of_one_day_are_read_by_several_tasks(spark, bronze, monkeypatch):
    tasks, read = [], FS.read_texts
    monkeypatch.setattr(FS, "read_texts", lambda keys, root: tasks.append(keys.rdd.getNumPartitions()) or read(keys, root))
    files = C.day_files(spark, bronze, [dt.date(2024, 3, 5)])
    assert C.parsed_days(spark, bronze, files).count() == files.count() > 0 and tasks[0] > 1


def test_backfill_backlog_rebuilds_only_days_behind_their_export(spark, bronze):
    old = os.path.join(bronze.root, "data/2024/03/05/_consolidated/data_consolidated.csv")
    early = (T0 - dt.timedelta(days=1)).timestamp()
    os.utime(old, (early, early))
    table, report = C.backfill_backlog(spark, bronze)
    # Day 5 has an export older than its files; days 6 and 8 have none.
    assert {r.day.day: r.status for r in report.collect()} == {
        5: "replaced", 6: "bad_file", 8: "replaced"}
    _, again = C.backfill_backlog(spark, bronze)
    assert {r.day.day: r.status for r in again.collect()} == {6: "bad_file"}


def test_retry_moves_only_failed_batches_to_a_new_folder(spark, landing):
    root, ledger = landing
    runs = f"{root}/_runs"
    uid = {r.run_key: r.uid for r in I.free_uids(
        spark, root, L.detect_batches(FS.list_objects(spark, root, "uploads/"))).collect()}["ingest_uploads/e/"]
    left = f"data/2024/03/10/e_{uid}/intrinsics.json"
    _put(root, left, b"left by the failed run")
    assert I.retry_failed_batches(spark, root, ledger, runs, ["ingest_uploads/a/"]).count() == 0

    rows = I.retry_failed_batches(spark, root, ledger, runs).collect()
    assert [(r.run_key, r.failed_run_id, r.source_key, r.status) for r in rows] == [
        ("ingest_uploads/e/", "r0", "uploads/e/intrinsics.json", "moved")]
    assert rows[0].dest_key != left
    with open(os.path.join(root, rows[0].dest_key), "rb") as f:
        assert f.read() == LANDING["uploads/e/intrinsics.json"]
    with open(os.path.join(root, left), "rb") as f:
        assert f.read() == b"left by the failed run"
    assert os.path.exists(os.path.join(root, "uploads/a/data.csv"))
    runs_of_e = I.read_ledger(spark, ledger).where("run_key = 'ingest_uploads/e/'")
    assert sorted(r.status for r in runs_of_e.collect()) == ["FAILURE", "SUCCESS"]
    assert I.retry_failed_batches(spark, root, ledger, runs).count() == 0


def test_days_are_exported_as_single_named_files(spark, bronze):
    import hashlib

    import pyarrow.parquet as pq

    rows = {r.day.day: r for r in X.export_day_files(spark, bronze).collect()}
    assert {d: r.n_records for d, r in rows.items()} == {5: 3, 8: 0}
    want = (b'record_id,timestamp,intrinsics,results\n007, spaced ,"{""k"": ""a,b""}","multi\nline"\n'
            b',t2,,\n00000009,,,r\n')
    for day, data in ((5, want), (8, want[:want.index(b"\n") + 1])):
        with open(os.path.join(bronze.root, rows[day].csv_key), "rb") as f:
            assert f.read() == data
        assert (rows[day].csv_size, rows[day].csv_md5) == (len(data), hashlib.md5(data).hexdigest())
        assert pq.read_table(os.path.join(bronze.root, rows[day].parquet_key), partitioning=None).num_rows == rows[day].n_records
    names = [f for _, _, fs in os.walk(bronze.root) for f in fs]
    assert not [n for n in names if n.startswith(".data_consolidated")]


def test_export_refuses_days_with_part_files(spark, bronze):
    C.consolidate_day(spark, bronze, dt.date(2024, 3, 5), load=False)
    with pytest.raises(C.ConsolidationError):
        X.export_day_files(spark, bronze)
    other = tempfile.mkdtemp(prefix="exports-")
    assert X.export_day_files(spark, bronze, [dt.date(2024, 3, 5)], other).count() == 1


def test_merging_days_again_changes_nothing(spark, bronze):
    rows = [("007", "old", None, None, 2024, 3, 1), ("00000009", "newer", None, None, 2024, 3, 9),
            ("kept", None, None, None, 2024, 3, 5), (None, "no id", None, None, 2024, 3, 5)]
    location = f"{bronze.root}/_current"
    MG.start_current(spark.createDataFrame(rows, MG.TABLE_SCHEMA), location)
    days = [dt.date(2024, 3, d) for d in (5, 6, 7)]
    table, report = MG.merge_bronze_days(spark, bronze, location, days)
    assert {r.day.day: r.status for r in report.collect()} == {5: "merged", 6: "bad_file", 7: "no_files"}
    want = [("007", " spaced ", '{"k": "a,b"}', "multi\nline", 2024, 3, 5), rows[1], rows[2]]
    assert _rows(table) == sorted(want, key=repr)
    stored = spark.read.parquet(location).count()
    assert _rows(MG.merge_bronze_days(spark, bronze, location, days)[0]) == sorted(want, key=repr)
    assert spark.read.parquet(location).count() == stored


def test_refresh_carries_uploads_to_the_table(spark, landing, monkeypatch):
    root, ledger = landing
    _put(root, "data/2024/03/10/earlier_1/data.csv", b"record_id\n5\n")
    _put(root, "uploads/b [2]/data.csv", b"record_id\nb\n")
    _put(root, "uploads/d/data.csv", b"record_id\nd\n")
    _put(root, "uploads/x/y/data.csv", b"record_id\nx\n")
    name = f"t{os.path.basename(root).replace('-', '_')}.data_consolidated"
    lake = C.Lake(root=root, table=name, table_location=f"{root}/_table")
    old = [("gone", None, None, None, 2024, 3, 10), ("stays", None, None, None, 2024, 3, 9)]
    C.TB.ensure_table(spark, name, lake.table_location)
    C.TB.insert_by_name(spark, name, spark.createDataFrame(old, MG.TABLE_SCHEMA))
    devices = spark.createDataFrame([("s1",)], "serial string")
    refresh = lambda: RF.refresh_lake(spark, lake, ledger, f"{root}/_runs", f"{root}/_state", devices)

    # The first call stops after the batches were moved.
    with monkeypatch.context() as m:
        m.setattr(C, "backfill_days_list", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh()
    want = ["1", "5", "b", "d", "stays", "x"]
    assert sorted(r.record_id for r in refresh().collect()) == want
    assert {r.status for r in RF.refreshed_days(spark, f"{root}/_state").collect()} == {"replaced"}
    assert {r.record_id for r in RF.lake_history(spark, f"{root}/_state").collect()} == {"gone", *want}
    tests = spark.read.parquet(f"{root}/_state/tests").count()
    assert tests == 5
    assert sorted(r.record_id for r in refresh().collect()) == want
    assert spark.read.parquet(f"{root}/_state/tests").count() == tests


def test_a_day_is_exported_from_several_sorted_pieces(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    names = ["csv_key", "row_number", "line", *X.RECORD_COLUMNS]
    # Made-up records of two days; the second piece holds the end of one and the start of the other.
    pieces = {"p0": [("a.csv", None, "h\n"), ("a.csv", 1, "1\n")], "p1": [("a.csv", 2, "2\n"), ("b.csv", None, "h\n")]}
    for name, rows in pieces.items():
        columns = [list(c) for c in zip(*rows)] + [[None] * len(rows)] * len(X.RECORD_COLUMNS)
        kinds = [pa.string(), pa.int64()] + [pa.string()] * (len(names) - 2)
        pq.write_table(pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names), tmp_path / name)
    days = pa.RecordBatch.from_pydict({"csv_key": ["a.csv", "b.csv"],
                                       "parquet_key": ["a.parquet", "b.parquet"], "names": [["p0", "p1"], ["p1"]]})
    done = [b.to_pylist()[0] for b in X._write_days(str(tmp_path / "out"), str(tmp_path))(iter([days]))]
    assert [(d["csv_key"], d["n_records"]) for d in done] == [("a.csv", 2), ("b.csv", 0)]
    assert (tmp_path / "out/a.csv").read_text() == "h\n1\n2\n"
    assert (tmp_path / "out/b.csv").read_text() == "h\n"
