"""Verified moves: digests, corrupted copies, later checks of bronze, and files that come after their batch."""

import hashlib
import os

from pyarrow import fs as pafs

from silverkiln.pipelines import ingest, proof
from silverkiln.sources import filesystem
from test_pipelines import LANDING, _put, landing


class CorruptingStore(pafs.LocalFileSystem):
    """Copies the right number of bytes, but changes the first one."""

    def copy_file(self, source, target):
        with open(source, "rb") as f:
            data = f.read()
        with open(target, "wb") as f:
            f.write(bytes([data[0] ^ 1]) + data[1:])


def test_a_copy_with_other_bytes_fails(tmp_path):
    (tmp_path / "a").write_bytes(b"same length")
    source, target = str(tmp_path / "a"), str(tmp_path / "to" / "b")
    status = filesystem.copy_one(CorruptingStore(), source, target, verify=True)
    assert not status["ok"] and status["n_bytes"] == 11 and status["source_md5"] != status["dest_md5"]
    # The changed copy is left as it is where nothing may be overwritten, and replaced otherwise.
    assert not filesystem.copy_one(pafs.LocalFileSystem(), source, target, verify=True, keep_existing=True)["ok"]
    assert filesystem.copy_one(pafs.LocalFileSystem(), source, target, verify=True)["ok"]
    assert filesystem.copy_one(pafs.LocalFileSystem(), str(tmp_path / "none"), target, verify=True)["dest_md5"] is None


def test_verified_moves_and_later_checks(spark, landing, monkeypatch):
    root, ledger = landing
    runs = f"{root}/_runs"
    monkeypatch.setattr(ingest, "free_uids", lambda *_: None)
    batches = ingest.L.detect_batches(filesystem.list_objects(spark, root, "uploads/"))
    plan = {r.key: r.dest_key for r in ingest.L.plan_moves(filesystem.list_objects(spark, root, "uploads/"), batches).collect()}
    os.makedirs(os.path.join(root, plan["uploads/d/data.csv"]))

    moves = {r.source_key: r for r in proof.verified_ingest(spark, root, ledger, runs).collect()}
    released = {r.key for r in ingest.released_originals(spark, root, runs).collect()}
    md5 = lambda key: hashlib.md5(LANDING[key]).hexdigest()
    for key, r in moves.items():
        blocked = key == "uploads/d/data.csv"
        assert (r.n_bytes, r.source_md5, r.dest_md5) == (len(LANDING[key]), md5(key), None if blocked else md5(key))
        assert r.status == ("failed" if key.startswith("uploads/d/") else "moved")
        assert (key in released) == (r.status == "moved")
    assert len(moves) == 16 and proof.check_bronze(spark, root, runs).count() == 0

    _put(root, moves["uploads/a/data.csv"].dest_key, b"Record_id,timestamp\n1,t\n")
    os.remove(os.path.join(root, moves["uploads/a/_x"].dest_key))
    assert {(r.dest_key, r.problem) for r in proof.check_bronze(spark, root, runs).collect()} == {
        (moves["uploads/a/data.csv"].dest_key, "changed"), (moves["uploads/a/_x"].dest_key, "missing")}


def test_stragglers_follow_their_batch(spark, landing):
    root, ledger = landing
    runs = f"{root}/_runs"
    home = {r.source_key: r.dest_key for r in ingest.ingest(spark, root, ledger, runs).collect()}["uploads/a/intrinsics.json"]
    home = home.removesuffix("intrinsics.json")
    late = {"uploads/a/sub/data.csv": b"late\n", "uploads/a/sub/intrinsics.json": b"{}", "uploads/a/taken": b"new"}
    for key, data in (late | {"uploads/e/more": b"not moved yet", "uploads/new/x": b"unfinished"}).items():
        _put(root, key, data)
    _put(root, home + "taken", b"old")

    moves = proof.collect_stragglers(spark, root, runs, ledger)
    assert {(r.source_key, r.dest_key, r.status) for r in moves.collect()} == {
        (k, home + k.removeprefix("uploads/a/"), "failed" if k.endswith("taken") else "moved") for k in late}
    assert [tuple(r)[1:] for r in proof.days_to_rebuild(moves).collect()] == [(1,)]
    left = {k for k in (*late, "uploads/e/more", "uploads/new/x") if os.path.exists(os.path.join(root, k))} - {
        r.key for r in ingest.released_originals(spark, root, runs).collect()}
    assert left == {"uploads/a/taken", "uploads/e/more", "uploads/new/x"}
    with open(os.path.join(root, home + "taken"), "rb") as f:
        assert f.read() == b"old"
    assert [r.status for r in proof.collect_stragglers(spark, root, runs, ledger).collect()] == ["failed"]


def test_late_files_are_copied_by_several_tasks(spark, landing, monkeypatch):
    root, ledger = landing
    runs = f"{root}/_runs"
    ingest.ingest(spark, root, ledger, runs)
    for i in range(20):
        _put(root, f"uploads/a/late/{i}", b"late")
    tasks, copy = [], filesystem.copy_objects
    monkeypatch.setattr(filesystem, "copy_objects", lambda plan, *a, **k: tasks.append(plan.rdd.getNumPartitions()) or copy(plan, *a, **k))
    assert proof.collect_stragglers(spark, root, runs, ledger).where("status = 'moved'").count() == 20 and tasks[0] > 1
