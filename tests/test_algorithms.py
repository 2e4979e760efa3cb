"""Graph, session and history operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from silverkiln.operators import graph as G
from silverkiln.operators import history as H
from silverkiln.operators.sessions import sessionize


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 119)]  # a long chain
    got = {r.node: r.component for r in
           G.connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    want = _union_find({n for e in edges for n in e}, edges)
    assert got == {n: c for n, c in want.items() if n in got}
    assert set(got) == {n for e in edges for n in e if e[0] != e[1]} | {
        n for e in edges if e[0] == e[1] for n in e if n in got}


def test_reupload_clusters_skip_placeholder_ids(spark):
    rows = [("f1", "001"), ("f2", "001"), ("f2", "002"), ("f3", "002"), ("f4", "00000000"),
            ("f5", "00000000"), ("f6", None), ("f7", "009")]
    df = spark.createDataFrame(rows, "key string, record_id string")
    got = {r.key: (r.cluster_id, r.cluster_size) for r in G.reupload_clusters(df).collect()}
    assert got == {"f1": ("f1", 3), "f2": ("f1", 3), "f3": ("f1", 3)}


def test_replacement_chains(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 4), (6, 7), (7, 6), (8, 6)]
    df = spark.createDataFrame(rows, "device_id long, replaces_device_id long")
    got = {r.device_id: (r.root_device_id, r.chain_length, r.broken)
           for r in G.replacement_chains(df).collect()}
    assert got == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (4, 0, True),
                   5: (4, 1, True), 6: (None, None, True), 7: (None, None, True),
                   8: (None, None, True)}


def _naive_sessions(events, gap_s):
    out = []
    by_key = {}
    for k, t, w in sorted(events):
        by_key.setdefault(k, []).append((t, w))
    for k, evs in by_key.items():
        cur = None
        for t, w in evs:
            if cur is None or (t - cur[1]).total_seconds() > gap_s:
                if cur:
                    out.append((k, *cur))
                cur = [t, t, 0, 0]
            cur[1] = t
            cur[2] += 1
            cur[3] += w
        out.append((k, *cur))
    return sorted((k, s, e, n, w) for k, s, e, n, w in out)


def test_sessionize_matches_naive_scan(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    events = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 7}"
        events.append((key, base + dt.timedelta(seconds=rnd.randint(0, 86_400)), rnd.randint(0, 9)))
    # exactly ten minutes apart continues a session; one microsecond more splits it
    events += [("edge", base, 1), ("edge", base + dt.timedelta(minutes=10), 1),
               ("edge", base + dt.timedelta(minutes=20, microseconds=1), 1)]
    df = spark.createDataFrame(events, "k string, t timestamp, w long")
    got = sorted((r.k, r.session_start, r.session_end, r.n_objects, r.total_bytes)
                 for r in sessionize(df, "k", "t", 600, "w", bucket_seconds=1800).collect())
    def utc(t):
        # collect() renders instants as naive datetimes in the Python process zone.
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    want = [(k, s.replace(tzinfo=None), e.replace(tzinfo=None), n, w)
            for k, s, e, n, w in _naive_sessions(events, 600)]
    got = sorted((k, utc(s), utc(e), n, w) for k, s, e, n, w in got)
    assert got == want
    edge = [g for g in got if g[0] == "edge"]
    assert [g[3] for g in edge] == [2, 1]


def _loaded(spark, rows):
    return spark.createDataFrame(rows, "record_id string, timestamp string, intrinsics string, "
                                       "results string, year int, month int, day int")


def test_merge_days_folds_in_any_grouping_and_is_idempotent(spark):
    rows = [("a", "t1", "i", "r", 2024, 1, 1), ("a", "t2", "i", None, 2024, 1, 2),
            ("a", "t0", "i", "r", 2024, 1, 2), ("b", None, None, None, 2024, 1, 1),
            (None, "x", "y", "z", 2024, 1, 3), ("00000000", "p", None, None, 2024, 1, 3)]
    df = _loaded(spark, rows)
    whole = sorted(map(tuple, H.merge_days(None, df).collect()))
    day1 = df.where(F.col("day") == 1)
    step = H.merge_days(H.merge_days(None, day1), df.where(F.col("day") >= 2))
    again = H.merge_days(step, df.where(F.col("day") == 2))
    assert sorted(map(tuple, step.collect())) == whole
    assert sorted(map(tuple, again.collect())) == whole
    assert ("a", "t2", "i", None, 2024, 1, 2) in whole


def test_history_extends_like_a_full_rebuild(spark):
    rows = [("a", "t1", "i", "r", 2024, 1, 1), ("a", "t2", "i", "r", 2024, 1, 2),
            ("a", "t1", "i", "r", 2024, 1, 3), ("b", None, None, None, 2024, 1, 1),
            ("b", None, None, None, 2024, 1, 2), ("c", "x", None, None, 2024, 1, 3)]
    df = _loaded(spark, rows)
    full = sorted(map(tuple, H.snapshot_history(df).collect()))
    part = H.snapshot_history(df.where(F.col("day") <= 2))
    extended = H.extend_history(part, df.where(F.col("day") >= 2))
    assert sorted(map(tuple, extended.collect())) == full
    a = {(r[1], r[4], r[5]) for r in full if r[0] == "a"}
    assert a == {("t1", dt.date(2024, 1, 1), dt.date(2024, 1, 2)),
                 ("t2", dt.date(2024, 1, 2), None)}
