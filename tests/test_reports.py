"""Reports without a SQL statement, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest

from compare import data_root
from pyspark.sql import functions as F

from silverkiln.operators import landing as L
from silverkiln.plans import landing as PL
from silverkiln.plans import records as PR


def _number(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def _calibration(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, dict) or not isinstance(v.get("serial"), str):
        return None
    dist = v.get("dist")
    if not (isinstance(dist, list) and all(_number(x) is not None for x in dist)):
        dist = None
    ints = [v.get(k) if isinstance(v.get(k), int) and not isinstance(v.get(k), bool) else None
            for k in ("width", "height")]
    return (v["serial"], *[_number(v.get(k)) for k in ("fx", "fy", "cx", "cy")],
            tuple(float(x) for x in dist) if dist is not None else None, *ints)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_versions_match_python(spark, folder):
    tables = os.path.join(data_root(), folder)
    df = pd.read_parquet(os.path.join(tables, "data_consolidated.parquet"))
    want = {}
    for text, y, m, d in zip(df["intrinsics"], df["year"], df["month"], df["day"]):
        c = _calibration(text)
        if c is None:
            continue
        day = dt.date(int(y), int(m), int(d))
        n, lo, hi = want.get(c, (0, day, day))
        want[c] = (n + 1, min(lo, day), max(hi, day))
    got = {}
    for r in PR.calibration_versions(spark, tables).collect():
        key = (r.serial, r.fx, r.fy, r.cx, r.cy,
               tuple(r.dist) if r.dist is not None else None, r.width, r.height)
        got[key] = (r.n_rows, r.first_day, r.last_day)
    assert got == want
    changes = PR.calibration_changes(spark, tables).collect()
    assert len(changes) == len(want)
    firsts = [r for r in changes if r.version == 1]
    assert all(r.prev_fx is None and r.delta_fx is None for r in firsts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_reports_within_bounds(spark, folder):
    tables = os.path.join(data_root(), folder)
    df = pd.read_parquet(os.path.join(tables, "data_consolidated.parquet"))
    exact = df.dropna(subset=["record_id"]).groupby(["year", "month", "day"])["record_id"].nunique()
    for r in PR.approx_distinct_ids(spark, tables).collect():
        e = exact.get((r.year, r.month, r.day), 0)
        assert abs(r.est_distinct_ids - e) <= 0.05 * e and (r.est_distinct_ids == 0) == (e == 0)

    inv = pd.read_parquet(os.path.join(tables, "bucket_inventory.parquet"))
    inv = inv[~inv["key"].str.endswith("/")]
    last = inv["key"].str.split("/").str[-1]
    inv = inv.assign(zone=inv["key"].str.split("/").str[0],
                     ext=[s.rsplit(".", 1)[1].lower() if "." in s else "" for s in last])
    for r in PL.approx_object_size_quantiles(spark, tables).collect():
        sizes = sorted(inv[(inv.zone == r.zone) & (inv.ext == r.ext)]["size"])
        assert r.n == len(sizes)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            below = sum(1 for s in sizes if s < v)
            at_or_below = sum(1 for s in sizes if s <= v)
            assert v in sizes
            assert below <= (q + 0.01) * len(sizes) and at_or_below >= (q - 0.01) * len(sizes)


def test_top_serials_and_fat_quantiles_are_consistent(spark, sf001):
    top = PR.approx_top_serials(spark, sf001).collect()
    counts = (PR.device_daily_measures(spark, sf001).groupBy("serial")
              .agg(F.sum("n_rows").alias("n")).collect())
    exact = sorted(((r.n, r.serial) for r in counts), key=lambda t: (-t[0], t[1]))
    assert [(r.est_rows, r.serial) for r in top] == exact[:10]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in PR.approx_fat_depth_quantiles(spark, sf001).collect():
        assert r.n > 0 and r.p50 <= r.p90 <= r.p99 and not math.isnan(r.p50)


def test_limit_batches_cap_counts_every_marker(spark):
    T = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
    keys = ["uploads/a/intrinsics.json", "uploads/a/sub/intrinsics.json",
            "uploads/b/INTRINSICS.JSON", "uploads/b/intrinsics.json", "uploads/c/intrinsics.json",
            "uploads/d/intrinsics.json", "uploads/intrinsics.json"]
    manifest = spark.createDataFrame([(k, 1, T) for k in keys],
                                     "key string, size long, last_modified timestamp")
    ledger = spark.createDataFrame([("ingest_job", "ingest_uploads/c/")],
                                   "job_name string, run_key string")
    batches = L.detect_batches(manifest)
    got = {r.run_key: (r.position, r.marker_key) for r in
           L.limit_batches(manifest, batches, ledger, cap=4).collect()}
    assert got == {"ingest_uploads/a/": (1, "uploads/a/intrinsics.json"),
                   "ingest_uploads/b/": (3, "uploads/b/INTRINSICS.JSON")}
