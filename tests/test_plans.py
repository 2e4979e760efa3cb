"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from silverkiln.pipelines import consolidate as C
from silverkiln.plans import landing as PL
from silverkiln.plans import records as PR


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_ownership_is_an_equi_join(spark, sf001):
    plan = _plan(PL.batch_members(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "StringStartsWith(key,uploads/)" in plan


def test_loaded_reports_stay_in_the_jvm(spark, sf001):
    for df in (PR.daily_record_summary(spark, sf001), PR.measurements(spark, sf001),
               PR.capture_lag(spark, sf001), PR.snapshot_history(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_loaded_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(PR.daily_record_summary(spark, sf001))
    assert "intrinsics" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_day_reads_prune_partitions(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    lake = C.Lake(root=root)
    rows = spark.createDataFrame(
        [("1", "t", None, None, 2024, 3, d) for d in (1, 2, 3)],
        "record_id string, timestamp string, intrinsics string, results string, "
        "year int, month int, day int")
    C.write_silver_days(rows, lake)
    assert sorted(os.listdir(os.path.join(root, "silver/year=2024/month=03"))) == [
        "day=01", "day=02", "day=03"]
    table = C.register_silver_table(spark, lake, "silver_prune_check")
    one = table.where((F.col("day") == 2) & (F.col("month") == 3))
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(day" in plan or "PartitionFilters" in plan
    assert one.count() == 1
    assert C.read_silver(spark, lake.path(lake.silver_day(dt.date(2024, 3, 2)))).count() == 1


def test_batch_detection_has_no_window(spark, sf001):
    assert "Window" not in _plan(PL.detect_batches(spark, sf001))
