"""From upload to tested table in one job: ingest, rebuild the days reached, test, keep history.

Under `state` the job keeps `days` (which batch led to the rebuild of which day,
and how that ended), `tests` (results of the data tests after each load) and
`history` (every row version ever loaded). A batch enters `days` last, so the
next call repeats what a stopped one left undone; each step can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.config import DAY_COLUMNS, RECORD_COLUMNS
from silverkiln.operators import history as H
from silverkiln.operators.quality import data_tests
from silverkiln.pipelines import consolidate as C
from silverkiln.pipelines import ingest as I
from silverkiln.pipelines import tables as TB

DAYS_SCHEMA = "run_key string, day date, status string"


def refreshed_days(spark: SparkSession, state: str) -> DataFrame:
    """Batches and the days rebuilt for them: replaced, no_files or bad_file."""
    if not I.is_stored(f"{state}/days"):
        return spark.createDataFrame([], DAYS_SCHEMA)
    return spark.read.schema(DAYS_SCHEMA).parquet(f"{state}/days")


def lake_history(spark: SparkSession, state: str) -> DataFrame:
    """Type-2 history of all versions loaded so far, replaced ones included."""
    return H.snapshot_history(spark.read.schema(TB.TABLE_SCHEMA).parquet(f"{state}/history"))


def _versions(rows: DataFrame) -> DataFrame:
    return rows.select(*RECORD_COLUMNS, *DAY_COLUMNS).distinct()


def refresh_lake(spark: SparkSession, lake: C.Lake, ledger_path: str, runs_path: str, state: str,
                 devices: DataFrame) -> DataFrame:
    """Move new batches to bronze and rebuild every day they reach; returns the whole table.

    A day is rebuilt from all data files in its bronze folder and replaces its
    partition. A day that can't be consolidated keeps its old rows;
    `refreshed_days` tells why. Without new batches nothing changes.
    """
    state = state.rstrip("/")
    TB.ensure_table(spark, lake.table, lake.table_location, lake.config.table_provider)
    moved = (I.ingest(spark, lake.root, ledger_path, runs_path, config=lake.config)
             .where(F.col("status") == "moved").select("run_key", F.col("bronze_day").alias("day")).distinct())
    reached = moved.join(refreshed_days(spark, state), "run_key", "left_anti").checkpoint()
    days = sorted(r["day"] for r in reached.select("day").distinct().collect())
    if not days:
        return spark.table(lake.table)

    history = f"{state}/history"
    if not I.is_stored(history):
        _versions(spark.table(lake.table)).write.mode("append").parquet(history)
    table, report = C.backfill_days_list(spark, lake, days)
    rebuilt = F.make_date(*DAY_COLUMNS).isin(days)
    known = spark.read.schema(TB.TABLE_SCHEMA).parquet(history).where(rebuilt)
    H.missing_rows(_versions(table.where(rebuilt)), known).write.mode("append").parquet(history)
    (data_tests(table, devices).withColumn("tested_at", F.current_timestamp())
     .write.mode("append").parquet(f"{state}/tests"))
    reached.join(report, "day").select("run_key", "day", "status").write.mode("append").parquet(f"{state}/days")
    return table
