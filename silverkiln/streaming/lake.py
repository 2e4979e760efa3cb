"""Continuous ingest and consolidation, driven by arrival feeds.

A feed of object arrivals (bucket notifications, or the listing of new
objects) is only the trigger: every micro-batch runs the batch job on the
lake itself, which lists exactly what is there. Spark's file sources would
miss zero-byte files and names starting with '_' or '.', so they are never
used to see the objects themselves. Both jobs are safe to replay:

- ingest keys every batch by its run key in the ledger and writes to
  destinations derived from the batch, so a replayed micro-batch or a restart
  moves nothing twice;
- consolidation recomputes every day touched by the micro-batch in full and
  replaces that day's partition, so a late file makes the day complete and a
  replay cannot double it. Local days are calendar days in the lake's zone
  (23 to 25 hours), taken from the bronze path, never fixed 24-hour windows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.config import DAY_COLUMNS, DEFAULT, RECORD_COLUMNS
from silverkiln.functions import paths as P
from silverkiln.pipelines import consolidate as C
from silverkiln.pipelines import ingest as I
from silverkiln.streaming.sources import feed, run

ARRIVAL_SCHEMA = "key string, size bigint, last_modified timestamp"


def run_stream_ingest(spark: SparkSession, root: str, arrivals: str, checkpoint: str,
                      ledger_path: str, runs_path: str, trigger: str | None = None,
                      cap: int = DEFAULT.batch_cap, least_gap: float = 3.0,
                      files_per_trigger: int = 1):
    """Ingest ready landing batches whenever arrivals are signalled.

    Files that arrive after their batch was moved follow it to its bronze
    folder. Polls start at least `least_gap` seconds apart. Arrivals that the
    last poll has listed already need no other. With the default
    trigger the query drains the arrivals available now and stops; with a
    processing-time trigger it runs until stopped.
    """
    last, listed = -least_gap, None

    def poll(df: DataFrame, batch_id: int) -> None:
        nonlocal last, listed
        # An upload that replaced a listed one has another time.
        if listed is not None and df.join(listed.hint("merge"), ["key", "last_modified"], "left_anti").isEmpty():
            return
        time.sleep(max(0.0, last + least_gap - time.monotonic()))
        last, listed = time.monotonic(), None
        listed = I.ingest_listed(df.sparkSession, root, ledger_path, runs_path, cap, late_members=True)

    return run(feed(spark, arrivals, ARRIVAL_SCHEMA, files_per_trigger).writeStream.foreachBatch(poll)
               .option("checkpointLocation", checkpoint), trigger)


def _consolidate_touched(keys: DataFrame, batch_id: int, lake: C.Lake, report_path: str) -> None:
    """Rebuild every bronze day a micro-batch's keys touch and log the outcome."""
    config = lake.config
    days = [r[0] for r in
            keys.where(F.col("key").startswith(config.bronze) & P.is_data_file("key", config))
            .select(P.bronze_day_of_key("key", config).alias("d")).where("d IS NOT NULL")
            .distinct().collect()]
    if not days:
        return
    _, report = C.backfill_days_list(keys.sparkSession, lake, sorted(days))
    report.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{report_path.rstrip('/')}/batch_id={batch_id}")


def run_stream_consolidate(spark: SparkSession, lake: C.Lake, arrivals: str, checkpoint: str,
                           report_path: str, trigger: str | None = None,
                           files_per_trigger: int = 1):
    """Recompute and replace every bronze day that receives a data file.

    Days with a fatal file are left unwritten; every micro-batch appends its
    per-day outcome (replaced, no_files or bad_file) to `report_path`. More
    `files_per_trigger` rebuild a busy day less often.
    """
    def per_batch(df: DataFrame, batch_id: int) -> None:
        _consolidate_touched(df, batch_id, lake, report_path)

    return run(feed(spark, arrivals, ARRIVAL_SCHEMA, files_per_trigger).writeStream.foreachBatch(per_batch)
               .option("checkpointLocation", checkpoint), trigger)


def run_consolidate_after_ingest(spark: SparkSession, lake: C.Lake, runs_path: str,
                                 checkpoint: str, report_path: str,
                                 trigger: str | None = None):
    """Consolidate the bronze days each finished ingest run moved data into.

    The feed is the per-object results the ingest runs store under
    `runs_path/<run>/result`; every new run's moved destinations mark their
    days for a full rebuild, so landing-to-table runs without a schedule.
    """
    results = (spark.readStream.schema(I.RESULT_SCHEMA)
               .option("maxFileAge", "36500d")
               .parquet(f"{runs_path.rstrip('/')}/*/result"))
    moved = results.where(F.col("status") == "moved").select(F.col("dest_key").alias("key"))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _consolidate_touched(df, batch_id, lake, report_path)

    return run(moved.writeStream.foreachBatch(per_batch)
               .option("checkpointLocation", checkpoint), trigger)


def written_days(spark: SparkSession, lake: C.Lake, report_path: str) -> DataFrame:
    """Table rows of every day the stream replaced."""
    report = spark.read.parquet(report_path)
    last = (report.groupBy("day").agg(F.max_by("status", "batch_id").alias("status"))
            .where(F.col("status") == "replaced").select("day"))
    table = spark.table(lake.table)
    keys = last.select(F.year("day").alias("year"), F.month("day").alias("month"),
                       F.dayofmonth("day").alias("day"))
    return (table.join(keys, ["year", "month", "day"], "left_semi")
            .select(*RECORD_COLUMNS, *DAY_COLUMNS))
