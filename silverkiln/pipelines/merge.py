"""Keep a stored table of current records up to date, one bronze day at a time.

The table is a Parquet folder to which every merge appends only the rows that
are new or outrank the stored ones; reading it takes the best row of each key.
A merge that was stopped or is repeated therefore changes no result, and no
merge rewrites what is stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.config import DAY_COLUMNS, RECORD_COLUMNS
from silverkiln.operators import history as H
from silverkiln.pipelines import consolidate as C
from silverkiln.pipelines.tables import TABLE_SCHEMA


def start_current(rows: DataFrame, location: str) -> None:
    """Create the table at a new `location` from loaded rows or from another such table."""
    H.merge_days(None, rows).write.parquet(location)


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """The table: one row per record id, with the day it came from."""
    return H.merge_days(None, spark.read.schema(TABLE_SCHEMA).parquet(location))


def merge_rows(spark: SparkSession, location: str, rows: DataFrame) -> None:
    """Insert new record ids and update those for which `rows` has a higher-ranking row."""
    best = H.merge_days(None, rows)
    known = (read_current(spark, location).join(best.select("record_id"), "record_id", "left_semi")
             .select(*RECORD_COLUMNS, *DAY_COLUMNS))
    H.missing_rows(H.merge_days(known, best), known).write.mode("append").parquet(location)


def merge_bronze_days(spark: SparkSession, lake: C.Lake, location: str,
                      days: list[_dt.date]) -> tuple[DataFrame, DataFrame]:
    """Merge each of the given bronze days by itself.

    Returns the table and a report (day, status): merged, no_files or bad_file.
    A day that can't be consolidated changes nothing and stops no other.
    """
    files = C.day_files(spark, lake, days)
    parsed = C.parsed_days(spark, lake, files)
    status = C.day_status(files, parsed, days).checkpoint()
    for row in status.where(F.col("status") == "ok").orderBy("day").collect():
        merge_rows(spark, location, C.conformed(parsed.where(F.col("day") == row["day"])))
    merged = F.when(F.col("status") == "ok", "merged").otherwise(F.col("status"))
    return read_current(spark, location), status.select("day", merged.alias("status"))
