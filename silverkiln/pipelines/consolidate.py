"""Bronze-to-silver-to-table jobs: consolidate one day, append a day's
Parquet to the table, rebuild a range of days.

A day's data files are listed exactly (hidden names and zero-byte files
included), read as texts on executors, parsed against their own headers and
conformed. Before anything is written the job checks that the day has data
files and none is fatal (empty, or a row longer than its header); otherwise
it fails and writes nothing. The parsed records are checkpointed once and
feed all three outputs:

- silver Parquet under `<silver>year=YYYY/month=MM/day=DD/` (zero-padded);
- the day's CSV under `<bronze>YYYY/MM/DD/_consolidated/data_consolidated.csv`
  (a folder of part files), UTF-8 with a header, nulls as empty fields and
  quotes doubled, so every text reads back exactly;
- rows of the day-partitioned table, inserted by column name.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.config import DAY_COLUMNS, DEFAULT, RECORD_COLUMNS, LakeConfig
from silverkiln.functions.time import target_day
from silverkiln.operators import records as RC
from silverkiln.pipelines import tables as TB
from silverkiln.session import ensure_checkpoint_dir
from silverkiln.sources import filesystem as FS

CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


class ConsolidationError(RuntimeError):
    """A day consolidation refuses to write."""


class NoDataFiles(ConsolidationError):
    """The day holds no data file."""


class BadDataFile(ConsolidationError):
    """A data file of the day is empty or has a row longer than its header."""


@dataclass(frozen=True)
class Lake:
    """Where a lake lives: the zone root and the record table."""

    root: str
    table: str = DEFAULT.table_name
    table_location: str | None = None
    config: LakeConfig = DEFAULT

    def path(self, key: str) -> str:
        return f"{self.root.rstrip('/')}/{key}"

    def bronze_day(self, day: _dt.date) -> str:
        return f"{self.config.bronze}{day:%Y/%m/%d}/"

    def silver_day(self, day: _dt.date) -> str:
        return f"{self.config.silver}year={day:%Y}/month={day:%m}/day={day:%d}/"

    def consolidated_csv(self, day: _dt.date) -> str:
        return (f"{self.bronze_day(day)}{self.config.consolidated_dir}/"
                f"{self.config.consolidated_name}")


def _days(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def day_files(spark: SparkSession, lake: Lake, days: list[_dt.date]) -> DataFrame:
    """Data files of the given bronze days: day, key, size, last_modified."""
    manifest = FS.list_objects(spark, lake.root, [lake.bronze_day(d) for d in days])
    return RC.select_day_files(manifest, lake.config).where(F.col("day").isin(days))


def parsed_days(spark: SparkSession, lake: Lake, files: DataFrame) -> DataFrame:
    """Parsed data files with their day: key, day, header, records, fatal flags.

    Checkpointed, so the texts are read and split once for all outputs.
    """
    ensure_checkpoint_dir(spark)
    # Dealt by key, as a listing has one task per day, which would read all texts of that day.
    keys = files.select("key").repartition(4 * spark.sparkContext.defaultParallelism, "key")
    bodies = FS.read_texts(keys, lake.root)
    parsed = RC.parse_bodies(bodies).join(files.select("key", "day"), "key")
    return parsed.checkpoint()


def day_status(files: DataFrame, parsed: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Per requested day: n_files, has_fatal and status ok / no_files / bad_file."""
    spark = files.sparkSession
    wanted = spark.createDataFrame([(d,) for d in days], "day date")
    per_day = (parsed.select("day", RC.fatal_flag().alias("fatal")).groupBy("day")
               .agg(F.count(F.lit(1)).alias("n_files"), F.max("fatal").alias("has_fatal")))
    n = F.coalesce("n_files", F.lit(0))
    return (wanted.join(per_day, "day", "left")
            .select("day", n.alias("n_files"),
                    F.when(n == 0, "no_files").when(F.col("has_fatal"), "bad_file")
                    .otherwise("ok").alias("status")))


def conformed(parsed: DataFrame) -> DataFrame:
    """Conformed rows with the day's integer partition columns."""
    rows = RC.conform(RC.record_fields(parsed, extra=("day",)).where(~F.col("fatal")),
                      extra=("day",))
    return rows.select(*RECORD_COLUMNS, F.year("day").alias("year"),
                       F.month("day").alias("month"), F.dayofmonth("day").alias("day"))


def write_day_csv(rows: DataFrame, lake: Lake, day: _dt.date) -> str:
    """Overwrite the day's consolidated CSV export; returns its path."""
    path = lake.path(lake.consolidated_csv(day))
    rows.select(*RECORD_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_day_parquet(rows: DataFrame, lake: Lake, day: _dt.date) -> str:
    """Overwrite the day's silver Parquet (the four record columns); returns its path."""
    path = lake.path(lake.silver_day(day))
    rows.select(*RECORD_COLUMNS).hint("rebalance").write.mode("overwrite") \
        .option("compression", "snappy").parquet(path)
    return path


def write_silver_days(rows: DataFrame, lake: Lake) -> None:
    """Overwrite the silver folders of every day present in `rows` in one job.

    Partition values are written as zero-padded text ('month=03'), the layout
    of single-day writes, and only the days present are replaced.
    """
    # Rebalance by day: adaptive execution sizes the partitions, so a day gets
    # a few well-sized files, and splits a catch-up day across tasks.
    padded = rows.hint("rebalance", *DAY_COLUMNS).select(
        *RECORD_COLUMNS,
        F.format_string("%04d", "year").alias("year"),
        F.format_string("%02d", "month").alias("month"),
        F.format_string("%02d", "day").alias("day"))
    (padded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy(*DAY_COLUMNS)
     .parquet(lake.path(lake.config.silver.rstrip("/"))))


def _each_day(days: list[_dt.date], job, threads: int = 8) -> None:
    """Run one small Spark job per day, several at a time from driver threads."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(days)))) as pool:
        for f in [pool.submit(job, d) for d in days]:
            f.result()


def read_silver(spark: SparkSession, path: str, day: _dt.date | None = None) -> DataFrame:
    """Rows of a silver day folder, optionally stamped with that day's partition columns."""
    df = spark.read.parquet(path).select(*RECORD_COLUMNS)
    if day is not None:
        df = df.select("*", F.lit(day.year).alias("year"), F.lit(day.month).alias("month"),
                       F.lit(day.day).alias("day"))
    return df


def append_day(spark: SparkSession, lake: Lake, day: _dt.date,
               silver_path: str | None = None) -> DataFrame:
    """Append a day's silver Parquet to the table, stamped with the day.

    Existing rows of the day are kept, so loading a day twice doubles it.
    Fails, leaving the table unchanged, when the Parquet location is missing.
    Returns the whole table.
    """
    path = silver_path or lake.path(lake.silver_day(day))
    fs, base = FS.filesystem(path)
    from pyarrow import fs as pafs

    if not path or fs.get_file_info(base).type == pafs.FileType.NotFound:
        raise ConsolidationError(f"no silver Parquet at {path}")
    TB.ensure_table(spark, lake.table, lake.table_location, lake.config.table_provider)
    TB.insert_by_name(spark, lake.table, read_silver(spark, path, day))
    return spark.table(lake.table)


def consolidate_day(spark: SparkSession, lake: Lake, day: _dt.date | None = None,
                    load: bool = True) -> DataFrame:
    """Consolidate one bronze day into CSV, silver Parquet and table rows.

    `day` defaults to today in the lake's time zone. Raises NoDataFiles or
    BadDataFile, writing nothing, when the day cannot be consolidated. With
    `load`, the rows are appended to the table (a rerun appends them again,
    as an append-only load does; use `backfill_days` to replace a day).
    Returns the day's rows with year, month, day.
    """
    day = day or target_day(offset_days=lake.config.consolidate_offset_days,
                            tz=lake.config.time_zone)
    files = day_files(spark, lake, [day])
    parsed = parsed_days(spark, lake, files)
    status = day_status(files, parsed, [day]).first()["status"]
    if status == "no_files":
        raise NoDataFiles(f"no data file under {lake.bronze_day(day)}")
    if status == "bad_file":
        raise BadDataFile(f"a data file under {lake.bronze_day(day)} is empty or too wide")
    rows = conformed(parsed)
    silver = write_day_parquet(rows, lake, day)
    write_day_csv(read_silver(spark, silver), lake, day)
    if load:
        append_day(spark, lake, day, silver)
    return read_silver(spark, silver, day)


def backfill_days(spark: SparkSession, lake: Lake, start: _dt.date,
                  end: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Rebuild every day from `start` to `end` inclusive; see `backfill_days_list`."""
    return backfill_days_list(spark, lake, _days(start, end))


def backfill_days_list(spark: SparkSession, lake: Lake,
                       days: list[_dt.date]) -> tuple[DataFrame, DataFrame]:
    """Rebuild the given days from bronze and replace just their partitions.

    One listing of the day folders and one parse of all their files; each day
    that succeeds gets new silver Parquet, a new CSV export and exactly its
    rows in the table (a day rebuilt with zero rows is emptied); a failing day
    keeps its old rows. Running it twice gives the same table.
    Returns (the whole table, per-day report with status replaced / no_files /
    bad_file).
    """
    files = day_files(spark, lake, days)
    parsed = parsed_days(spark, lake, files)
    status = day_status(files, parsed, days).checkpoint()
    good = [r["day"] for r in status.where(F.col("status") == "ok").select("day").collect()]
    TB.ensure_table(spark, lake.table, lake.table_location, lake.config.table_provider)
    if good:
        rows = conformed(parsed.where(F.col("day").isin(good))).checkpoint()
        present = {(r[0], r[1], r[2]) for r in rows.select(*DAY_COLUMNS).distinct().collect()}
        write_silver_days(rows, lake)
        for d in good:
            if (d.year, d.month, d.day) not in present:
                write_day_parquet(rows.limit(0), lake, d)
        _each_day(good, lambda d: write_day_csv(
            read_silver(spark, lake.path(lake.silver_day(d))), lake, d))
        TB.overwrite_partitions(spark, lake.table, rows)
        for d in good:
            if (d.year, d.month, d.day) not in present:
                TB.clear_day_partition(spark, lake.table, d.year, d.month, d.day)
    report = status.select(
        "day", F.when(F.col("status") == "ok", "replaced").otherwise(F.col("status"))
        .alias("status"))
    return spark.table(lake.table), report


def backfill_backlog(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Rebuild exactly the bronze days whose data files are newer than their
    consolidated export (or that have none): an incremental backfill that
    also picks up batches landing after their day's scheduled run."""
    manifest = FS.list_objects(spark, lake.root, lake.config.bronze)
    days = [r[0] for r in RC.consolidation_backlog(manifest, lake.config)
            .where("needs_backfill").select("day").collect()]
    return backfill_days_list(spark, lake, sorted(days))


def register_silver_table(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Adopt the lake's silver tree as a partitioned, read-only catalog table."""
    return TB.register_folder(spark, name, lake.path(lake.config.silver.rstrip("/")),
                              lake.config.table_provider)
