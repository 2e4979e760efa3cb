"""Publish consolidated days as single files with fixed names.

Spark writes folders of part files, which tools that fetch a file by its name
can't use. Here Spark sorts the records of all days in pieces, and one task a day
streams the day's pieces into one CSV and one Parquet file, so no task holds a
day. Both files get their names only once they are whole.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.config import RECORD_COLUMNS
from silverkiln.functions import paths as P
from silverkiln.operators import records as RC
from silverkiln.pipelines import consolidate as C
from silverkiln.session import scratch_path, ship_to_executors
from silverkiln.sources import filesystem as FS

_RECORDS = pa.schema([(c, pa.string()) for c in RECORD_COLUMNS])
_EXPORT = "csv_key string, parquet_key string, n_records bigint, csv_size bigint, csv_md5 string"
_ROWS_AT_ONCE = 10_000


def csv_line(columns=RECORD_COLUMNS) -> Column:
    """A record as a line of CSV: nulls are empty, and only fields that need quotes have them."""
    def field(name: str) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(F.col(name).rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(name, F.lit("")))

    return F.concat(F.concat_ws(",", *[field(c) for c in columns]), F.lit("\n"))


class _DayFiles:
    """The two files of a day, hidden under temporary names until they are published."""

    def __init__(self, fs, base: str, csv_key: str, parquet_key: str):
        self.fs, self.keys = fs, (csv_key, parquet_key)
        self.final = [f"{base}/{k}" for k in self.keys]
        self.hidden = []
        for path in self.final:
            folder, name = path.rsplit("/", 1)
            fs.create_dir(folder, recursive=True)
            self.hidden.append(f"{folder}/.{name}-{uuid.uuid4().hex}")
        self.csv = fs.open_output_stream(self.hidden[0])
        self.parquet = pq.ParquetWriter(self.hidden[1], _RECORDS, filesystem=fs, compression="snappy")
        self.md5, self.size, self.n = hashlib.md5(), 0, 0

    def add(self, rows: pa.RecordBatch) -> None:
        data = "".join(rows.column("line").to_pylist()).encode()
        self.csv.write(data)
        self.md5.update(data)
        self.size += len(data)
        records = rows.filter(rows.column("row_number").is_valid()).select(_RECORDS.names)
        if len(records):
            self.parquet.write_batch(records.cast(_RECORDS))
            self.n += len(records)

    def publish(self) -> pa.RecordBatch:
        self.csv.close()
        self.parquet.close()
        for hidden, final in zip(self.hidden, self.final):
            self.fs.move(hidden, final)
        return pa.RecordBatch.from_pydict({
            "csv_key": [self.keys[0]], "parquet_key": [self.keys[1]], "n_records": [self.n],
            "csv_size": [self.size], "csv_md5": [self.md5.hexdigest()]})

    def discard(self) -> None:
        from pyarrow import fs as pafs

        self.csv.close()
        self.parquet.close()
        for hidden in self.hidden:
            if self.fs.get_file_info(hidden).type == pafs.FileType.File:
                self.fs.delete_file(hidden)


def _write_days(root: str, pieces: str):
    """Arrow task over days and the names of their sorted pieces in the folder `pieces`: writes
    each day's files, one result row per day."""
    def write(batches):
        fs, base = FS.filesystem(root)
        stored_fs, folder = FS.filesystem(pieces)
        for batch in batches:
            for csv_key, parquet_key, names in zip(*(c.to_pylist() for c in batch.columns)):
                day = _DayFiles(fs, base, csv_key, parquet_key)
                try:
                    for name in names:
                        with stored_fs.open_input_file(f"{folder}/{name}") as piece:
                            for rows in pq.ParquetFile(piece).iter_batches(_ROWS_AT_ONCE):
                                day.add(rows.filter(pc.equal(rows.column("csv_key"), csv_key)))
                    done = day.publish()
                except BaseException:
                    day.discard()
                    raise
                yield done
    return write


def _refuse_part_files(spark: SparkSession, lake: C.Lake, days: list[_dt.date], target: str) -> None:
    """Named files next to part files of the same day would be read twice."""
    config = lake.config
    folders = [f for d in days for f in (lake.silver_day(d), f"{lake.bronze_day(d)}{config.consolidated_dir}/")]
    other_parquet = F.col("key").endswith(".parquet") & (P.basename("key") != config.silver_file_name)
    parts = FS.list_objects(spark, target, folders).where(
        (other_parquet | F.col("key").contains(f"/{config.consolidated_name}/"))
        & ~P.basename("key").startswith(".")).select("key").first()
    if parts:
        raise C.ConsolidationError(f"{parts['key']} is part of a folder export; choose another target")


def export_day_files(spark: SparkSession, lake: C.Lake, days: list[_dt.date] | None = None,
                     target: str | None = None) -> DataFrame:
    """Write one CSV and one Parquet file per bronze day, each replacing an older one.

    Records stand in the order of their files' keys, then of their place in the
    file. `days` defaults to all days with data files, `target` to the lake's
    root. A day with a fatal file is absent from the result and keeps its old
    files. Days whose folders hold the part files of `consolidate_day` are
    refused. Returns day, csv_key, parquet_key, n_records, csv_size, csv_md5.
    """
    ship_to_executors(spark)
    config, target = lake.config, target or lake.root
    if days is None:
        files = RC.select_day_files(FS.list_objects(spark, lake.root, config.bronze), config)
    else:
        files = C.day_files(spark, lake, days)
    parsed = C.parsed_days(spark, lake, files)
    good = (parsed.groupBy("day").agg(F.max(RC.fatal_flag()).alias("fatal"))
            .where(~F.col("fatal")).select("day").checkpoint())
    days = [r["day"] for r in good.collect()]
    _refuse_part_files(spark, lake, days, target)

    records = RC.conform(RC.record_fields(parsed, extra=("day",)), extra=("day",)).join(
        good, "day", "left_semi").withColumn("line", csv_line())
    # The header is each day's first row, so that a day without records has files as well.
    header = good.withColumn("line", F.lit(",".join(RECORD_COLUMNS) + "\n"))
    csv_key = F.concat(P.bronze_day_prefix("day", config),
                       F.lit(f"{config.consolidated_dir}/{config.consolidated_name}"))
    parquet_key = F.concat(P.silver_day_prefix("day", config), F.lit(config.silver_file_name))
    rows = (records.unionByName(header, allowMissingColumns=True)
            .select(csv_key.alias("csv_key"), parquet_key.alias("parquet_key"), "key", "row_number",
                    "line", *RECORD_COLUMNS)
            .repartitionByRange("csv_key", "key", "row_number").sortWithinPartitions("csv_key", "key", "row_number"))
    pieces = scratch_path(spark, "sorted-days")
    rows.write.parquet(pieces)
    first = F.struct(F.min(F.struct("key", "row_number")).alias("first"), F.col("name"))
    named = (spark.read.schema(rows.schema).parquet(pieces)
             .select("csv_key", "parquet_key", "key", "row_number", F.col("_metadata.file_name").alias("name"))
             .groupBy("csv_key", "parquet_key", "name").agg(first.alias("piece"))
             .groupBy("csv_key", "parquet_key").agg(F.array_sort(F.collect_list("piece")).getField("name").alias("names")))
    # Stored, so that reading the result doesn't write the files again.
    done = (named.repartitionByRange(max(1, len(days)), "csv_key")
            .mapInArrow(_write_days(target, pieces), _EXPORT).checkpoint())
    return done.select(P.bronze_day_of_key("csv_key", config).alias("day"), "*")
