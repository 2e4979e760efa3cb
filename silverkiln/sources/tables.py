"""Lake tables stored as Parquet, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder of `<name>.parquet` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket listing: key, size, last_modified, etag, storage_class."""
    return read_table(spark, tables_dir, "bucket_inventory")


def object_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full text of the bucket's CSV objects: key, body."""
    return read_table(spark, tables_dir, "object_bodies")


def object_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket notifications as received."""
    return read_table(spark, tables_dir, "object_events")


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs launched by the scheduler."""
    return read_table(spark, tables_dir, "run_ledger")


def loaded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded, day-partitioned record table."""
    return read_table(spark, tables_dir, "data_consolidated")


def devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera registry."""
    return read_table(spark, tables_dir, "devices")
