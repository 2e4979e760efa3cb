"""Catalog operations: the partitioned record table, views, ad-hoc SQL and
adopting existing folders as tables.

Tables use the `parquet` provider by default (the provider is a parameter).
Plain Parquet tables cannot MERGE or time-travel, so loads use SQL INSERT by
column name and replacements use INSERT OVERWRITE of named partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from silverkiln.config import DAY_COLUMNS, DEFAULT, RECORD_COLUMNS
from silverkiln.session import scratch_path

TABLE_SCHEMA = ", ".join(f"`{c}` STRING" for c in RECORD_COLUMNS) + ", " + ", ".join(
    f"`{c}` INT" for c in DAY_COLUMNS)


def quote_name(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_table(spark: SparkSession, name: str = DEFAULT.table_name, location: str | None = None,
                 provider: str = DEFAULT.table_provider) -> str:
    """Create the namespace and the day-partitioned record table if absent.

    Safe to repeat. Returns the table name.
    """
    parts = name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name('.'.join(parts[:-1]))}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({TABLE_SCHEMA}) USING {provider} "
              f"PARTITIONED BY ({', '.join(DAY_COLUMNS)}){where}")
    return name


def insert_by_name(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows to a table, binding columns by name, not position."""
    view = f"_silverkiln_insert_{abs(hash((name, id(rows))))}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {quote_name(name)} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace exactly the (year, month, day) partitions present in `rows`.

    Uses dynamic partition overwrite for this statement only and restores the
    session setting afterwards; partitions absent from `rows` are untouched.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    view = f"_silverkiln_overwrite_{abs(hash((name, id(rows))))}"
    rows.select(*RECORD_COLUMNS, *DAY_COLUMNS).createOrReplaceTempView(view)
    spark.conf.set(key, "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {quote_name(name)} "
                  f"PARTITION ({', '.join(DAY_COLUMNS)}) SELECT * FROM {view}")
    finally:
        spark.conf.set(key, before)
        spark.catalog.dropTempView(view)


def clear_day_partition(spark: SparkSession, name: str, year: int, month: int, day: int) -> None:
    """Empty one day's partition with a static overwrite by zero rows (dynamic
    overwrite never touches a partition that receives no rows)."""
    empty = ", ".join(f"CAST(NULL AS STRING) AS `{c}`" for c in RECORD_COLUMNS)
    spark.sql(f"INSERT OVERWRITE TABLE {quote_name(name)} "
              f"PARTITION (year={year}, month={month}, day={day}) "
              f"SELECT {empty} FROM (SELECT 1) WHERE false")


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Forget table `name` in the catalog, refusing managed tables.

    Dropping an external table removes only its catalog entry, never files;
    a managed table would take its data with it, so it is left alone.
    """
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
        raise ValueError(f"{name} is a {kind.lower()} table; refusing to replace it")
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


def register_folder(spark: SparkSession, name: str, location: str,
                    provider: str = DEFAULT.table_provider) -> DataFrame:
    """Adopt an existing `year=/month=/day=` folder tree as a partitioned table.

    The files are not copied or rewritten; partition values come from the
    folder names ('month=03' reads as 3) and every existing partition is
    discovered at once. Treat the result as read-only: writes through the
    table would not follow the tree's zero-padded folder names.
    """
    drop_external_table(spark, name)
    spark.sql(f"CREATE TABLE {quote_name(name)} ({TABLE_SCHEMA}) USING {provider} "
              f"PARTITIONED BY ({', '.join(DAY_COLUMNS)}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_files(spark: SparkSession, name: str, location: str, provider: str = DEFAULT.table_provider) -> DataFrame:
    """Make stored files a catalog table with the columns that they hold, creating its namespace if absent."""
    namespace, _, _ = name.rpartition(".")
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}")
    drop_external_table(spark, name)
    spark.sql(f"CREATE TABLE {quote_name(name)} USING {provider} LOCATION '{location}'")
    return spark.table(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str,
                  location: str | None = None, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write `df` to a new folder and make it table `name`; return the table.

    Without a location, a fresh folder under the session's checkpoint folder
    is used. An earlier external table of that name is only forgotten, its
    files stay where they are.
    """
    location = location or scratch_path(spark, name)
    drop_external_table(spark, name)
    df.write.partitionBy(*partition_by).mode("errorifexists").option("path", location).saveAsTable(name)
    return spark.table(name)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names (session views)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run one SQL statement in the Spark dialect, with named parameters."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def publish_views(spark: SparkSession, models: Iterable[tuple[str, str]],
                  temporary: bool = True) -> list[str]:
    """Create or replace one view per (name, SELECT) in the given order, so a
    model may select from the ones before it. Returns the names."""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    names = []
    for name, select in models:
        spark.sql(f"CREATE OR REPLACE {kind} {quote_name(name)} AS {select}")
        names.append(name)
    return names
