"""Record history across daily loads: type-2 versions and the latest version
per record id.

Parquet tables cannot MERGE, so both are expressed as aggregations and joins
whose result is written to a new location. The placeholder id '00000000'
holds about a tenth of all rows; every step reduces rows per key map-side
before a shuffle on the key, and windows only ever see one row per
(key, day), so that hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverkiln.config import DAY_COLUMNS, RECORD_COLUMNS
from silverkiln.functions.time import partition_date

VERSION_COLUMNS = ["timestamp", "intrinsics", "results"]
HISTORY_COLUMNS = ["record_id", *VERSION_COLUMNS, "valid_from", "valid_to", "is_current"]


def snapshot_history(loaded: DataFrame) -> DataFrame:
    """Type-2 history of each record id over the daily partitions.

    A version is a distinct (timestamp, intrinsics, results) triple of a key,
    nulls equal; valid_from is the first day the key carries it; valid_to is
    the next later valid_from among the key's versions; is_current marks the
    versions with no later one.
    """
    rows = loaded.where(F.col("record_id").isNotNull()).select(
        "record_id", *VERSION_COLUMNS, partition_date().alias("d"))
    versions = rows.groupBy("record_id", *VERSION_COLUMNS).agg(F.min("d").alias("valid_from"))
    starts = versions.select("record_id", "valid_from").distinct()
    nxt = F.lead("valid_from").over(Window.partitionBy("record_id").orderBy("valid_from"))
    ends = starts.select("record_id", "valid_from", nxt.alias("valid_to"))
    return (versions.join(ends, ["record_id", "valid_from"])
            .select("record_id", *VERSION_COLUMNS, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def extend_history(history: DataFrame, day_rows: DataFrame) -> DataFrame:
    """History after loading further days.

    Versions already known keep their valid_from; new ones start on their
    first new day; valid_to is recomputed per key from the versions' starts.
    Re-applying a day already in the history changes nothing.
    """
    new = (day_rows.where(F.col("record_id").isNotNull())
           .select("record_id", *VERSION_COLUMNS, partition_date().alias("valid_from")))
    known = history.select("record_id", *VERSION_COLUMNS, "valid_from")
    versions = (known.unionByName(new)
                .groupBy("record_id", *VERSION_COLUMNS).agg(F.min("valid_from").alias("valid_from")))
    starts = versions.select("record_id", "valid_from").distinct()
    nxt = F.lead("valid_from").over(Window.partitionBy("record_id").orderBy("valid_from"))
    ends = starts.select("record_id", "valid_from", nxt.alias("valid_to"))
    return (versions.join(ends, ["record_id", "valid_from"])
            .select(*HISTORY_COLUMNS[:-1], F.col("valid_to").isNull().alias("is_current")))


def _latest(rows: DataFrame) -> DataFrame:
    # The greatest (date, timestamp, intrinsics, results); struct order puts
    # null lowest, as the upsert rule wants.
    best = F.max(F.struct(partition_date().alias("d"), *VERSION_COLUMNS, *DAY_COLUMNS))
    return (rows.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(best.alias("b"))
            .select("record_id", *[F.col("b." + c).alias(c) for c in VERSION_COLUMNS],
                    *[F.col("b." + c).alias(c) for c in DAY_COLUMNS]))


def merge_days(current: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Upsert loaded days into the table of latest versions keyed by record_id.

    A key's row from a later day replaces an earlier one; within a day the
    greatest by timestamp, intrinsics, results wins. Merging any set of days
    at once equals merging them one by one in date order, and merging a day
    twice gives the same table.
    """
    rows = day_rows.select(*RECORD_COLUMNS, *DAY_COLUMNS)
    if current is not None:
        rows = current.select(*RECORD_COLUMNS, *DAY_COLUMNS).unionByName(rows)
    return _latest(rows).select(*RECORD_COLUMNS, *DAY_COLUMNS)


def missing_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct `rows` that `known`, a table of the same columns, lacks; nulls count as equal.

    Both sides are shuffled: stored record texts are small as compressed files, by
    which Spark would choose to broadcast them, but many times larger in memory.
    """
    same = [F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")) for c in rows.columns]
    return rows.distinct().alias("new").join(known.alias("old").hint("merge"), same, "left_anti")
