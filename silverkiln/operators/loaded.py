"""Profiles of the loaded, day-partitioned record table.

Each is one aggregation keyed by the (year, month, day) partition, so the
partition filter of a caller reaches the Parquet scan and the partial
aggregation keeps a catch-up day several times the usual size from landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverkiln.config import DAY_COLUMNS, DEFAULT, PLACEHOLDER_ID, RECORD_COLUMNS, LakeConfig
from silverkiln.functions.text import strip_ws
from silverkiln.functions.time import local_day, partition_date

DAYS = list(DAY_COLUMNS)


def daily_record_summary(loaded: DataFrame) -> DataFrame:
    """Per partition: records, records with results, lowest and highest id."""
    return loaded.groupBy(*DAYS).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("results").alias("n_results"),
        F.min("record_id").alias("first_id"),
        F.max("record_id").alias("last_id"),
    )


def day_duplicate_profile(loaded: DataFrame) -> DataFrame:
    """Per partition: rows, distinct rows, extra copies and whether the whole
    day is at least doubled."""
    copies = loaded.groupBy(*DAYS, *RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (copies.groupBy(*DAYS).agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("c").cast("bigint").alias("min_copies"))
        .select(*DAYS, "n_rows", "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_extra"),
                "min_copies", (F.col("min_copies") >= 2).alias("fully_doubled")))


def dedup_day_records(loaded: DataFrame) -> DataFrame:
    """The table with exact repeated rows removed within each partition."""
    return loaded.select(*RECORD_COLUMNS, *DAYS).dropDuplicates()


_EIGHT_DIGITS = r"^[0-9]{8}\z"


def record_id_quality(loaded: DataFrame) -> DataFrame:
    """Per partition: missing, placeholder, untrimmed, malformed and well-formed ids."""
    rid = F.col("record_id")
    trimmed = strip_ws(rid)
    return loaded.groupBy(*DAYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rid.isNull()).alias("n_null"),
        F.count_if(rid == PLACEHOLDER_ID).alias("n_placeholder"),
        F.count_if(rid.isNotNull() & (rid != trimmed)).alias("n_untrimmed"),
        F.count_if(rid.isNotNull() & ~trimmed.rlike(_EIGHT_DIGITS)).alias("n_malformed"),
        F.count_if(rid.rlike(_EIGHT_DIGITS) & (rid != PLACEHOLDER_ID)).alias("n_well_formed"),
    )


# Capture-time text formats, tested in this order on the whole stored text.
TIMESTAMP_FORMATS = (
    ("micros", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\z"),
    ("iso_z", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"),
    ("offset", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"),
    ("epoch", r"^\d{1,12}\z"),
)


def timestamp_format(ts="timestamp") -> Column:
    """Class of a capture-time text: null, micros, iso_z, offset, epoch or other."""
    c = F.col(ts) if isinstance(ts, str) else ts
    expr = F.when(c.isNull(), F.lit("null"))
    for name, pattern in TIMESTAMP_FORMATS:
        expr = expr.when(c.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def capture_instant(ts="timestamp") -> Column:
    """Instant of a capture-time text by its class; null when not parseable.

    'micros' and 'iso_z' are UTC wall times, 'offset' carries its own offset,
    'epoch' counts seconds since 1970-01-01 UTC.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    fmt = timestamp_format(c)
    return (F.when(fmt == "micros", F.try_to_timestamp(F.concat(c, F.lit("+00:00")),
                                                       F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))
            .when(fmt == "iso_z", F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
            .when(fmt == "offset", F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ssXXX")))
            .when(fmt == "epoch", F.timestamp_seconds(c.cast("bigint"))))


def timestamp_format_profile(loaded: DataFrame) -> DataFrame:
    """Rows per partition and capture-time text format."""
    return (loaded.select(*DAYS, timestamp_format().alias("format"))
            .groupBy(*DAYS, "format").agg(F.count(F.lit(1)).alias("n_rows")))


def capture_lag(loaded: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per partition: how far capture days lie from the upload day."""
    lag = F.date_diff(partition_date(), local_day(capture_instant(), config.time_zone))
    rows = loaded.select(*DAYS, lag.alias("lag"))
    return rows.groupBy(*DAYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag").isNull()).alias("n_unparsed"),
        F.count_if(F.col("lag") == 0).alias("n_same_day"),
        F.count_if(F.col("lag") > 0).alias("n_earlier"),
        F.count_if(F.col("lag") < 0).alias("n_later"),
        F.max("lag").cast("bigint").alias("max_lag_days"),
    )


def approx_distinct_ids(loaded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per partition: exact rows and a HyperLogLog++ estimate of distinct ids.

    The sketch is merged across tasks, so no partition's ids are ever gathered
    in one place; `rsd` is the relative standard deviation of the estimate.
    """
    return loaded.groupBy(*DAYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("record_id", rsd).cast("double").alias("est_distinct_ids"))
