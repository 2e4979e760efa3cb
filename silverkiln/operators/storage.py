"""Reports over the whole bucket listing: odd keys, usage per zone and day,
write load per local hour, and object size quantiles.

All of them are single-pass aggregations with map-side partial aggregation,
so a zone or day holding most objects does not end in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, LakeConfig
from silverkiln.functions import paths as P
from silverkiln.functions.time import local_wall


def unusual_keys(inventory: DataFrame) -> DataFrame:
    """(key, issue) for keys that commonly break file-based readers.

    space, glob ([ ] * ? { }), hidden (a segment starting with '.' or '_'),
    non_ascii, placeholder (ends in '/'), empty (zero bytes, not a placeholder).
    """
    k = F.col("key")
    issues = F.array_compact(F.array(
        F.when(k.contains(" "), F.lit("space")),
        F.when(k.rlike(r"[\[\]*?{}]"), F.lit("glob")),
        F.when(k.rlike(r"(^|/)[._]"), F.lit("hidden")),
        F.when(k.rlike(r"[^\x00-\x7F]"), F.lit("non_ascii")),
        F.when(P.is_placeholder("key"), F.lit("placeholder")),
        F.when((F.col("size") == 0) & ~P.is_placeholder("key"), F.lit("empty")),
    ))
    return inventory.select("key", F.explode(issues).alias("issue"))


def zone_storage_usage(inventory: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Objects and bytes per zone and dated folder; empties and placeholders apart."""
    day = F.coalesce(P.bronze_day_of_key("key", config), P.silver_day_of_key("key", config))
    obj = ~P.is_placeholder("key")
    return (inventory
            .select(P.zone_of("key").alias("zone"), day.alias("day"), "size", obj.alias("obj"))
            .groupBy("zone", "day").agg(
                F.count_if("obj").alias("n_objects"),
                F.coalesce(F.sum(F.when(F.col("obj"), F.col("size"))), F.lit(0))
                .cast("bigint").alias("total_bytes"),
                F.count_if(F.col("obj") & (F.col("size") == 0)).alias("n_zero_byte"),
                F.count_if(~F.col("obj")).alias("n_placeholders"),
            ))


def hourly_arrivals(inventory: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Object writes per local date, local hour and zone."""
    wall = local_wall("last_modified", config.time_zone)
    return (inventory.where(~P.is_placeholder("key"))
            .select(wall.cast("date").alias("local_date"),
                    F.hour(wall).cast("int").alias("local_hour"),
                    P.zone_of("key").alias("zone"), "size")
            .groupBy("local_date", "local_hour", "zone").agg(
                F.count(F.lit(1)).alias("n_objects"),
                F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes")))


def object_size_quantiles(inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile object size per zone and extension.

    `percentile_approx` keeps a mergeable sketch per group, so the answer is
    one of the group's sizes with rank error at most 1/accuracy, computed in
    one partial-aggregation pass.
    """
    last = P.basename("key")
    ext = F.when(last.contains("."), F.lower(F.substring_index(last, ".", -1))).otherwise("")
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    return (inventory.where(~P.is_placeholder("key"))
            .select(P.zone_of("key").alias("zone"), ext.alias("ext"), "size")
            .groupBy("zone", "ext").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("zone", "ext", "n",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def path_parts(inventory: DataFrame) -> DataFrame:
    """Every key split into zone, top folder, parent prefix, basename,
    lower-case extension and depth (number of '/' separators)."""
    k = F.col("key")
    rest = F.substr(k, F.length(P.zone_of(k)) + 2)
    last = P.basename(k)
    return inventory.select(
        "key", P.zone_of(k).alias("zone"),
        F.when(rest.contains("/"), F.substring_index(rest, "/", 1)).otherwise(F.lit(""))
        .alias("top_folder"),
        P.parent_prefix(k).alias("parent"), last.alias("basename"),
        F.when(last.contains("."), F.lower(F.substring_index(last, ".", -1))).otherwise("")
        .alias("ext"),
        (F.length(k) - F.length(F.regexp_replace(k, "/", ""))).cast("int").alias("depth"),
        P.is_placeholder(k).alias("is_placeholder"))
