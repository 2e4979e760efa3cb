"""Landing-zone operators over an object manifest.

A manifest is any DataFrame with `key, size, last_modified`: the bucket
inventory table, a listing from `sources.filesystem.list_objects`, or the
objects implied by notifications. Every operator is a lazy DataFrame
transformation; the only shuffles are the groupings and joins on folder
prefixes, and markers (one per upload folder) are the small side of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, LakeConfig
from silverkiln.functions import paths as P
from silverkiln.functions.time import local_day

BATCH_COLUMNS = ["run_key", "source_prefix", "marker_key", "last_modified", "bronze_day"]


def objects_under(manifest: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with `prefix`, byte-exact, placeholders left out.

    Output: key, rel_key, size, last_modified. The prefix test reaches the
    Parquet scan as a pushed `StringStartsWith` filter.
    """
    return (manifest
            .where(F.col("key").startswith(prefix) & ~P.is_placeholder("key"))
            .select("key", F.substr("key", F.lit(len(prefix) + 1)).alias("rel_key"),
                    "size", "last_modified"))


def landing_markers(manifest: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Marker objects of the landing zone outside its root folder.

    Output: key, source_prefix (the marker's folder), last_modified.
    """
    return (objects_under(manifest, config.landing)
            .where(P.is_marker("key", config))
            .select("key", P.parent_prefix("key").alias("source_prefix"), "last_modified")
            .where(F.col("source_prefix") != config.landing))


def detect_batches(manifest: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Ready upload folders: folders directly holding a marker.

    A marker folder strictly inside another marker folder is not a batch of
    its own (the outermost folder owns the subtree). Several markers in one
    folder make one batch, represented by the smallest marker key.
    Output: run_key, source_prefix, marker_key, last_modified, bronze_day.
    """
    markers = landing_markers(manifest, config)
    folders = markers.select("source_prefix").distinct()
    above = F.explode(P.folder_prefixes("source_prefix", below=config.landing))
    nested = (folders.select("source_prefix", above.alias("ancestor"))
              .where(F.col("ancestor") != F.col("source_prefix"))
              .join(folders.select(F.col("source_prefix").alias("ancestor")), "ancestor", "left_semi")
              .select("source_prefix").distinct())
    owners = markers.join(nested, "source_prefix", "left_anti")
    first = F.min(F.struct("key", "last_modified"))
    return (owners.groupBy("source_prefix").agg(first.alias("m"))
            .select(F.concat(F.lit(config.run_key_prefix), "source_prefix").alias("run_key"),
                    "source_prefix",
                    F.col("m.key").alias("marker_key"),
                    F.col("m.last_modified").alias("last_modified"),
                    local_day("m.last_modified", config.time_zone).alias("bronze_day")))


def launched_run_keys(ledger: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Distinct run keys the ledger holds for the ingest job, whatever the status."""
    return (ledger.where((F.col("job_name") == config.ingest_job) & F.col("run_key").isNotNull())
            .select("run_key").distinct())


def new_batches(batches: DataFrame, ledger: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Batches whose run key was never launched: each prefix is ingested once."""
    return batches.join(launched_run_keys(ledger, config), "run_key", "left_anti")


def owned_by(df: DataFrame, key: str, batches: DataFrame,
             config: LakeConfig = DEFAULT) -> DataFrame:
    """Join each row to the batch whose folder is a prefix of `key`.

    The key's folder prefixes are exploded and equi-joined to the batch
    folders, so the join hashes on the prefix instead of testing every
    (object, batch) pair.
    """
    return (df.withColumn("source_prefix",
                          F.explode(P.folder_prefixes(key, below=config.landing)))
            .join(batches, "source_prefix", "inner"))


def members_with_batch(manifest: DataFrame, batches: DataFrame,
                       config: LakeConfig = DEFAULT) -> DataFrame:
    """Every landing object under a batch folder, with its batch's columns."""
    objects = objects_under(manifest, config.landing).drop("rel_key")
    b = batches.select(*BATCH_COLUMNS).withColumnRenamed("last_modified", "marker_modified")
    return (owned_by(objects, "key", b, config)
            .withColumn("rel_key", P.relative_key("key", "source_prefix")))


def batch_members(manifest: DataFrame, batches: DataFrame,
                  config: LakeConfig = DEFAULT) -> DataFrame:
    """Pairs of batch and member object, marker and sub-folders included.

    Output: run_key, key, rel_key, size, last_modified.
    """
    return members_with_batch(manifest, batches, config).select(
        "run_key", "key", "rel_key", "size", "last_modified")


def plan_moves(manifest: DataFrame, batches: DataFrame, config: LakeConfig = DEFAULT,
               uids: DataFrame | None = None) -> DataFrame:
    """Bronze destination of every batch member.

    dest_key = '<bronze>YYYY/MM/DD/<folder>_<uid>/<rel_key>' with the marker's
    local day, the batch folder's last name and a per-batch six-hex uid, taken
    from `uids` (run_key, uid) if given.
    Output: run_key, key, bronze_day, folder, rel_key, dest_key (plus
    source_prefix, size, last_modified and marker_modified for the copy job).
    """
    m = members_with_batch(manifest, batches, config)
    folder = P.folder_name("source_prefix")
    uid = P.batch_uid("source_prefix", "marker_modified")
    if uids is not None:
        m, uid = m.join(uids, "run_key"), F.col("uid")
    return m.select(
        "run_key", "key", "bronze_day", folder.alias("folder"), "rel_key",
        F.concat(P.bronze_batch_prefix("bronze_day", folder, uid, config), "rel_key")
        .alias("dest_key"),
        "source_prefix", "size", "last_modified", "marker_modified",
    )


def distinct_uids(batches: DataFrame) -> DataFrame:
    """A uid per batch (run_key, uid), different for batches that share folder name and bronze day.

    It is the batch's own `batch_uid`, unless another batch there has the same;
    the next free number follows then. Numbers in ascending order minus their
    rank can only rise where there is room, which a running maximum keeps up.
    """
    number = F.conv(P.batch_uid("source_prefix", "last_modified"), 16, 10).cast("bigint")
    rows = batches.select("run_key", "bronze_day", P.folder_name("source_prefix").alias("folder"), number.alias("n"))
    order = Window.partitionBy("folder", "bronze_day").orderBy("n", "run_key")
    rows = rows.withColumn("rank", F.row_number().over(order))
    free = F.col("rank") + F.max(F.col("n") - F.col("rank")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("run_key", F.lower(F.lpad(F.hex(free % (1 << 24)), 6, "0")).alias("uid"))


def batch_object_counts(manifest: DataFrame, batches: DataFrame,
                        config: LakeConfig = DEFAULT) -> DataFrame:
    """Objects, bytes, data files and markers each batch would move."""
    m = batch_members(manifest, batches, config)
    return m.groupBy("run_key").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_if(P.is_data_file("key", config)).alias("n_data_files"),
        F.count_if(P.is_marker("key", config)).alias("n_markers"),
    )


def limit_batches(manifest: DataFrame, batches: DataFrame, ledger: DataFrame,
                  cap: int = DEFAULT.batch_cap, config: LakeConfig = DEFAULT) -> DataFrame:
    """Batches one landing poll admits: the first `cap` markers in key order,
    mapped to their batches, minus launched run keys.

    Nested, repeated and launched markers count toward the cap, as a poll that
    stops listing after `cap` markers does. `position` is the 1-based rank of
    the batch's first kept marker. Only `cap` rows reach the single-partition
    ranking step (a top-k).
    """
    kept = (landing_markers(manifest, config).select("key")
            .orderBy("key").limit(cap)
            .withColumn("position", F.row_number().over(Window.orderBy("key"))))
    reached = (owned_by(kept, "key", batches.select(*BATCH_COLUMNS), config)
               .groupBy(*BATCH_COLUMNS).agg(F.min("position").alias("position")))
    return new_batches(reached, ledger, config).select(
        *BATCH_COLUMNS, F.col("position").cast("int").alias("position"))


def landing_backlog(manifest: DataFrame, batches: DataFrame, as_of,
                    config: LakeConfig = DEFAULT) -> DataFrame:
    """Landing objects no batch owns, grouped by top folder, with their age at `as_of`."""
    objects = objects_under(manifest, config.landing)
    owned = batch_members(manifest, batches, config).select("key")
    rest = objects.join(owned, "key", "left_anti")
    top = F.when(F.col("rel_key").contains("/"), F.substring_index("rel_key", "/", 1)).otherwise("")
    grouped = rest.groupBy(top.alias("top_folder")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min("last_modified").alias("oldest"),
        F.max("last_modified").alias("newest"),
    )
    age_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("oldest")
    return grouped.withColumn("age_hours", F.floor(age_us / F.lit(3_600_000_000)).cast("bigint"))


def marker_anomalies(manifest: DataFrame, batches: DataFrame,
                     config: LakeConfig = DEFAULT) -> DataFrame:
    """(key, issue) for odd markers of the landing and bronze zones.

    root: directly in the landing root; case: name not exactly the marker
    name; empty: zero bytes; nested: another marker sits in a proper ancestor
    folder below the landing root or in the same bronze batch folder;
    early: a landing marker of a batch folder older than the newest other
    member of that batch.
    """
    k = F.col("key")
    objs = manifest.where(~P.is_placeholder("key") & P.is_marker("key", config)
                          & (k.startswith(config.landing) | k.startswith(config.bronze)))
    folder = P.parent_prefix("key")
    batch_root = F.regexp_extract("key", "^(" + config.bronze + "[^/]+/[^/]+/[^/]+/[^/]+/)", 1)
    scope = F.when(k.startswith(config.landing), F.lit(config.landing)).otherwise(batch_root)
    markers = objs.select("key", "size", "last_modified", folder.alias("folder"),
                          scope.alias("scope"))
    # A marker in the landing root makes no batch, so it encloses nothing.
    above = (markers.where(F.col("scope") != "")
             .select("key", "folder", "scope", F.explode(P.folder_prefixes("folder")).alias("ancestor"))
             .where((F.length("ancestor") >= F.length("scope")) & (F.col("ancestor") != F.col("folder"))
                    & (F.col("ancestor") != config.landing)))
    nested = (above.join(markers.select(F.col("folder").alias("ancestor")), "ancestor", "left_semi")
              .select("key").distinct().withColumn("issue", F.lit("nested")))

    owning = (markers.where(F.col("key").startswith(config.landing))
              .join(batches.select(F.col("source_prefix").alias("folder"), "run_key"), "folder"))
    members = batch_members(manifest, batches, config).select(
        "run_key", F.col("key").alias("other"), F.col("last_modified").alias("other_modified"))
    early = (owning.join(members, "run_key")
             .where(F.col("other") != F.col("key"))
             .groupBy("key", "last_modified").agg(F.max("other_modified").alias("newest"))
             .where(F.col("last_modified") < F.col("newest"))
             .select("key", F.lit("early").alias("issue")))

    simple = markers.select(
        "key",
        F.explode(F.array_compact(F.array(
            F.when(F.col("folder") == config.landing, F.lit("root")),
            F.when(P.basename("key") != config.marker_name, F.lit("case")),
            F.when(F.col("size") == 0, F.lit("empty")),
        ))).alias("issue"))
    return simple.unionByName(nested).unionByName(early)


def largest_batches(counts: DataFrame, k: int = 20) -> DataFrame:
    """Top `k` batches by bytes to move, ties broken by run key; ranks never tie."""
    top = counts.orderBy(F.desc("total_bytes"), F.asc("run_key")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_bytes"), F.asc("run_key")))
    return top.select(rank.cast("int").alias("rank"), "run_key", "n_objects", "total_bytes")


def batch_upload_spans(manifest: DataFrame, batches: DataFrame,
                       config: LakeConfig = DEFAULT) -> DataFrame:
    """Per ready batch: first and last write among its members, the marker
    time, the upload span in seconds, and whether the marker came last (a
    marker written early can strand files uploaded after the move)."""
    m = members_with_batch(manifest, batches, config)
    spans = m.groupBy("run_key", "marker_modified").agg(
        F.min("last_modified").alias("first_write"), F.max("last_modified").alias("last_write"),
        F.count(F.lit(1)).alias("n_objects"))
    seconds = (F.unix_micros("last_write") - F.unix_micros("first_write")) / F.lit(1_000_000.0)
    return spans.select("run_key", "first_write", "last_write",
                        F.col("marker_modified").alias("marker_time"), "n_objects",
                        seconds.alias("span_seconds"),
                        (F.col("marker_modified") >= F.col("last_write")).alias("marker_last"))
