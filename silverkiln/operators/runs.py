"""Operators over the scheduler's run ledger, alone or against the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, LakeConfig
from silverkiln.functions import paths as P
from silverkiln.functions.text import decode_object_key
from silverkiln.functions.time import local_day, parse_iso_instant, target_day_col


def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    """Runs, distinct and retried run keys and launch span per job and status."""
    per_key = (ledger.where(F.col("run_key").isNotNull())
               .groupBy("run_key").agg(F.count(F.lit(1)).alias("rows_for_key")))
    rows = ledger.join(per_key, "run_key", "left")
    retried = F.when(F.col("rows_for_key") > 1, F.col("run_key"))
    return rows.groupBy("job_name", "status").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_distinct("run_key").alias("n_run_keys"),
        F.count_distinct(retried).alias("n_retried_keys"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def consolidation_targets(ledger: DataFrame, offset_days: int = DEFAULT.consolidate_offset_days,
                          config: LakeConfig = DEFAULT) -> DataFrame:
    """Day each consolidation run targeted: local date of its start plus the offset."""
    return (ledger.where(F.col("job_name") == config.consolidation_job)
            .select("run_id", "created_at", "status",
                    target_day_col("created_at", offset_days, config.time_zone)
                    .alias("target_day")))


def ledger_marker_times(ledger: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Marker instant each ingest run recorded, falling back to its launch time."""
    parsed = parse_iso_instant("marker_ts")
    runs = ledger.where(F.col("job_name") == config.ingest_job).select(
        "run_id", "run_key", parsed.alias("parsed"), "created_at")
    marker_time = F.coalesce("parsed", "created_at")
    return runs.select(
        "run_id", "run_key", marker_time.alias("marker_time"),
        local_day(marker_time, config.time_zone).alias("marker_day"),
        F.col("parsed").isNull().alias("fallback"))


def last_ingest_runs(ledger: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Latest ingest run per run key (greatest created_at, then run_id)."""
    last = F.max(F.struct("created_at", "run_id", "status", "ended_at"))
    return (ledger.where((F.col("job_name") == config.ingest_job) & F.col("run_key").isNotNull())
            .groupBy("run_key").agg(last.alias("r"))
            .select("run_key", F.col("r.run_id").alias("last_run_id"),
                    F.col("r.status").alias("last_status"),
                    F.col("r.ended_at").alias("last_ended_at")))


def failed_batches_to_retry(batches: DataFrame, counts: DataFrame, ledger: DataFrame,
                            config: LakeConfig = DEFAULT) -> DataFrame:
    """Batches whose last ingest run failed: their originals still wait and a
    run-key ledger never relaunches them."""
    last = last_ingest_runs(ledger, config).where(F.col("last_status") == "FAILURE")
    return (batches.select("run_key").join(last, "run_key")
            .join(counts, "run_key", "left")
            .select("run_key", "last_run_id", F.col("last_ended_at").alias("failed_at"),
                    "n_objects", "total_bytes"))


def reuploaded_prefixes(batches: DataFrame, counts: DataFrame, ledger: DataFrame,
                        config: LakeConfig = DEFAULT) -> DataFrame:
    """Ready batches whose prefix was already ingested successfully."""
    ok = (ledger.where((F.col("job_name") == config.ingest_job) & (F.col("status") == "SUCCESS")
                       & F.col("run_key").isNotNull())
          .groupBy("run_key").agg(F.max("ended_at").alias("succeeded_at")))
    newer = F.coalesce(F.col("marker_modified") > F.col("succeeded_at"), F.lit(False))
    return (batches.select("run_key", F.col("last_modified").alias("marker_modified"))
            .join(ok, "run_key")
            .join(counts.select("run_key", "n_objects"), "run_key", "left")
            .select("run_key", "succeeded_at", "marker_modified", "n_objects",
                    newer.alias("newer_upload")))


def pending_by_day(waiting: DataFrame, counts: DataFrame) -> DataFrame:
    """Consolidation load each upload day will get from batches still waiting."""
    return (waiting.select("run_key", "bronze_day").join(counts, "run_key", "left")
            .groupBy("bronze_day").agg(
                F.count(F.lit(1)).alias("n_batches"),
                F.coalesce(F.sum("n_objects"), F.lit(0)).cast("bigint").alias("n_objects"),
                F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
                F.coalesce(F.sum("n_data_files"), F.lit(0)).cast("bigint").alias("n_data_files"),
                F.count_if(F.coalesce(F.col("n_data_files"), F.lit(0)) == 0)
                .alias("n_empty_batches")))


def late_batches(waiting: DataFrame, ledger: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Waiting batches dated to a day whose consolidation already succeeded."""
    done = (consolidation_targets(ledger, 0, config).where(F.col("status") == "SUCCESS")
            .join(ledger.select("run_id", "ended_at"), "run_id")
            .groupBy(F.col("target_day").alias("bronze_day"))
            .agg(F.max("ended_at").alias("consolidated_at")))
    return (waiting.join(done, "bronze_day")
            .select("run_key", "bronze_day", F.col("last_modified").alias("marker_modified"),
                    "consolidated_at"))


def ingested_batches(ledger: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Landing folders that some run ingested, with the day of the latest of these runs:
    run_key, source_prefix, folder, bronze_day."""
    done = ledger.where(F.col("status") == "SUCCESS")
    last = F.max(F.struct("created_at", "run_id", "marker_day"))
    runs = (ledger_marker_times(done, config).join(done.select("run_id", "created_at"), "run_id")
            .groupBy("run_key").agg(last.alias("r")))
    prefix = F.substring("run_key", len(config.run_key_prefix) + 1, 1 << 30)
    return (runs.select("run_key", prefix.alias("source_prefix"), P.folder_name(prefix).alias("folder"),
                        F.col("r.marker_day").alias("bronze_day"))
            .where(F.col("run_key").startswith(config.run_key_prefix + config.landing)
                   & F.col("source_prefix").endswith("/") & (F.length("source_prefix") > len(config.landing))))


def ingest_audit(ledger: DataFrame, manifest: DataFrame, events: DataFrame,
                 config: LakeConfig = DEFAULT) -> DataFrame:
    """Whether each batch that the ledger calls ingested lies whole in bronze.

    Compares three records of the same move: the ledger's runs, the listing,
    and the removals that the bucket reported. Per run_key: bronze_day;
    n_folders and n_bronze (bronze folders of the batch, and different objects
    in them); n_left (objects still in landing); n_lost (objects removed from
    landing that no bronze folder holds); complete.
    """
    runs = ingested_batches(ledger, config)
    place = f"(?s)^{config.bronze}([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/([^/]*)_([0-9a-f]{{6}})/(.*)$"
    part = lambda k: F.regexp_extract("key", place, k)
    objects = manifest.where(~P.is_placeholder("key"))
    bronze = (objects.where(F.col("key").startswith(config.bronze) & F.col("key").rlike(place))
              .select(F.try_to_date(part(1), "yyyy/MM/dd").alias("bronze_day"), part(2).alias("folder"),
                      part(3).alias("uid"), part(4).alias("rel_key")))
    at = ["bronze_day", "folder"]
    # Relative keys are reduced one by one, so a day's largest folder is not gathered in one task.
    held = bronze.groupBy(*at, "rel_key").agg(F.count(F.lit(1)).alias("copies"))
    counts = held.groupBy(*at).agg(F.count(F.lit(1)).alias("n_bronze")).join(
        bronze.select(*at, "uid").distinct().groupBy(*at).agg(F.count(F.lit(1)).alias("n_folders")), at)

    def below(keys: DataFrame) -> DataFrame:
        above = F.explode(P.folder_prefixes("key", below=config.landing)).alias("source_prefix")
        return keys.where(F.col("key").startswith(config.landing)).select("key", above).join(runs, "source_prefix")

    left = below(objects.select("key")).groupBy("run_key").agg(F.count(F.lit(1)).alias("n_left"))
    removed = (events.where(F.col("event_name").startswith("ObjectRemoved"))
               .select(decode_object_key("key").alias("key")).distinct().where(~P.is_placeholder("key")))
    gone = below(removed).select("run_key", *at, P.relative_key("key", "source_prefix").alias("rel_key"))
    lost = gone.join(held, [*at, "rel_key"], "left_anti").groupBy("run_key").agg(F.count(F.lit(1)).alias("n_lost"))
    n = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (runs.join(counts, at, "left").join(left, "run_key", "left").join(lost, "run_key", "left")
            .select("run_key", "bronze_day", n("n_folders"), n("n_bronze"), n("n_left"), n("n_lost"))
            .withColumn("complete", (F.col("n_bronze") > 0) & (F.col("n_lost") == 0)))


def batch_timeline(ledger: DataFrame, deduped: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Each successful ingest run from the first upload of its batch to the loaded table.

    `deduped` holds one row per notification with its decoded key. An upload
    belongs to the first successful run of its folder that starts after it.
    loaded_at is the end of the first consolidation of the batch's day that
    started after the ingest, null if none did: a batch that no load picked up.
    """
    done = ledger.where(F.col("status") == "SUCCESS")
    runs = (ledger_marker_times(done, config).join(done.select("run_id", "created_at", "ended_at"), "run_id")
            .withColumn("previous", F.max("created_at").over(
                Window.partitionBy("run_key").orderBy(F.unix_micros("created_at")).rangeBetween(Window.unboundedPreceding, -1))))
    folders = runs.where(F.col("run_key").startswith(config.run_key_prefix + config.landing) & F.col("run_key").endswith("/")).select(
        "run_id", "created_at", "previous", F.substring("run_key", len(config.run_key_prefix) + 1, 1 << 30).alias("source_prefix"))
    uploads = (deduped.where(F.col("event_name").startswith("ObjectCreated") & ~P.is_placeholder("key") & F.col("key").startswith(config.landing))
               .select("event_time", F.explode(P.folder_prefixes("key", below=config.landing)).alias("source_prefix")))
    # Equal times of one folder count once, so that a large batch reaches the join as few rows.
    first = (uploads.distinct().join(folders, "source_prefix")
             .where((F.col("event_time") <= F.col("created_at")) & (F.col("previous").isNull() | (F.col("event_time") > F.col("previous"))))
             .groupBy("run_id").agg(F.min("event_time").alias("first_upload")))
    loads = (consolidation_targets(done, 0, config).join(done.select("run_id", "ended_at"), "run_id")
             .select(F.col("target_day").alias("marker_day"), F.col("created_at").alias("started"), F.col("ended_at").alias("loaded_at")))
    loaded = (runs.join(loads, "marker_day").where(F.col("started") >= F.col("ended_at"))
              .groupBy("run_id").agg(F.min("loaded_at").alias("loaded_at")))
    seconds = (F.unix_micros("loaded_at") - F.unix_micros("marker_time")) / F.lit(1_000_000.0)
    return runs.join(first, "run_id", "left").join(loaded, "run_id", "left").select(
        "run_id", "run_key", "first_upload", "marker_time", F.col("marker_day").alias("bronze_day"),
        F.col("ended_at").alias("ingested_at"), "loaded_at", seconds.alias("seconds_to_table"))
