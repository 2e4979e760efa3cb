"""Move ready landing batches to bronze: the landing-to-bronze job.

The landing zone is listed once, ready batches are found and run keys that the
ledger already holds are dropped. The rest is dealt to runs of at most `cap`
markers each. All runs of a listing go through the same steps together, so the
number of Spark jobs doesn't grow with the number of runs:

1. stores the move plan (every member object and its destination);
2. copies every object byte for byte and stores one status per object;
3. stores the per-object result: a batch counts as moved only when all of its
   copies succeeded;
4. appends, as the last step, one ledger row per batch (SUCCESS or FAILURE).

No job deletes uploads. Later polls pass over the originals of moved batches,
and `released_originals` names them for the store's own clean-up.

A run without ledger rows was stopped. The next `ingest` finishes it from the
last stage that was stored whole.

Destinations are a function of the batch (prefix and marker time), copies are
repeatable, and every stage reads the stored output of the one before, so a
retried task, a lost executor or a rerun after a crash gives the same bronze
tree. A failed batch releases none of its originals and does not stop the
others; its run key is recorded, so it is not launched again.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, LakeConfig
from silverkiln.functions import paths as P
from silverkiln.functions.time import format_utc_iso, parse_iso_instant
from silverkiln.operators import landing as L
from silverkiln.operators.runs import last_ingest_runs
from silverkiln.session import ensure_checkpoint_dir, ship_to_executors, stored
from silverkiln.sources import filesystem as FS

LEDGER_SCHEMA = ("run_id string, job_name string, run_key string, source_prefix string, "
                 "marker_ts string, status string, created_at timestamp, ended_at timestamp")
RESULT_COLUMNS = ["run_key", "source_key", "dest_key", "bronze_day", "folder", "rel_key", "status"]
RESULT_SCHEMA = ("run_key string, source_key string, dest_key string, bronze_day date, "
                 "folder string, rel_key string, status string")
# Runs also keep which version of the original they moved.
STORED_RESULT_SCHEMA = RESULT_SCHEMA + ", size bigint, last_modified timestamp"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The run ledger stored as Parquet at `ledger_path` (empty if absent)."""
    fs, base = FS.filesystem(ledger_path)
    from pyarrow import fs as pafs

    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def admit_batches(manifest: DataFrame, batches: DataFrame, cap: int,
                  config: LakeConfig = DEFAULT) -> DataFrame:
    """The batches reached by the first `cap` markers (in key order) that
    belong to `batches`. The cap applies after launched batches are removed,
    so folders stuck in landing cannot starve new ones."""
    markers = L.landing_markers(manifest, config).select("key")
    owned = L.owned_by(markers, "key", batches.select("source_prefix", "run_key"), config)
    kept = owned.orderBy("key").limit(cap).select("run_key").distinct()
    return batches.join(kept, "run_key", "left_semi")


def waiting_objects(spark: SparkSession, root: str, runs_path: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Landing objects that no run under `runs_path` has moved: key, size, last_modified.

    An object uploaded again under a key that was moved isn't among them, as it
    would overwrite the first in bronze.
    """
    return _not_moved(FS.list_objects(spark, root, config.landing), runs_path)


def _not_moved(objects: DataFrame, runs_path: str) -> DataFrame:
    moved = run_results(objects.sparkSession, runs_path).where(F.col("status") == "moved")
    # Shuffled, as stored keys compress to a size at which Spark would broadcast all of them.
    return objects.join(moved.select(F.col("source_key").alias("key")).hint("merge"), "key", "left_anti")


def released_originals(spark: SparkSession, root: str, runs_path: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Landing objects that may go, as their whole batch is in bronze: key, size, last_modified.

    Give them to the store's bulk delete or expiry rules. Size and time must be
    those of the object that was moved, so one uploaded again is never released.
    """
    moved = read_stage(spark, runs_path, "result", STORED_RESULT_SCHEMA).where(F.col("status") == "moved")
    return FS.list_objects(spark, root, config.landing).join(
        moved.select(F.col("source_key").alias("key"), "size", "last_modified").hint("merge"),
        ["key", "size", "last_modified"], "left_semi")


def copy_partitions(spark: SparkSession, n_objects: int) -> int:
    """Tasks that read or copy so many objects. Spark itself would join them, as their keys are small."""
    return max(spark.sparkContext.defaultParallelism, n_objects // 2000 + 1)


def _listed_batches(spark, root, ledger_path, runs_path, config, late_members, verify,
                    landing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """List landing once, or take the listing `landing`: the objects that wait there, and the ready
    batches that were never launched.

    The objects are stored in key order, so that a run reads little beyond its own batches.
    """
    # Stored before it is dealt by ranges of keys, as finding the ranges reads it once more.
    waiting = stored(waiting_objects(spark, root, runs_path, config) if landing is None
                     else _not_moved(landing, runs_path), "waiting")
    listed = stored(waiting.repartitionByRange("key").sortWithinPartitions("key"), "landing")
    if late_members:
        late = plan_late_members(spark, listed, ledger_path, runs_path, config).checkpoint()
        if not late.isEmpty():
            _start_run(spark, root, ledger_path, runs_path, late, config, verify)
            listed = listed.join(late.select("key"), "key", "left_anti")
    return listed, L.new_batches(L.detect_batches(listed, config), read_ledger(spark, ledger_path), config).checkpoint()


def ingest_poll(spark: SparkSession, root: str, ledger_path: str, runs_path: str,
                cap: int = DEFAULT.batch_cap, config: LakeConfig = DEFAULT,
                late_members: bool = False, verify: bool = False) -> tuple[DataFrame | None, bool]:
    """One poll and run. Returns the run's per-object result (None when no new
    batch was ready) and whether the cap left new batches for another poll.

    `root` holds the zones; `ledger_path` the Parquet run ledger;
    `runs_path` a folder for the stored plans, statuses and results. With
    `late_members`, files that came after their batch was moved follow it first.
    With `verify`, a batch counts as moved only if its copies read back the same.
    """
    listed, fresh = _listed_batches(spark, root, ledger_path, runs_path, config, late_members, verify)
    admitted = admit_batches(listed, fresh, cap, config).checkpoint()
    more = not fresh.join(admitted, "run_key", "left_anti").isEmpty()
    if admitted.isEmpty():
        return None, more
    uids = free_uids(spark, root, admitted, config)
    return _launch(spark, root, ledger_path, runs_path, listed, admitted, uids, config, verify), more


def deal_to_runs(markers: DataFrame, batches: DataFrame, cap: int, config: LakeConfig = DEFAULT) -> tuple[DataFrame, int]:
    """The run of each batch (run_key, part from 0) if `admit_batches` were repeated, and the number of runs."""
    owned = L.owned_by(markers.select("key"), "key", batches.select("source_prefix", "run_key"), config)
    # Markers are numbered in key order: within ranges of keys first, whose totals are then summed.
    ranges = stored(owned.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "run-markers")
    earlier = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    totals = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(earlier, F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy("key"))
    first = stored(ranges.join(totals, "range").select("run_key", place.alias("place"))
                   .groupBy("run_key").agg(F.min("place").alias("place")), "run-order")
    # Further markers of a batch that an earlier run took don't count, so a run starts at the next batch.
    starts, at = [], first.agg(F.min("place")).first()[0]
    while at is not None:
        starts.append(at)
        at = first.where(F.col("place") >= at + cap).agg(F.min("place")).first()[0]
    begun = F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("place"))
    return first.select("run_key", (F.size(begun) - 1).alias("part")), len(starts)


def _launch_all(spark, root, ledger_path, runs_path, listed, batches, cap, config, verify=False) -> tuple[DataFrame, int]:
    """Move `batches` in as many runs as the cap asks for; returns the per-object result and the number of runs."""
    if batches.isEmpty():
        return spark.createDataFrame([], RESULT_SCHEMA), 0
    parts, n = deal_to_runs(listed.where(P.is_marker("key", config)), batches, cap, config)
    plan = L.plan_moves(listed, batches, config, free_uids(spark, root, batches, config)).join(parts, "run_key")
    return _start_run(spark, root, ledger_path, runs_path, plan, config, verify), n


def _launch(spark, root, ledger_path, runs_path, listed, batches, uids, config, verify=False):
    """Start a run that moves `batches`; returns its per-object result."""
    # No key below a folder 'a/' reaches 'a0', as '0' follows '/'.
    end = F.concat(F.expr("left(source_prefix, length(source_prefix) - 1)"), F.lit("0"))
    low, high = batches.agg(F.min("source_prefix"), F.max(end)).first()
    near = listed.where((F.col("key") >= low) & (F.col("key") < high))
    return _start_run(spark, root, ledger_path, runs_path, L.plan_moves(near, batches, config, uids), config, verify)


def _start_run(spark, root, ledger_path, runs_path, plan, config, verify=False):
    run_id, started = uuid.uuid4().hex, _dt.datetime.now(_dt.timezone.utc)
    run_dir = f"{runs_path.rstrip('/')}/{run_id}"
    # The plan says how it is carried out, for a run that is finished later.
    plan.withColumn("verify", F.lit(verify)).write.parquet(f"{run_dir}/plan")
    return _run_plan(spark, root, ledger_path, run_id, run_dir, started, config)


def plan_late_members(spark: SparkSession, waiting: DataFrame, ledger_path: str, runs_path: str,
                      config: LakeConfig = DEFAULT) -> DataFrame:
    """Plan the moves of `waiting_objects` whose batch a run under `runs_path` has already moved.

    They go to the batch's bronze folder, those inside several moved batches to
    the outermost one's. Columns as in `plan_moves`.
    """
    moved = run_results(spark, runs_path).where(F.col("status") == "moved")
    home = F.left("dest_key", F.length("dest_key") - F.length("rel_key"))
    homes = (moved.groupBy("run_key").agg(F.min(F.struct("bronze_day", "folder", home.alias("home"))).alias("to"))
             .withColumn("source_prefix", F.substr("run_key", F.lit(len(config.run_key_prefix) + 1))))
    marked = read_ledger(spark, ledger_path).groupBy("run_key").agg(F.min("marker_ts").alias("marker_ts"))
    objects = L.objects_under(waiting, config.landing).select("key", "size", "last_modified")
    owner = F.min_by(F.struct("run_key", "source_prefix", "to", "size", "last_modified"), F.length("source_prefix"))
    return (L.owned_by(objects, "key", homes, config).groupBy("key").agg(owner.alias("o"))
            .select("key", "o.*").join(marked, "run_key", "left")
            .withColumn("rel_key", P.relative_key("key", "source_prefix"))
            .select("run_key", "key", "to.bronze_day", "to.folder", "rel_key",
                    F.concat("to.home", "rel_key").alias("dest_key"), "source_prefix", "size", "last_modified",
                    parse_iso_instant("marker_ts").alias("marker_modified")))


def free_uids(spark: SparkSession, root: str, batches: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """A uid per batch (run_key, uid) whose bronze folder is new.

    Normally the batch's own `batch_uid`. If another of the batches or a folder
    in bronze already has it, the hash is taken again with a counter. Only
    batches with the same folder name and day can meet, so tasks settle them.
    Stored, as the folders exist once the copies are made.
    """
    ship_to_executors(spark)

    def choose(rows):
        from pyarrow import fs as pafs

        fs, base = FS.filesystem(root)
        last, taken = None, set()
        for batch in rows:
            uids = []
            for run_key, folder, first in zip(*(c.to_pylist() for c in batch.columns)):
                if folder != last:
                    last, taken = folder, set()
                uid, n = first, 0
                while uid in taken or fs.get_file_info(f"{base}/{folder}{uid}").type != pafs.FileType.NotFound:
                    n += 1
                    uid = hashlib.sha256(f"{run_key}|{first}|{n}".encode()).hexdigest()[:6]
                taken.add(uid)
                uids.append(uid)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(uids, pa.string())], ["run_key", "uid"])

    named = batches.select(
        "run_key", F.concat(P.bronze_day_prefix("bronze_day", config),
                            P.folder_name("source_prefix"), F.lit("_")).alias("folder"),
        P.batch_uid("source_prefix", "last_modified").alias("uid"))
    return stored(named.repartition(copy_partitions(spark, batches.count()), "folder").sortWithinPartitions("folder", "run_key")
                  .mapInArrow(choose, "run_key string, uid string"), "uids")


def is_stored(path: str) -> bool:
    """Whether Spark finished writing the table at `path`."""
    from pyarrow import fs as pafs

    fs, base = FS.filesystem(path)
    return fs.get_file_info(f"{base}/_SUCCESS").type == pafs.FileType.File


def _run_plan(spark, root, ledger_path, run_id, run_dir, started, config):
    """Do what is left of a stored plan. Copies whose statuses are stored whole
    are never made a second time."""
    plan = spark.read.parquet(f"{run_dir}/plan")
    if not is_stored(f"{run_dir}/copies"):
        verify = "verify" in plan.columns and not plan.where("verify").isEmpty()
        copies = FS.copy_objects(plan.repartition(copy_partitions(spark, plan.count())), root, verify=verify)
        copies.write.mode("overwrite").parquet(f"{run_dir}/copies")
    return _finish(spark, ledger_path, run_id, run_dir, plan,
                   spark.read.parquet(f"{run_dir}/copies"), started, config)


def _finish(spark, ledger_path, run_id, run_dir, plan, statuses, started, config):
    batch_ok = (plan.select("run_key", "key").join(statuses.select("key", "ok").hint("merge"), "key", "left")
                .groupBy("run_key").agg(F.bool_and(F.coalesce("ok", F.lit(False))).alias("ok")))
    batch_ok = stored(batch_ok, "batch-status")
    ended = _dt.datetime.now(_dt.timezone.utc)
    result = (plan.join(batch_ok, "run_key")
              .select("run_key", F.col("key").alias("source_key"), "dest_key", "bronze_day",
                      "folder", "rel_key",
                      F.when(F.col("ok"), "moved").otherwise("failed").alias("status"),
                      "size", "last_modified"))
    result.write.mode("overwrite").parquet(f"{run_dir}/result")

    # Runs that were carried out together share the id up to the '-'.
    part = F.min("part") if "part" in plan.columns else F.lit(0)
    run = F.when(F.col("part") > 0, F.concat(F.lit(f"{run_id}-"), "part")).otherwise(run_id)
    runs = (plan.groupBy("run_key", "source_prefix").agg(F.min("marker_modified").alias("m"), part.alias("part"))
            .join(batch_ok, "run_key")
            .select(run.alias("run_id"), F.lit(config.ingest_job).alias("job_name"),
                    "run_key", "source_prefix", format_utc_iso("m").alias("marker_ts"),
                    F.when(F.col("ok"), "SUCCESS").otherwise("FAILURE").alias("status"),
                    F.lit(started).cast("timestamp").alias("created_at"),
                    F.lit(ended).cast("timestamp").alias("ended_at")))
    runs = stored(runs, "ledger-rows")
    # One file, so that the ledger has all rows of the runs or none.
    runs.coalesce(1).write.mode("append").parquet(ledger_path)
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{run_dir}/result")


def resume_runs(spark: SparkSession, root: str, ledger_path: str, runs_path: str,
                config: LakeConfig = DEFAULT) -> None:
    """Finish the runs that have a whole plan but no row in the ledger yet."""
    fs, base = FS.filesystem(runs_path)
    from pyarrow import fs as pafs

    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return
    runs = [i.base_name for i in fs.get_file_info(pafs.FileSelector(base, recursive=False))]
    in_ledger = read_ledger(spark, ledger_path).select(F.substring_index("run_id", "-", 1).alias("run_id")).distinct()
    stopped = spark.createDataFrame([(r,) for r in runs], "run_id string").join(
        in_ledger, "run_id", "left_anti")
    for run_id in sorted(r.run_id for r in stopped.collect()):
        run_dir = f"{runs_path.rstrip('/')}/{run_id}"
        if is_stored(f"{run_dir}/plan"):
            _run_plan(spark, root, ledger_path, run_id, run_dir,
                      _dt.datetime.now(_dt.timezone.utc), config)


def ingest(spark: SparkSession, root: str, ledger_path: str, runs_path: str,
           cap: int = DEFAULT.batch_cap, config: LakeConfig = DEFAULT,
           late_members: bool = False, verify: bool = False) -> DataFrame:
    """Poll until no new ready batch remains; return every run's per-object result.

    `late_members` also moves files that came after their batch, to where it went.
    `verify` reads every copy back before its original is released, and stores the
    digests (see `pipelines.proof`).

    Output: run_key, source_key, dest_key, bronze_day, folder, rel_key, status
    ('moved', or 'failed' for all objects of a batch with a failed copy).
    """
    resume_runs(spark, root, ledger_path, runs_path, config)
    more = True
    while more:
        listed, fresh = _listed_batches(spark, root, ledger_path, runs_path, config, late_members, verify)
        # Uploads may have come while several runs went on, so landing is listed again after them.
        more = _launch_all(spark, root, ledger_path, runs_path, listed, fresh, cap, config, verify)[1] > 1
    return run_results(spark, runs_path)


def ingest_listed(spark: SparkSession, root: str, ledger_path: str, runs_path: str,
                  cap: int = DEFAULT.batch_cap, config: LakeConfig = DEFAULT,
                  late_members: bool = False, verify: bool = False) -> DataFrame:
    """`ingest` of what one listing of landing shows, for callers that learn of later uploads.

    Returns that listing, moved objects included: key, size, last_modified.
    """
    ensure_checkpoint_dir(spark)
    resume_runs(spark, root, ledger_path, runs_path, config)
    landing = stored(FS.list_objects(spark, root, config.landing), "listing")
    listed, fresh = _listed_batches(spark, root, ledger_path, runs_path, config, late_members, verify, landing)
    _launch_all(spark, root, ledger_path, runs_path, listed, fresh, cap, config, verify)
    return landing


def retry_failed_batches(spark: SparkSession, root: str, ledger_path: str, runs_path: str,
                         run_keys: list[str] | None = None, cap: int = DEFAULT.batch_cap,
                         config: LakeConfig = DEFAULT) -> DataFrame:
    """Move the batches whose last ingest run failed, or those of them named in `run_keys`.

    `ingest` never launches such a batch again, as the ledger holds its run
    key. A retry is a further run of that key and copies into a new bronze
    folder, so what the failed run left there is neither changed nor used. A
    batch that fails again can be retried again.
    Returns the columns of `ingest` and failed_run_id, the run that had failed.
    A retry that was stopped is finished first; its rows are in `run_results`.
    """
    ensure_checkpoint_dir(spark)
    resume_runs(spark, root, ledger_path, runs_path, config)
    listed = stored(waiting_objects(spark, root, runs_path, config), "waiting")
    last = last_ingest_runs(read_ledger(spark, ledger_path), config)
    failed = L.detect_batches(listed, config).join(
        last.where(F.col("last_status") == "FAILURE")
        .select("run_key", F.col("last_run_id").alias("failed_run_id")), "run_key")
    if run_keys is not None:
        failed = failed.where(F.col("run_key").isin(run_keys))
    failed = failed.checkpoint()
    moves, _ = _launch_all(spark, root, ledger_path, runs_path, listed, failed, cap, config)
    return moves.join(failed.select("run_key", "failed_run_id"), "run_key").select(
        "run_key", "failed_run_id", *RESULT_COLUMNS[1:])


def run_results(spark: SparkSession, runs_path: str) -> DataFrame:
    """Per-object results of every finished run under `runs_path`."""
    return read_stage(spark, runs_path, "result", RESULT_SCHEMA)


def read_stage(spark: SparkSession, runs_path: str, stage: str, schema: str) -> DataFrame:
    """What every run under `runs_path` that has stored `stage` whole put there."""
    fs, base = FS.filesystem(runs_path)
    from pyarrow import fs as pafs

    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    dirs = [i.path for i in fs.get_file_info(pafs.FileSelector(base, recursive=False))
            if i.type == pafs.FileType.Directory
            and fs.get_file_info(f"{i.path}/{stage}/_SUCCESS").type == pafs.FileType.File]
    if not dirs:
        return spark.createDataFrame([], schema)
    prefix = runs_path.rstrip("/")
    paths = [f"{prefix}/{d.rsplit('/', 1)[1]}/{stage}" for d in dirs]
    return spark.read.schema(schema).parquet(*paths)
