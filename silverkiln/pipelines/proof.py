"""Proof that moved batches are whole: digests of the copies, and later checks against them.

Once the released originals have gone, bronze holds the only copy of a batch. A
run with `verify` stores the length and MD5 of every object that it moved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, LakeConfig
from silverkiln.functions.paths import is_data_file
from silverkiln.pipelines.ingest import copy_partitions, ingest, plan_late_members, read_stage, run_results, waiting_objects
from silverkiln.session import ensure_checkpoint_dir, stored
from silverkiln.sources import filesystem as FS


def verified_moves(spark: SparkSession, runs_path: str) -> DataFrame:
    """Every object of the runs with its digests: run_key, source_key, dest_key, n_bytes,
    source_md5, dest_md5 (null without a copy), status. Runs without `verify` have null digests."""
    copies = read_stage(spark, runs_path, "copies", FS.PROOF_SCHEMA).select(
        F.col("key").alias("source_key"), "dest_key", "n_bytes", "source_md5", "dest_md5")
    return run_results(spark, runs_path).join(copies.hint("merge"), ["source_key", "dest_key"], "left").select(
        "run_key", "source_key", "dest_key", "n_bytes", "source_md5", "dest_md5", "status")


def verified_ingest(spark: SparkSession, root: str, ledger_path: str, runs_path: str,
                    cap: int = DEFAULT.batch_cap, config: LakeConfig = DEFAULT) -> DataFrame:
    """`ingest` that reads every copy back first. A batch with a missing or differing copy
    releases none of its originals, and the others go on. Returns `verified_moves`."""
    ingest(spark, root, ledger_path, runs_path, cap, config, verify=True)
    return verified_moves(spark, runs_path)


def check_bronze(spark: SparkSession, root: str, runs_path: str) -> DataFrame:
    """Read the moved objects again and name those that are no longer what was moved:
    run_key, dest_key, problem (missing or changed). Objects without a stored digest are not judged."""
    ensure_checkpoint_dir(spark)
    moved = verified_moves(spark, runs_path).where("status = 'moved' AND dest_md5 IS NOT NULL").select(
        "run_key", "dest_key", "n_bytes", "dest_md5")
    # Dealt by key, so that no task reads a large batch alone.
    now = FS.digest_objects(moved.repartition(copy_partitions(spark, moved.count()), "dest_key"), root, "dest_key").select(
        F.col("key").alias("dest_key"), F.col("md5"), F.col("n_bytes").alias("n_now"))
    same = (F.col("md5") == F.col("dest_md5")) & (F.col("n_now") == F.col("n_bytes"))
    return (moved.join(now, "dest_key").where(F.col("md5").isNull() | ~same)
            .select("run_key", "dest_key", F.when(F.col("md5").isNull(), "missing").otherwise("changed").alias("problem")))


def collect_stragglers(spark: SparkSession, root: str, runs_path: str, ledger_path: str,
                       config: LakeConfig = DEFAULT) -> DataFrame:
    """Bring landing objects whose batch was moved before into the batch's bronze folder.

    They are the files that arrived after their batch was moved; no run takes
    them up, as their run key is known. A straggler counts as moved only once its
    copy reads back the same. Nothing in bronze is overwritten: if another object
    has that place, the straggler counts as failed. The moved ones are stored as
    a run of their own under `runs_path`; after a stop or a failure the next call
    goes on with the rest.

    Returns run_key, source_key, dest_key, bronze_day, rel_key, status (moved or
    failed). `days_to_rebuild` names the days that need a new consolidation.
    """
    ensure_checkpoint_dir(spark)
    waiting = stored(waiting_objects(spark, root, runs_path, config), "waiting")
    plan = plan_late_members(spark, waiting, ledger_path, runs_path, config).checkpoint()
    run_dir = f"{runs_path.rstrip('/')}/{uuid.uuid4().hex}"
    dealt = plan.repartition(copy_partitions(spark, plan.count()), "key")
    FS.copy_objects(dealt, root, verify=True, keep_existing=True).write.parquet(f"{run_dir}/copies")
    copies = spark.read.schema(FS.PROOF_SCHEMA).parquet(f"{run_dir}/copies").select("key", "ok")
    moves = plan.join(copies.hint("merge"), "key").select(
        "run_key", F.col("key").alias("source_key"), "dest_key", "bronze_day", "folder", "rel_key",
        F.when(F.col("ok"), "moved").otherwise("failed").alias("status"), "size", "last_modified").checkpoint()
    moves.where("status = 'moved'").write.parquet(f"{run_dir}/result")
    return moves.select("run_key", "source_key", "dest_key", "bronze_day", "rel_key", "status")


def days_to_rebuild(moves: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """The bronze days that gained a data file through these moves: bronze_day, n_data_files."""
    return (moves.where((F.col("status") == "moved") & is_data_file("dest_key", config))
            .groupBy("bronze_day").agg(F.count(F.lit(1)).alias("n_data_files")))
