"""Notification streams: each event once, and batches found as markers arrive.

Both keep what they have emitted in their sink, written per micro-batch under
the micro-batch id: a micro-batch replayed after a restart overwrites its own
folder and compares only with earlier ones, so nothing is emitted twice or
lost, and every event id ever seen stays known (no watermark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, LakeConfig
from silverkiln.functions import paths as P
from silverkiln.functions.text import decode_object_key
from silverkiln.operators import landing as L
from silverkiln.sources.filesystem import filesystem
from silverkiln.streaming.sources import feed, run

EVENT_SCHEMA = ("event_id string, event_time timestamp, event_name string, bucket string, "
                "key string, size bigint, sequencer string, received_at timestamp")
FIRST_COLUMNS = ["event_id", "event_time", "event_name", "key", "size", "sequencer",
                 "first_received"]


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Earliest delivery of each event id in a set of deliveries, key decoded.

    `min_by` is reduced map-side, so repeats never travel whole."""
    fields = F.struct("event_time", "event_name", "key", "size", "sequencer")
    return (deliveries.groupBy("event_id")
            .agg(F.min_by(fields, F.col("received_at")).alias("e"),
                 F.min("received_at").alias("first_received"))
            .select("event_id", "e.event_time", "e.event_name",
                    decode_object_key("e.key").alias("key"), "e.size", "e.sequencer",
                    "first_received"))


def _earlier(spark: SparkSession, folder: str, batch_id: int, column: str) -> DataFrame:
    """One text column of what earlier micro-batches stored in `folder`; nothing
    if none has finished, as after a stop in the first one."""
    fs, base = filesystem(folder)
    fs.create_dir(base, recursive=True)
    stored = spark.read.schema(f"{column} string, batch_id bigint").parquet(folder)
    return stored.where(F.col("batch_id") < batch_id).select(column)


def run_event_dedup(spark: SparkSession, source: str, checkpoint: str, sink: str,
                    trigger: str | None = None, files_per_trigger: int = 1):
    """Emit each notification of the feed in `source` once, at its first
    delivery, into the Parquet folder `sink` (partitioned by batch_id)."""
    def per_batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        seen = _earlier(s, sink, batch_id, "event_id")
        firsts = first_deliveries(df).join(seen, "event_id", "left_anti")
        firsts.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return run(feed(spark, source, EVENT_SCHEMA, files_per_trigger).writeStream.foreachBatch(per_batch)
               .option("checkpointLocation", checkpoint), trigger)


def emitted_events(spark: SparkSession, sink: str) -> DataFrame:
    """Every event the dedup stream has emitted."""
    return spark.read.parquet(sink).select(*FIRST_COLUMNS)


def run_event_batches(spark: SparkSession, source: str, checkpoint: str, state_dir: str,
                      ledger: DataFrame, trigger: str | None = None,
                      config: LakeConfig = DEFAULT, files_per_trigger: int = 1):
    """Find ready batches from marker creations as notifications stream in.

    Each micro-batch stores its marker creations under its batch id, then
    recomputes the batch set from all markers stored so far (repeated
    deliveries collapse in the earliest creation time per marker), so the
    outermost-folder and smallest-key rules see every marker at once. The set
    is stored per micro-batch under `state_dir/batches`, and `state_dir/emitted`
    logs each run key once, in the micro-batch that first produced it.
    """
    root = state_dir.rstrip("/")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        markers = (df.where(F.col("event_name").startswith("ObjectCreated"))
                   .select(decode_object_key("key").alias("key"), "event_time")
                   .where(F.col("key").startswith(config.landing))
                   .where(P.is_marker("key", config)))
        markers.write.mode("overwrite").parquet(f"{root}/markers/batch_id={batch_id}")
        seen = (s.read.parquet(f"{root}/markers").where(F.col("batch_id") <= batch_id)
                .groupBy("key").agg(F.min("event_time").alias("last_modified"))
                .select("key", F.lit(0).cast("bigint").alias("size"), "last_modified"))
        snapshot = f"{root}/batches/batch_id={batch_id}"
        L.new_batches(L.detect_batches(seen, config), ledger, config) \
            .write.mode("overwrite").parquet(snapshot)
        current = s.read.parquet(snapshot)
        earlier = _earlier(s, f"{root}/emitted", batch_id, "run_key")
        current.join(earlier, "run_key", "left_anti").write.mode("overwrite").parquet(f"{root}/emitted/batch_id={batch_id}")

    return run(feed(spark, source, EVENT_SCHEMA, files_per_trigger).writeStream.foreachBatch(per_batch)
               .option("checkpointLocation", checkpoint), trigger)


def current_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """The batch set after the latest micro-batch of `run_event_batches`."""
    snapshots = spark.read.parquet(f"{state_dir.rstrip('/')}/batches")
    latest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == latest).drop("batch_id")
