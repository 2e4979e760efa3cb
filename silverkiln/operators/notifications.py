"""Bucket notifications: deduplication, delivery lateness, reconciliation with
the listing, upload sessions and batch discovery without listing.

Notifications arrive at least once and out of order. Repeats share an
`event_id`; for one key the greatest `sequencer` is the latest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, LakeConfig
from silverkiln.functions import paths as P
from silverkiln.functions.text import decode_object_key
from silverkiln.functions.time import utc_day
from silverkiln.operators import landing
from silverkiln.operators.sessions import sessionize

EVENT_COLUMNS = ["event_id", "event_time", "event_name", "key", "size", "sequencer"]


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per event id: the earliest delivery's fields with the key
    decoded, the first receipt time and the number of deliveries.

    `min_by` is a declarative aggregate, so repeats are reduced map-side
    before the shuffle on event_id.
    """
    first = F.min_by(F.struct(*[c for c in EVENT_COLUMNS if c != "event_id"]), F.col("received_at"))
    return (events.groupBy("event_id").agg(
        first.alias("e"), F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("n_deliveries"))
        .select("event_id", "e.event_time", "e.event_name",
                decode_object_key("e.key").alias("key"), "e.size", "e.sequencer",
                "first_received", "n_deliveries"))


def event_lateness(deduped: DataFrame) -> DataFrame:
    """Delivery delay per UTC event date and event type."""
    delay = (F.unix_micros("first_received") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (deduped.select(utc_day("event_time").alias("event_date"), "event_name",
                           delay.alias("delay"), "n_deliveries")
            .groupBy("event_date", "event_name").agg(
                F.count(F.lit(1)).alias("n_events"),
                F.count_if(F.col("delay") > 300).alias("n_late"),
                F.max("delay").alias("max_delay_s"),
                F.count_if(F.col("n_deliveries") > 1).alias("n_redelivered")))


def latest_object_state(deduped: DataFrame) -> DataFrame:
    """Per decoded key, its latest event: key, event_name, event_time, size, exists."""
    last = F.max_by(F.struct("event_name", "event_time", "size"), F.col("sequencer"))
    return (deduped.groupBy("key").agg(last.alias("s"))
            .select("key", "s.event_name", "s.event_time", "s.size",
                    F.col("s.event_name").startswith("ObjectCreated").alias("exists")))


def events_vs_inventory(deduped: DataFrame, inventory: DataFrame,
                        config: LakeConfig = DEFAULT) -> DataFrame:
    """(key, issue) where notifications and the listing disagree on a landing key."""
    state = latest_object_state(deduped).where(F.col("key").startswith(config.landing))
    listed = (inventory.where(F.col("key").startswith(config.landing) & ~P.is_placeholder("key"))
              .select("key", F.col("size").alias("listed_size"), F.lit(True).alias("listed")))
    both = listed.join(state, "key", "full_outer")
    is_listed = F.coalesce(F.col("listed"), F.lit(False))
    issue = (F.when(is_listed & F.col("event_name").isNull(), F.lit("no_event"))
             .when(is_listed & ~F.col("exists"), F.lit("removed"))
             .when(~is_listed & F.col("exists"), F.lit("unlisted"))
             .when(is_listed & F.col("exists")
                   & ~F.col("size").eqNullSafe(F.col("listed_size")), F.lit("size_mismatch")))
    return both.select("key", issue.alias("issue")).where(F.col("issue").isNotNull())


def upload_sessions(deduped: DataFrame, gap_seconds: int = 600,
                    config: LakeConfig = DEFAULT) -> DataFrame:
    """Each landing top folder's object creations split by pauses longer than the gap."""
    pattern = "^" + config.landing + r"([^/]+)/(.+)"
    created = (deduped.where(F.col("event_name").startswith("ObjectCreated")
                             & F.col("key").rlike(pattern))
               .select(F.regexp_extract("key", pattern, 1).alias("top_folder"),
                       "event_time", F.coalesce("size", F.lit(0)).alias("size")))
    return sessionize(created, "top_folder", "event_time", gap_seconds, "size").select(
        "top_folder", "session_start", "session_end", "n_objects", "total_bytes")


def objects_from_events(deduped: DataFrame) -> DataFrame:
    """Manifest of the objects notifications say exist: key, size, last_modified
    (the event time of the key's latest event)."""
    return (latest_object_state(deduped).where(F.col("exists"))
            .select("key", "size", F.col("event_time").alias("last_modified")))


def ingest_from_events(deduped: DataFrame, ledger: DataFrame,
                       config: LakeConfig = DEFAULT) -> DataFrame:
    """Ready, never-launched batches found from notifications instead of a listing."""
    batches = landing.detect_batches(objects_from_events(deduped), config)
    return landing.new_batches(batches, ledger, config)
