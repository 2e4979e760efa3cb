"""Gap-based sessions per key that stay parallel when one key is hot.

A plain `lag` window over one key sends all of that key's events to one task.
Here events are first sessionized inside (key, time bucket) slices in
parallel, giving session pieces; pieces are far fewer than events, and a
second pass over the pieces of each key joins neighbours whose gap is within
the limit. The result equals sessionizing each key's full event sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _runs(df: DataFrame, part: list[str], start: str, end: str, gap_us: int) -> DataFrame:
    """Label rows ordered by `start` within `part` with a run id that grows
    whenever the gap from the running latest `end` exceeds `gap_us`."""
    order = Window.partitionBy(*part).orderBy(start, end)
    prev_end = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col(start) - prev_end > gap_us), 1).otherwise(0)
    return (df.withColumn("_new", new)
            .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_new"))


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, weight: str,
               bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of `ts` per `key`: a new session starts when the gap to the
    previous event exceeds `gap_seconds` (an equal gap continues it).

    Output: key, session_start, session_end, n_objects (events),
    total_bytes (sum of `weight`).
    """
    gap_us = gap_seconds * 1_000_000
    events = df.select(
        F.col(key).alias("k"),
        F.unix_micros(ts).alias("t"),
        F.col(weight).cast("bigint").alias("w"),
    ).withColumn("b", F.floor(F.col("t") / (bucket_seconds * 1_000_000)))
    pieces = (_runs(events.withColumn("t_end", F.col("t")), ["k", "b"], "t", "t_end", gap_us)
              .groupBy("k", "b", "_run").agg(
                  F.min("t").alias("s"), F.max("t").alias("e"),
                  F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")))
    sessions = (_runs(pieces.drop("_run"), ["k"], "s", "e", gap_us)
                .groupBy("k", "_run").agg(
                    F.min("s").alias("s"), F.max("e").alias("e"),
                    F.sum("n").alias("n"), F.sum("w").alias("w")))
    return sessions.select(
        F.col("k").alias(key),
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros("e").alias("session_end"),
        F.col("n").cast("bigint").alias("n_objects"),
        F.coalesce(F.col("w"), F.lit(0)).cast("bigint").alias("total_bytes"))
