"""Streaming sources for the lake's append-only feeds.

Feeds (notifications, object arrivals, appended table rows) land as Parquet
files in a folder; a file stream over that folder delivers them in arrival
order, `maxFilesPerTrigger` at a time, and remembers in its checkpoint which
files were consumed, so a restarted query neither repeats nor skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Files far older than the newest seen are still read: a backlog replayed in
# arrival order may carry modification times from long ago.
MAX_FILE_AGE = "36500d"


def feed(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame over the Parquet files of a feed folder."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(folder))


def run(query_builder, trigger: str | None = None):
    """Start a stream writer and, for `trigger=None`, drain what is available
    now and stop. A processing-time trigger such as '3 seconds' keeps the
    query running; the caller stops it."""
    if trigger is None:
        q = query_builder.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return query_builder.trigger(processingTime=trigger).start()
