"""The per-day record summary, maintained while rows are appended to the table.

A stateful streaming aggregation keyed by the (year, month, day) partition:
rows for a day seen long ago still update it (no watermark; the state holds
one small row per day). Each micro-batch rewrites the complete summary, so a
replayed micro-batch after a restart writes the same result and no row is
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverkiln.operators.loaded import daily_record_summary
from silverkiln.streaming.sources import feed, run

ROW_SCHEMA = ("record_id string, timestamp string, intrinsics string, results string, "
              "year int, month int, day int")


def run_daily_summary(spark: SparkSession, source: str, checkpoint: str, sink: str,
                      trigger: str | None = None):
    """Maintain the daily summary of the rows appended under `source` in `sink`."""
    summary = daily_record_summary(feed(spark, source, ROW_SCHEMA))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(sink)

    return run(summary.writeStream.outputMode("complete").foreachBatch(publish)
               .option("checkpointLocation", checkpoint), trigger)
