"""Reports over bucket notifications and the scheduler's run ledger.

Functions take a session and the folder holding the tables. `*_SQL` constants
state the same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverkiln.config import DEFAULT
from silverkiln.operators import notifications as N
from silverkiln.operators import runs as R
from silverkiln.sources import tables as T


def _deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.event_dedup(T.object_events(spark, tables_dir))


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per notification event with decoded key and delivery count."""
    return _deduped(spark, tables_dir)


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delays per event day and type."""
    return N.event_lateness(_deduped(spark, tables_dir))


def events_vs_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing keys on which notifications and the listing disagree."""
    return N.events_vs_inventory(_deduped(spark, tables_dir), T.inventory(spark, tables_dir))


def upload_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 600) -> DataFrame:
    """Upload sessions per landing top folder."""
    return N.upload_sessions(_deduped(spark, tables_dir), gap_seconds)


def ingest_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ready batches found from notifications."""
    return N.ingest_from_events(_deduped(spark, tables_dir), T.run_ledger(spark, tables_dir))


def ledger_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, keys and launch span per job and status."""
    return R.ledger_status_summary(T.run_ledger(spark, tables_dir))


def consolidation_targets(spark: SparkSession, tables_dir: str,
                          offset_days: int = DEFAULT.consolidate_offset_days) -> DataFrame:
    """Day each consolidation run targeted."""
    return R.consolidation_targets(T.run_ledger(spark, tables_dir), offset_days)


def ledger_marker_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker instant and day of each ingest run."""
    return R.ledger_marker_times(T.run_ledger(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each batch that the ledger calls ingested lies whole in bronze."""
    return R.ingest_audit(T.run_ledger(spark, tables_dir), T.inventory(spark, tables_dir), T.object_events(spark, tables_dir))


def batch_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful ingest run from its batch's first upload to the loaded table."""
    return R.batch_timeline(T.run_ledger(spark, tables_dir), _deduped(spark, tables_dir))


# --- the same results stated in DuckDB SQL ---------------------------------

_DEDUP = """dedup AS (
  SELECT event_id, arg_min(event_time, received_at) AS event_time,
         arg_min(event_name, received_at) AS event_name,
         url_decode(replace(arg_min(key, received_at), '+', ' ')) AS key,
         arg_min(size, received_at) AS size, arg_min(sequencer, received_at) AS sequencer,
         min(received_at) AS first_received, count(*) AS n_deliveries
  FROM object_events GROUP BY event_id
), latest AS (
  SELECT key, arg_max(event_name, sequencer) AS event_name, arg_max(event_time, sequencer) AS event_time,
         arg_max(size, sequencer) AS size,
         starts_with(arg_max(event_name, sequencer), 'ObjectCreated') AS present
  FROM dedup GROUP BY key
)"""

EVENT_DEDUP_SQL = f"WITH {_DEDUP} SELECT * FROM dedup"

EVENT_LATENESS_SQL = f"""WITH {_DEDUP}, d AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_name,
         (epoch_us(first_received) - epoch_us(event_time)) / 1000000.0 AS delay, n_deliveries
  FROM dedup
)
SELECT event_date, event_name, count(*) AS n_events, count(*) FILTER (WHERE delay > 300) AS n_late,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE n_deliveries > 1) AS n_redelivered
FROM d GROUP BY event_date, event_name"""

EVENTS_VS_INVENTORY_SQL = f"""WITH {_DEDUP}, listed AS (
  SELECT key, size FROM bucket_inventory WHERE starts_with(key, 'uploads/') AND NOT ends_with(key, '/')
), ev AS (SELECT * FROM latest WHERE starts_with(key, 'uploads/'))
SELECT l.key, 'no_event' AS issue FROM listed l WHERE l.key NOT IN (SELECT key FROM ev)
UNION ALL SELECT l.key, 'removed' FROM listed l JOIN ev USING (key) WHERE NOT ev.present
UNION ALL SELECT ev.key, 'unlisted' FROM ev WHERE ev.present AND ev.key NOT IN (SELECT key FROM listed)
UNION ALL SELECT l.key, 'size_mismatch' FROM listed l JOIN ev USING (key)
  WHERE ev.present AND l.size IS DISTINCT FROM ev.size"""

UPLOAD_SESSIONS_SQL = f"""WITH {_DEDUP}, c AS (
  SELECT regexp_extract(key, '^uploads/([^/]+)/.+', 1) AS top_folder, event_time,
         coalesce(size, 0) AS size
  FROM dedup WHERE starts_with(event_name, 'ObjectCreated') AND regexp_matches(key, '^uploads/[^/]+/.+')
), g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 600000000
                 THEN 1 ELSE 0 END AS new
  FROM c WINDOW w AS (PARTITION BY top_folder ORDER BY event_time)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY top_folder ORDER BY event_time
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT top_folder, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_objects, sum(size)::BIGINT AS total_bytes
FROM s GROUP BY top_folder, sid"""

INGEST_FROM_EVENTS_SQL = f"""WITH {_DEDUP}, markers AS (
  SELECT key, regexp_extract(key, '^(.*/)', 1) AS source_prefix, event_time AS last_modified
  FROM latest
  WHERE present AND starts_with(key, 'uploads/') AND NOT ends_with(key, '/')
    AND lower(regexp_extract(key, '[^/]*$')) = 'intrinsics.json'
    AND regexp_extract(key, '^(.*/)', 1) <> 'uploads/'
), owners AS (
  SELECT m.* FROM markers m
  WHERE NOT EXISTS (SELECT 1 FROM markers o WHERE o.source_prefix <> m.source_prefix
                    AND starts_with(m.source_prefix, o.source_prefix))
), batches AS (
  SELECT 'ingest_' || source_prefix AS run_key, source_prefix, min(key) AS marker_key,
         arg_min(last_modified, key) AS last_modified,
         CAST(timezone('Europe/Madrid', arg_min(last_modified, key)) AS DATE) AS bronze_day
  FROM owners GROUP BY source_prefix
)
SELECT * FROM batches WHERE run_key NOT IN (
  SELECT run_key FROM run_ledger WHERE job_name = 'ingest_job' AND run_key IS NOT NULL)"""

LEDGER_STATUS_SUMMARY_SQL = """
WITH per_key AS (
  SELECT run_key, count(*) AS n FROM run_ledger WHERE run_key IS NOT NULL GROUP BY run_key
)
SELECT job_name, status, count(*) AS n_runs, count(DISTINCT l.run_key) AS n_run_keys,
       count(DISTINCT CASE WHEN p.n > 1 THEN l.run_key END) AS n_retried_keys,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM run_ledger l LEFT JOIN per_key p USING (run_key)
GROUP BY job_name, status"""

CONSOLIDATION_TARGETS_SQL = """
SELECT run_id, created_at, status, CAST(timezone('Europe/Madrid', created_at) AS DATE) AS target_day
FROM run_ledger WHERE job_name = 'consolidation_job'"""

LEDGER_MARKER_TIMES_SQL = r"""
WITH p AS (
  SELECT run_id, run_key, created_at,
         CASE WHEN regexp_full_match(marker_ts,
                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}')
              THEN coalesce(try_strptime(marker_ts, '%Y-%m-%dT%H:%M:%S.%f%z'),
                            try_strptime(marker_ts, '%Y-%m-%dT%H:%M:%S%z')) END AS parsed
  FROM run_ledger WHERE job_name = 'ingest_job'
)
SELECT run_id, run_key, coalesce(parsed, created_at) AS marker_time,
       CAST(timezone('Europe/Madrid', coalesce(parsed, created_at)) AS DATE) AS marker_day,
       parsed IS NULL AS fallback
FROM p"""


INGEST_AUDIT_SQL = rf"""WITH {_DEDUP}, marker_times AS ({LEDGER_MARKER_TIMES_SQL}), runs AS (
  SELECT run_key, substr(run_key, 8) AS prefix, regexp_extract(rtrim(substr(run_key, 8), '/'), '[^/]*$') AS folder,
         arg_max(marker_day, (created_at, run_id)) AS bronze_day
  FROM run_ledger JOIN marker_times USING (run_id, run_key)
  WHERE status = 'SUCCESS' AND regexp_full_match(run_key, 'ingest_uploads/.+/', 's') GROUP BY ALL
), objects AS (
  SELECT key FROM bucket_inventory WHERE NOT ends_with(key, '/')
), bronze AS (
  SELECT r.run_key, regexp_extract(key, '^data/[^/]*/[^/]*/[^/]*/[^/]*/') AS home,
         regexp_extract(key, '^data/[^/]*/[^/]*/[^/]*/[^/]*/(.*)$', 1, 's') AS rel
  FROM runs r JOIN objects o ON starts_with(o.key, 'data/' || strftime(r.bronze_day, '%Y/%m/%d') || '/' || r.folder || '_')
    AND regexp_full_match(substr(o.key, length('data/YYYY/MM/DD/' || r.folder || '_') + 1), '[0-9a-f]{{6}}/.*', 's')
), removed AS (
  SELECT DISTINCT key FROM dedup WHERE starts_with(event_name, 'ObjectRemoved') AND NOT ends_with(key, '/')
), counted AS (SELECT run_key, bronze_day,
       (SELECT count(DISTINCT home) FROM bronze b WHERE b.run_key = r.run_key) AS n_folders,
       (SELECT count(DISTINCT rel) FROM bronze b WHERE b.run_key = r.run_key) AS n_bronze,
       (SELECT count(*) FROM objects o WHERE starts_with(o.key, r.prefix)) AS n_left,
       (SELECT count(*) FROM removed d WHERE starts_with(d.key, r.prefix)
          AND substr(d.key, length(r.prefix) + 1) NOT IN (SELECT rel FROM bronze b WHERE b.run_key = r.run_key)) AS n_lost
  FROM runs r
)
SELECT *, n_bronze > 0 AND n_lost = 0 AS complete FROM counted"""

BATCH_TIMELINE_SQL = rf"""WITH {_DEDUP}, marker_times AS ({LEDGER_MARKER_TIMES_SQL}), runs AS (
  SELECT run_id, run_key, created_at, ended_at, marker_time, marker_day,
         CASE WHEN regexp_full_match(run_key, 'ingest_uploads/.+/', 's') THEN substr(run_key, 8) END AS prefix
  FROM run_ledger JOIN marker_times USING (run_id, run_key) WHERE status = 'SUCCESS'
  UNION ALL SELECT run_id, NULL, created_at, ended_at, marker_time, marker_day, NULL
  FROM run_ledger l JOIN marker_times USING (run_id) WHERE status = 'SUCCESS' AND l.run_key IS NULL
), bounded AS (
  SELECT *, (SELECT max(created_at) FROM runs o WHERE o.run_key = r.run_key AND o.created_at < r.created_at) AS previous FROM runs r
), uploads AS (
  SELECT b.run_id, min(d.event_time) AS first_upload FROM bounded b JOIN dedup d ON starts_with(d.key, b.prefix)
  WHERE starts_with(d.event_name, 'ObjectCreated') AND NOT ends_with(d.key, '/') AND d.event_time <= b.created_at
    AND (b.previous IS NULL OR d.event_time > b.previous) GROUP BY 1
), timed AS (
  SELECT run_id, run_key, first_upload, marker_time, marker_day AS bronze_day, ended_at AS ingested_at,
         (SELECT min(c.ended_at) FROM run_ledger c WHERE c.job_name = 'consolidation_job' AND c.status = 'SUCCESS'
            AND CAST(timezone('Europe/Madrid', c.created_at) AS DATE) = marker_day AND c.created_at >= b.ended_at) AS loaded_at
  FROM bounded b LEFT JOIN uploads USING (run_id)
)
SELECT *, (epoch_us(loaded_at) - epoch_us(marker_time)) / 1000000.0 AS seconds_to_table FROM timed"""
