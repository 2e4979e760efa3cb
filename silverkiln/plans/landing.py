"""Landing-zone and bucket reports over the lake tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. The `*_SQL` constants state the same results in DuckDB SQL
over views named after the tables; the test suite runs both and compares.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from silverkiln.config import DEFAULT
from silverkiln.operators import landing as L
from silverkiln.operators import runs as R
from silverkiln.operators import storage as S
from silverkiln.sources import tables as T

LANDING_AS_OF = _dt.datetime(2024, 4, 1, tzinfo=_dt.timezone.utc)


def _batches(spark: SparkSession, tables_dir: str):
    inv = T.inventory(spark, tables_dir)
    return inv, L.detect_batches(inv)


def list_objects(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT.landing) -> DataFrame:
    """Manifest of one zone: key, rel_key, size, last_modified."""
    return L.objects_under(T.inventory(spark, tables_dir), prefix)


def detect_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready upload folders with run key, marker and marker day."""
    return _batches(spark, tables_dir)[1]


def new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready folders never launched before."""
    inv, b = _batches(spark, tables_dir)
    return L.new_batches(b, T.run_ledger(spark, tables_dir))


def limit_batches(spark: SparkSession, tables_dir: str, cap: int = DEFAULT.batch_cap) -> DataFrame:
    """Batches one poll admits from the first `cap` markers in key order."""
    inv, b = _batches(spark, tables_dir)
    return L.limit_batches(inv, b, T.run_ledger(spark, tables_dir), cap)


def batch_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing object of every ready batch."""
    inv, b = _batches(spark, tables_dir)
    return L.batch_members(inv, b)


def plan_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze destination of every batch member."""
    inv, b = _batches(spark, tables_dir)
    return L.plan_moves(inv, b, uids=L.distinct_uids(b)).select("run_key", "key", "bronze_day", "folder", "rel_key",
                                       "dest_key")


def batch_object_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes, data files and markers per ready batch."""
    inv, b = _batches(spark, tables_dir)
    return L.batch_object_counts(inv, b)


def landing_backlog(spark: SparkSession, tables_dir: str, as_of=LANDING_AS_OF) -> DataFrame:
    """Unowned landing objects per top folder with their age."""
    inv, b = _batches(spark, tables_dir)
    return L.landing_backlog(inv, b, as_of)


def marker_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odd marker files of the landing and bronze zones."""
    inv, b = _batches(spark, tables_dir)
    return L.marker_anomalies(inv, b)


def largest_batches(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top ready batches by bytes to move."""
    inv, b = _batches(spark, tables_dir)
    return L.largest_batches(L.batch_object_counts(inv, b), k)


def unusual_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that commonly break file-based readers."""
    return S.unusual_keys(T.inventory(spark, tables_dir))


def zone_storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and bytes per zone and dated folder."""
    return S.zone_storage_usage(T.inventory(spark, tables_dir))


def hourly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object writes per local hour and zone."""
    return S.hourly_arrivals(T.inventory(spark, tables_dir))


def approx_object_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate object size quantiles per zone and extension."""
    return S.object_size_quantiles(T.inventory(spark, tables_dir))


def failed_batches_to_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready batches whose last ingest run failed."""
    inv, b = _batches(spark, tables_dir)
    return R.failed_batches_to_retry(b, L.batch_object_counts(inv, b),
                                     T.run_ledger(spark, tables_dir))


def reuploaded_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready batches whose prefix was already ingested successfully."""
    inv, b = _batches(spark, tables_dir)
    return R.reuploaded_prefixes(b, L.batch_object_counts(inv, b),
                                 T.run_ledger(spark, tables_dir))


def pending_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidation load per upload day from batches still waiting."""
    inv, b = _batches(spark, tables_dir)
    ledger = T.run_ledger(spark, tables_dir)
    return R.pending_by_day(L.new_batches(b, ledger), L.batch_object_counts(inv, b))


def late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting batches of days whose consolidation already ran."""
    inv, b = _batches(spark, tables_dir)
    ledger = T.run_ledger(spark, tables_dir)
    return R.late_batches(L.new_batches(b, ledger), ledger)


def path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bucket key split into its parts, for ad-hoc key analysis."""
    return S.path_parts(T.inventory(spark, tables_dir))


def batch_upload_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each ready batch took to upload and whether its marker came last."""
    inv, b = _batches(spark, tables_dir)
    return L.batch_upload_spans(inv, b)


# --- the same results stated in DuckDB SQL ---------------------------------

_OBJECTS = """objects AS (
  SELECT key, size, last_modified FROM bucket_inventory
  WHERE starts_with(key, 'uploads/') AND NOT ends_with(key, '/')
)"""

_MARKERS = """markers AS (
  SELECT key, regexp_extract(key, '^(.*/)', 1) AS source_prefix, last_modified
  FROM objects WHERE lower(regexp_extract(key, '[^/]*$')) = 'intrinsics.json'
    AND regexp_extract(key, '^(.*/)', 1) <> 'uploads/'
)"""

_BATCHES = f"""{_OBJECTS}, {_MARKERS}, owners AS (
  SELECT m.* FROM markers m
  WHERE NOT EXISTS (SELECT 1 FROM markers o WHERE o.source_prefix <> m.source_prefix
                    AND starts_with(m.source_prefix, o.source_prefix))
), batches AS (
  SELECT 'ingest_' || source_prefix AS run_key, source_prefix, min(key) AS marker_key,
         arg_min(last_modified, key) AS last_modified,
         CAST(timezone('Europe/Madrid', arg_min(last_modified, key)) AS DATE) AS bronze_day
  FROM owners GROUP BY source_prefix
), launched AS (
  SELECT DISTINCT run_key FROM run_ledger WHERE job_name = 'ingest_job' AND run_key IS NOT NULL
), members AS (
  SELECT b.run_key, b.source_prefix, b.last_modified AS marker_modified, b.bronze_day,
         o.key, substr(o.key, length(b.source_prefix) + 1) AS rel_key, o.size, o.last_modified
  FROM objects o JOIN batches b ON starts_with(o.key, b.source_prefix)
), counts AS (
  SELECT run_key, count(*) AS n_objects, coalesce(sum(size), 0)::BIGINT AS total_bytes,
         count(*) FILTER (WHERE ends_with(lower(key), '/data.csv')) AS n_data_files,
         count(*) FILTER (WHERE lower(regexp_extract(key, '[^/]*$')) = 'intrinsics.json')
           AS n_markers
  FROM members GROUP BY run_key
)"""

LIST_OBJECTS_SQL = """
SELECT key, substr(key, length('uploads/') + 1) AS rel_key, size, last_modified
FROM bucket_inventory WHERE starts_with(key, 'uploads/') AND NOT ends_with(key, '/')
"""

DETECT_BATCHES_SQL = f"WITH {_BATCHES} SELECT * FROM batches"

NEW_BATCHES_SQL = f"""WITH {_BATCHES}
SELECT * FROM batches WHERE run_key NOT IN (SELECT run_key FROM launched)"""

LIMIT_BATCHES_SQL = f"""WITH {_BATCHES}, kept AS (
  SELECT key, row_number() OVER (ORDER BY key) AS position FROM markers ORDER BY key LIMIT 500
)
SELECT b.run_key, b.source_prefix, b.marker_key, b.last_modified, b.bronze_day,
       CAST(min(k.position) AS INTEGER) AS position
FROM kept k JOIN batches b ON starts_with(k.key, b.source_prefix)
WHERE b.run_key NOT IN (SELECT run_key FROM launched)
GROUP BY ALL"""

BATCH_MEMBERS_SQL = f"""WITH {_BATCHES}
SELECT run_key, key, rel_key, size, last_modified FROM members"""

PLAN_MOVES_SQL = f"""WITH {_BATCHES}, named AS (
  SELECT DISTINCT run_key, bronze_day, regexp_extract(rtrim(source_prefix, '/'), '[^/]*$') AS folder,
         CAST('0x' || left(sha256(source_prefix || '|' || CAST(epoch_us(marker_modified) AS VARCHAR)), 6) AS BIGINT) AS n
  FROM members
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY folder, bronze_day ORDER BY n, run_key) AS rank FROM named
), settled AS (
  SELECT run_key, folder, printf('%06x', rank + max(n - rank) OVER (PARTITION BY folder, bronze_day ORDER BY rank)) AS uid FROM ranked
)
SELECT run_key, key, bronze_day, folder, rel_key,
       'data/' || strftime(bronze_day, '%Y/%m/%d') || '/' || folder || '_' || uid || '/' || rel_key
         AS dest_key
FROM members JOIN settled USING (run_key)"""

BATCH_OBJECT_COUNTS_SQL = f"WITH {_BATCHES} SELECT * FROM counts"

LANDING_BACKLOG_SQL = f"""WITH {_BATCHES}, rest AS (
  SELECT o.*, substr(o.key, length('uploads/') + 1) AS rel FROM objects o
  WHERE o.key NOT IN (SELECT key FROM members)
)
SELECT CASE WHEN strpos(rel, '/') > 0 THEN split_part(rel, '/', 1) ELSE '' END AS top_folder,
       count(*) AS n_objects, coalesce(sum(size), 0)::BIGINT AS total_bytes,
       min(last_modified) AS oldest, max(last_modified) AS newest,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(min(last_modified)))
                  / 3600000000.0) AS BIGINT) AS age_hours
FROM rest GROUP BY 1"""

MARKER_ANOMALIES_SQL = f"""WITH {_BATCHES}, all_markers AS (
  SELECT key, size, last_modified, regexp_extract(key, '^(.*/)', 1) AS folder,
         CASE WHEN starts_with(key, 'uploads/') THEN 'uploads/'
              ELSE regexp_extract(key, '^(data/[^/]+/[^/]+/[^/]+/[^/]+/)', 1) END AS scope
  FROM bucket_inventory
  WHERE (starts_with(key, 'uploads/') OR starts_with(key, 'data/')) AND NOT ends_with(key, '/')
    AND lower(regexp_extract(key, '[^/]*$')) = 'intrinsics.json'
), issues AS (
  SELECT key, 'root' AS issue FROM all_markers WHERE folder = 'uploads/'
  UNION ALL SELECT key, 'case' FROM all_markers WHERE regexp_extract(key, '[^/]*$') <> 'intrinsics.json'
  UNION ALL SELECT key, 'empty' FROM all_markers WHERE size = 0
  UNION ALL SELECT DISTINCT m.key, 'nested' FROM all_markers m JOIN all_markers o
    ON m.scope <> '' AND o.folder NOT IN (m.folder, 'uploads/') AND starts_with(m.folder, o.folder)
       AND length(o.folder) >= length(m.scope) AND starts_with(o.folder, m.scope)
  UNION ALL SELECT m.key, 'early' FROM all_markers m JOIN batches b ON m.folder = b.source_prefix
    WHERE starts_with(m.key, 'uploads/') AND m.last_modified < (
      SELECT max(x.last_modified) FROM members x WHERE x.run_key = b.run_key AND x.key <> m.key)
)
SELECT * FROM issues"""

LARGEST_BATCHES_SQL = f"""WITH {_BATCHES}, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, run_key) AS INTEGER) AS rank,
         run_key, n_objects, total_bytes FROM counts
)
SELECT * FROM ranked WHERE rank <= 20"""

UNUSUAL_KEYS_SQL = r"""
SELECT key, 'space' AS issue FROM bucket_inventory WHERE strpos(key, ' ') > 0
UNION ALL SELECT key, 'glob' FROM bucket_inventory WHERE regexp_matches(key, '[\[\]*?{}]')
UNION ALL SELECT key, 'hidden' FROM bucket_inventory WHERE regexp_matches(key, '(^|/)[._]')
UNION ALL SELECT key, 'non_ascii' FROM bucket_inventory WHERE regexp_matches(key, '[^\x00-\x7F]')
UNION ALL SELECT key, 'placeholder' FROM bucket_inventory WHERE ends_with(key, '/')
UNION ALL SELECT key, 'empty' FROM bucket_inventory WHERE size = 0 AND NOT ends_with(key, '/')
"""

ZONE_STORAGE_USAGE_SQL = r"""
WITH k AS (
  SELECT split_part(key, '/', 1) AS zone, size, ends_with(key, '/') AS ph,
         CASE WHEN regexp_matches(key, '^data/\d{4}/\d{2}/\d{2}/')
                THEN TRY_CAST(regexp_replace(key, '^data/(\d{4})/(\d{2})/(\d{2})/.*$', '\1-\2-\3') AS DATE)
              WHEN regexp_matches(key, '^silver/year=\d{4}/month=\d{2}/day=\d{2}/')
                THEN TRY_CAST(regexp_replace(key, '^silver/year=(\d{4})/month=(\d{2})/day=(\d{2})/.*$', '\1-\2-\3') AS DATE)
         END AS day
  FROM bucket_inventory
)
SELECT zone, day, count(*) FILTER (WHERE NOT ph) AS n_objects,
       coalesce(sum(size) FILTER (WHERE NOT ph), 0)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE NOT ph AND size = 0) AS n_zero_byte,
       count(*) FILTER (WHERE ph) AS n_placeholders
FROM k GROUP BY zone, day"""

HOURLY_ARRIVALS_SQL = """
WITH w AS (
  SELECT timezone('Europe/Madrid', last_modified) AS t, split_part(key, '/', 1) AS zone, size
  FROM bucket_inventory WHERE NOT ends_with(key, '/')
)
SELECT CAST(t AS DATE) AS local_date, CAST(hour(t) AS INTEGER) AS local_hour, zone,
       count(*) AS n_objects, coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM w GROUP BY 1, 2, 3"""

FAILED_BATCHES_TO_RETRY_SQL = f"""WITH {_BATCHES}, last AS (
  SELECT run_key, arg_max(run_id, (created_at, run_id)) AS last_run_id,
         arg_max(status, (created_at, run_id)) AS status,
         arg_max(ended_at, (created_at, run_id)) AS failed_at
  FROM run_ledger WHERE job_name = 'ingest_job' AND run_key IS NOT NULL GROUP BY run_key
)
SELECT b.run_key, l.last_run_id, l.failed_at, c.n_objects, c.total_bytes
FROM batches b JOIN last l USING (run_key) LEFT JOIN counts c USING (run_key)
WHERE l.status = 'FAILURE'"""

REUPLOADED_PREFIXES_SQL = f"""WITH {_BATCHES}, ok AS (
  SELECT run_key, max(ended_at) AS succeeded_at FROM run_ledger
  WHERE job_name = 'ingest_job' AND status = 'SUCCESS' AND run_key IS NOT NULL GROUP BY run_key
)
SELECT b.run_key, ok.succeeded_at, b.last_modified AS marker_modified, c.n_objects,
       coalesce(b.last_modified > ok.succeeded_at, false) AS newer_upload
FROM batches b JOIN ok USING (run_key) LEFT JOIN counts c USING (run_key)"""

PENDING_BY_DAY_SQL = f"""WITH {_BATCHES}
SELECT b.bronze_day, count(*) AS n_batches, coalesce(sum(c.n_objects), 0)::BIGINT AS n_objects,
       coalesce(sum(c.total_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(c.n_data_files), 0)::BIGINT AS n_data_files,
       count(*) FILTER (WHERE coalesce(c.n_data_files, 0) = 0) AS n_empty_batches
FROM batches b LEFT JOIN counts c USING (run_key)
WHERE b.run_key NOT IN (SELECT run_key FROM launched)
GROUP BY b.bronze_day"""

LATE_BATCHES_SQL = f"""WITH {_BATCHES}, done AS (
  SELECT CAST(timezone('Europe/Madrid', created_at) AS DATE) AS bronze_day,
         max(ended_at) AS consolidated_at
  FROM run_ledger WHERE job_name = 'consolidation_job' AND status = 'SUCCESS' GROUP BY 1
)
SELECT b.run_key, b.bronze_day, b.last_modified AS marker_modified, d.consolidated_at
FROM batches b JOIN done d USING (bronze_day)
WHERE b.run_key NOT IN (SELECT run_key FROM launched)"""

PATH_PARTS_SQL = """
WITH k AS (
  SELECT key, split_part(key, '/', 1) AS zone,
         substr(key, length(split_part(key, '/', 1)) + 2) AS rest,
         regexp_extract(key, '[^/]*$') AS last
  FROM bucket_inventory
)
SELECT key, zone, CASE WHEN strpos(rest, '/') > 0 THEN split_part(rest, '/', 1) ELSE '' END
         AS top_folder,
       regexp_extract(key, '^(.*/)', 1) AS parent, last AS basename,
       CASE WHEN strpos(last, '.') > 0 THEN lower(regexp_extract(last, '[^.]*$')) ELSE '' END
         AS ext,
       CAST(length(key) - length(replace(key, '/', '')) AS INTEGER) AS depth,
       ends_with(key, '/') AS is_placeholder
FROM k"""

BATCH_UPLOAD_SPANS_SQL = f"""WITH {_BATCHES}
SELECT run_key, min(last_modified) AS first_write, max(last_modified) AS last_write,
       marker_modified AS marker_time, count(*) AS n_objects,
       (epoch_us(max(last_modified)) - epoch_us(min(last_modified))) / 1000000.0 AS span_seconds,
       marker_modified >= max(last_modified) AS marker_last
FROM members GROUP BY run_key, marker_modified"""
