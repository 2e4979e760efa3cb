"""Reports over the loaded record table and the camera registry.

Functions take a session and the folder holding the tables. `*_SQL` constants
state the same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.config import DAY_COLUMNS
from silverkiln.operators import graph as G
from silverkiln.operators import history as H
from silverkiln.operators import loaded as LD
from silverkiln.operators import measures as M
from silverkiln.operators import quality as Q
from silverkiln.operators import structure as ST
from silverkiln.pipelines import tables as TB
from silverkiln.session import scratch_path
from silverkiln.sources import tables as T


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.loaded_records(spark, tables_dir)


def daily_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded day: records, records with results, lowest and highest id."""
    return LD.daily_record_summary(_loaded(spark, tables_dir))


def day_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded day: exact repeats and whether the day was loaded twice."""
    return LD.day_duplicate_profile(_loaded(spark, tables_dir))


def dedup_day_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table with exact repeated rows removed within each day."""
    return LD.dedup_day_records(_loaded(spark, tables_dir))


def record_id_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded day: missing, placeholder, untrimmed and malformed ids."""
    return LD.record_id_quality(_loaded(spark, tables_dir))


def timestamp_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded day: rows per capture-time text format."""
    return LD.timestamp_format_profile(_loaded(spark, tables_dir))


def capture_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded day: how far capture days lie from the upload day."""
    return LD.capture_lag(_loaded(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded day: rows and an estimate of distinct record ids."""
    return LD.approx_distinct_ids(_loaded(spark, tables_dir))


def measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed grading measures of every loaded record."""
    return M.measurements(_loaded(spark, tables_dir))


def calibration_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct camera calibrations with use counts and days."""
    return M.calibration_versions(_loaded(spark, tables_dir))


def calibration_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's calibration changes in order of first use."""
    return M.calibration_changes(M.calibration_versions(_loaded(spark, tables_dir)))


def device_daily_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and day: records, graded records, fat depth statistics."""
    return M.device_daily_measures(_loaded(spark, tables_dir))


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: share of graded carcasses per normalised grade."""
    return M.grade_distribution(_loaded(spark, tables_dir))


def site_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and day: records, cameras and mean fat depth."""
    return M.site_daily_summary(_loaded(spark, tables_dir), T.devices(spark, tables_dir))


def unregistered_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera serials in records that the registry lacks."""
    return M.unregistered_serials(_loaded(spark, tables_dir), T.devices(spark, tables_dir))


def device_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered camera: records, days active and records after retirement."""
    return M.device_activity(_loaded(spark, tables_dir), T.devices(spark, tables_dir))


def approx_fat_depth_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fat depth quantiles per plant."""
    return M.fat_depth_quantiles(_loaded(spark, tables_dir), T.devices(spark, tables_dir))


def approx_top_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cameras with most loaded records."""
    return M.top_serials(_loaded(spark, tables_dir))


def data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic data tests of the loaded table."""
    return Q.data_tests(_loaded(spark, tables_dir), T.devices(spark, tables_dir))


def camera_silent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-service cameras without records on days their plant recorded."""
    return M.camera_silent_days(_loaded(spark, tables_dir), T.devices(spark, tables_dir))


def replacement_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's chain of replacements back to the original installation."""
    return G.replacement_chains(T.devices(spark, tables_dir))


def snapshot_history(spark: SparkSession, tables_dir: str,
                     table: str = "data_consolidated_history") -> DataFrame:
    """Type-2 history of each record id, written to its own table and read back."""
    history = H.snapshot_history(_loaded(spark, tables_dir))
    return TB.replace_table(spark, history, table)


def current_records(spark: SparkSession, tables_dir: str,
                    table: str = "data_consolidated_current") -> DataFrame:
    """Latest version of every record id, upserted from all loaded days into a
    keyed table and read back."""
    current = H.merge_days(None, _loaded(spark, tables_dir))
    return TB.replace_table(spark, current, table)


# Ad-hoc question answered through the SQL surface: per plant, the three
# cameras with most graded records, with their share of the plant's records.
SITE_TOP_CAMERAS_QUERY = """
WITH rec AS (
  SELECT get_json_object(intrinsics, '$.serial') AS serial,
         get_json_object(results, '$.grade') IS NOT NULL AS graded
  FROM data_consolidated
), per_camera AS (
  SELECT lower(trim(d.site)) AS site, r.serial, count(*) AS n_rows,
         count_if(r.graded) AS n_graded
  FROM rec r JOIN devices d ON r.serial = d.serial
  GROUP BY lower(trim(d.site)), r.serial
)
SELECT * FROM (
  SELECT site, serial, n_rows, n_graded,
         n_rows / sum(n_rows) OVER (PARTITION BY site) AS share_of_site,
         rank() OVER (PARTITION BY site ORDER BY n_graded DESC, serial) AS rank_in_site
  FROM per_camera
) WHERE rank_in_site <= 3
"""


def sql_query(spark: SparkSession, tables_dir: str, text: str = SITE_TOP_CAMERAS_QUERY,
              args: dict | None = None) -> DataFrame:
    """Run a user's SQL over the loaded table and the registry."""
    TB.register_views(spark, {"data_consolidated": _loaded(spark, tables_dir),
                              "devices": T.devices(spark, tables_dir)})
    return TB.run_sql(spark, text, args)


# Example models: typed measures, then a daily per-plant rollup built on them.
MODELS = (
    ("graded_records", """
        SELECT record_id, year, month, day,
               get_json_object(intrinsics, '$.serial') AS serial,
               try_cast(get_json_object(results, '$.fat_depth_mm') AS DOUBLE) AS fat_depth_mm,
               upper(trim(get_json_object(results, '$.grade'))) AS grade
        FROM data_consolidated
        WHERE try_parse_json(results) IS NOT NULL"""),
    ("plant_daily_grades", """
        SELECT lower(trim(d.site)) AS site, make_date(g.year, g.month, g.day) AS day_date,
               g.grade, count(*) AS n_rows, avg(g.fat_depth_mm) AS avg_fat_depth
        FROM graded_records g LEFT JOIN devices d ON g.serial = d.serial
        GROUP BY 1, 2, 3"""),
)


def view_models(spark: SparkSession, tables_dir: str, models=MODELS) -> DataFrame:
    """Publish the models as views in order and return the last one."""
    TB.register_views(spark, {"data_consolidated": _loaded(spark, tables_dir),
                              "devices": T.devices(spark, tables_dir)})
    names = TB.publish_views(spark, models)
    return spark.table(names[-1])


def json_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member and type in the JSON texts of the loaded table."""
    return ST.json_structure(_loaded(spark, tables_dir))


def fat_depth_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each camera's fat depth readings shifted most."""
    return M.fat_depth_shifts(_loaded(spark, tables_dir))


def grading_facts(spark: SparkSession, tables_dir: str, table: str = "grading_facts",
                  quarantine: str = "grading_rejects") -> DataFrame:
    """Build the analysis table of gradings and the quarantine table of unusable
    records, both partitioned by day, and return the rows of both."""
    facts = M.grading_facts(_loaded(spark, tables_dir), T.devices(spark, tables_dir))
    # Stored once, so that the texts aren't parsed again for the second table.
    path = scratch_path(spark, "grading-facts")
    facts.write.parquet(path)
    facts = spark.read.schema(facts.schema).parquet(path)
    usable = F.col("reject_reason").isNull()
    for name, rows in ((table, facts.where(usable).drop("reject_reason")), (quarantine, facts.where(~usable))):
        TB.replace_table(spark, rows, name, partition_by=DAY_COLUMNS)
    return (spark.table(table).withColumn("reject_reason", F.lit(None).cast("string"))
            .unionByName(spark.table(quarantine)).select(*facts.columns))


# --- the same results stated in DuckDB SQL ---------------------------------

DAILY_RECORD_SUMMARY_SQL = """
SELECT year, month, day, count(*) AS n_records, count(results) AS n_results,
       min(record_id) AS first_id, max(record_id) AS last_id
FROM data_consolidated GROUP BY year, month, day"""

DAY_DUPLICATE_PROFILE_SQL = """
WITH c AS (
  SELECT year, month, day, record_id, timestamp, intrinsics, results, count(*) AS c
  FROM data_consolidated GROUP BY ALL
)
SELECT year, month, day, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       (sum(c) - count(*))::BIGINT AS n_extra, min(c) AS min_copies, min(c) >= 2 AS fully_doubled
FROM c GROUP BY year, month, day"""

DEDUP_DAY_RECORDS_SQL = """
SELECT DISTINCT record_id, timestamp, intrinsics, results, year, month, day
FROM data_consolidated"""

RECORD_ID_QUALITY_SQL = r"""
WITH r AS (
  SELECT year, month, day, record_id,
         regexp_replace(record_id, '^\s+|\s+$', '', 'g') AS trimmed
  FROM data_consolidated
)
SELECT year, month, day, count(*) AS n_rows,
       count(*) FILTER (WHERE record_id IS NULL) AS n_null,
       count(*) FILTER (WHERE record_id = '00000000') AS n_placeholder,
       count(*) FILTER (WHERE record_id IS NOT NULL AND record_id <> trimmed) AS n_untrimmed,
       count(*) FILTER (WHERE record_id IS NOT NULL
                        AND NOT regexp_full_match(trimmed, '[0-9]{8}')) AS n_malformed,
       count(*) FILTER (WHERE regexp_full_match(record_id, '[0-9]{8}')
                        AND record_id <> '00000000') AS n_well_formed
FROM r GROUP BY year, month, day"""

_FORMAT = r"""CASE WHEN timestamp IS NULL THEN 'null'
  WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}') THEN 'micros'
  WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN 'iso_z'
  WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN 'offset'
  WHEN regexp_full_match(timestamp, '\d{1,12}') THEN 'epoch'
  ELSE 'other' END"""

TIMESTAMP_FORMAT_PROFILE_SQL = f"""
SELECT year, month, day, {_FORMAT} AS format, count(*) AS n_rows
FROM data_consolidated GROUP BY ALL"""

CAPTURE_LAG_SQL = f"""
WITH f AS (SELECT *, {_FORMAT} AS fmt FROM data_consolidated),
i AS (
  SELECT year, month, day, CASE
    WHEN fmt = 'micros' THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%d %H:%M:%S.%f'))
    WHEN fmt = 'iso_z' THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'))
    WHEN fmt = 'offset' THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S%z')
    WHEN fmt = 'epoch' THEN to_timestamp(CAST(timestamp AS BIGINT))
  END AS inst FROM f
), l AS (
  SELECT year, month, day,
         date_diff('day', CAST(timezone('Europe/Madrid', inst) AS DATE), make_date(year, month, day)) AS lag
  FROM i
)
SELECT year, month, day, count(*) AS n_rows, count(*) FILTER (WHERE lag IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE lag = 0) AS n_same_day, count(*) FILTER (WHERE lag > 0) AS n_earlier,
       count(*) FILTER (WHERE lag < 0) AS n_later, max(lag)::BIGINT AS max_lag_days
FROM l GROUP BY year, month, day"""

_NUM = "('DOUBLE', 'UBIGINT', 'BIGINT')"
_GRADED = "(CASE WHEN json_valid(results) THEN json_type(results) = 'OBJECT' ELSE false END)"
_SERIAL = ("CASE WHEN NOT coalesce(json_valid(intrinsics), false) THEN NULL "
           "WHEN json_type(intrinsics) <> 'OBJECT' THEN NULL "
           "WHEN json_type(intrinsics, '$.serial') = 'VARCHAR' "
           "THEN json_extract_string(intrinsics, '$.serial') END")


def _num(member: str) -> str:
    return (f"CASE WHEN NOT {_GRADED} THEN NULL "
            f"WHEN json_type(results, '$.{member}') IN {_NUM} "
            f"THEN CAST(json_extract(results, '$.{member}') AS DOUBLE) END")


MEASUREMENTS_SQL = rf"""
SELECT record_id, year, month, day,
       CASE WHEN results IS NULL THEN 'missing' WHEN {_GRADED} THEN 'graded' ELSE 'error' END
         AS status,
       {_num('fat_depth_mm')} AS fat_depth_mm, {_num('loin_mm')} AS loin_mm,
       {_num('lean_pct')} AS lean_pct, {_num('conf')} AS conf,
       CASE WHEN NOT {_GRADED} THEN NULL WHEN json_type(results, '$.grade') = 'VARCHAR'
            THEN upper(regexp_replace(json_extract_string(results, '$.grade'), '^\s+|\s+$', '', 'g'))
       END AS grade,
       CASE WHEN results IS NOT NULL AND NOT coalesce({_GRADED}, false) THEN results END
         AS error_code
FROM data_consolidated"""

_MEASURED = f"""measured AS (
  SELECT {_SERIAL} AS serial, make_date(year, month, day) AS day_date,
         CASE WHEN results IS NULL THEN 'missing' WHEN {_GRADED} THEN 'graded' ELSE 'error' END
           AS status,
         {_num('fat_depth_mm')} AS fat_depth_mm
  FROM data_consolidated
)"""

_SITES = r"""sites AS (
  SELECT serial, lower(regexp_replace(regexp_replace(arg_max(site, device_id), '^\s+|\s+$', '', 'g'),
                                      '\s+', ' ', 'g')) AS site
  FROM devices GROUP BY serial
)"""

DEVICE_DAILY_MEASURES_SQL = f"""WITH {_MEASURED}
SELECT serial, day_date, count(*) AS n_rows, count(*) FILTER (WHERE status = 'graded') AS n_graded,
       avg(fat_depth_mm) AS avg_fat_depth, min(fat_depth_mm) AS min_fat_depth,
       max(fat_depth_mm) AS max_fat_depth
FROM measured WHERE serial IS NOT NULL GROUP BY serial, day_date"""

GRADE_DISTRIBUTION_SQL = f"""WITH m AS ({MEASUREMENTS_SQL}), c AS (
  SELECT make_date(year, month, day) AS day_date, grade, count(*) AS n_rows
  FROM m WHERE status = 'graded' GROUP BY ALL
)
SELECT day_date, grade, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY day_date) AS share FROM c"""

SITE_DAILY_SUMMARY_SQL = f"""WITH {_MEASURED}, {_SITES}
SELECT s.site, m.day_date, count(*) AS n_rows, count(DISTINCT m.serial) AS n_serials,
       avg(m.fat_depth_mm) AS avg_fat_depth
FROM measured m LEFT JOIN sites s USING (serial)
WHERE m.serial IS NOT NULL GROUP BY s.site, m.day_date"""

UNREGISTERED_SERIALS_SQL = f"""WITH {_MEASURED}
SELECT serial, count(*) AS n_rows, min(day_date) AS first_day, max(day_date) AS last_day,
       lower(serial) IN (SELECT lower(serial) FROM devices) AS case_match
FROM measured
WHERE serial IS NOT NULL AND serial NOT IN (SELECT serial FROM devices)
GROUP BY serial"""

DEVICE_ACTIVITY_SQL = f"""WITH {_MEASURED}, usage AS (
  SELECT serial, day_date AS d, count(*) AS n FROM measured WHERE serial IS NOT NULL GROUP BY ALL
)
SELECT dv.device_id, dv.serial, coalesce(sum(u.n), 0)::BIGINT AS n_rows,
       min(u.d) AS first_day, max(u.d) AS last_day, count(u.d) AS active_days,
       coalesce(sum(u.n) FILTER (
         WHERE u.d > CAST(timezone('Europe/Madrid', dv.retired_at) AS DATE)), 0)::BIGINT
         AS after_retirement
FROM devices dv LEFT JOIN usage u ON u.serial = dv.serial
GROUP BY dv.device_id, dv.serial"""

DATA_TESTS_SQL = f"""WITH f AS (
  SELECT record_id, results,
         CASE WHEN NOT {_GRADED} THEN NULL WHEN json_type(results, '$.grade') = 'VARCHAR'
              THEN json_extract_string(results, '$.grade') END AS grade,
         {_SERIAL} AS serial
  FROM data_consolidated
), t AS (
  SELECT 'not_null_record_id' AS test_name, count(*) FILTER (WHERE record_id IS NULL) AS failures FROM f
  UNION ALL SELECT 'not_null_results', count(*) FILTER (WHERE results IS NULL) FROM f
  UNION ALL SELECT 'unique_record_id', count(*) FROM (
    SELECT record_id FROM f WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values_grade', count(DISTINCT grade) FROM f
    WHERE grade IS NOT NULL AND grade NOT IN ('E', 'U', 'R', 'O', 'P')
  UNION ALL SELECT 'relationships_serial', count(*) FROM f
    WHERE serial IS NOT NULL AND serial NOT IN (SELECT serial FROM devices WHERE serial IS NOT NULL)
)
SELECT test_name, failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t"""

SNAPSHOT_HISTORY_SQL = """
WITH r AS (
  SELECT record_id, timestamp, intrinsics, results, make_date(year, month, day) AS d
  FROM data_consolidated WHERE record_id IS NOT NULL
), v AS (
  SELECT record_id, timestamp, intrinsics, results, min(d) AS valid_from FROM r GROUP BY ALL
), e AS (
  SELECT record_id, valid_from,
         lead(valid_from) OVER (PARTITION BY record_id ORDER BY valid_from) AS valid_to
  FROM (SELECT DISTINCT record_id, valid_from FROM v)
)
SELECT v.record_id, v.timestamp, v.intrinsics, v.results, v.valid_from, e.valid_to,
       e.valid_to IS NULL AS is_current
FROM v JOIN e USING (record_id, valid_from)"""

CURRENT_RECORDS_SQL = """
SELECT record_id, timestamp, intrinsics, results, year, month, day FROM (
  SELECT *, row_number() OVER (
    PARTITION BY record_id
    ORDER BY make_date(year, month, day) DESC, timestamp DESC NULLS LAST,
             intrinsics DESC NULLS LAST, results DESC NULLS LAST) AS rn
  FROM data_consolidated WHERE record_id IS NOT NULL
) WHERE rn = 1"""

REPLACEMENT_CHAINS_SQL = """
WITH RECURSIVE walk(device_id, cur, steps, path) AS (
  SELECT device_id, device_id, 0, [device_id] FROM devices
  UNION ALL
  SELECT w.device_id, d.replaces_device_id, w.steps + 1, list_append(w.path, d.replaces_device_id)
  FROM walk w JOIN devices d ON d.device_id = w.cur
  WHERE d.replaces_device_id IS NOT NULL
    AND d.replaces_device_id IN (SELECT device_id FROM devices)
    AND NOT list_contains(w.path, d.replaces_device_id)
), last AS (
  SELECT device_id, arg_max(cur, steps) AS cur, max(steps) AS steps, arg_max(path, steps) AS path
  FROM walk GROUP BY device_id
), nxt AS (
  SELECT l.*, d.replaces_device_id AS next_id,
         d.replaces_device_id IN (SELECT device_id FROM devices) AS next_known
  FROM last l JOIN devices d ON d.device_id = l.cur
)
SELECT device_id,
       CASE WHEN next_known AND list_contains(path, next_id) THEN NULL ELSE cur END AS root_device_id,
       CAST(CASE WHEN next_known AND list_contains(path, next_id) THEN NULL ELSE steps END AS INTEGER)
         AS chain_length,
       next_id IS NOT NULL AS broken
FROM nxt"""

CAMERA_SILENT_DAYS_SQL = f"""WITH {_MEASURED}, {_SITES}, usage AS (
  SELECT DISTINCT serial, day_date FROM measured WHERE serial IS NOT NULL
), plant_days AS (
  SELECT DISTINCT s.site, u.day_date FROM usage u JOIN sites s USING (serial)
), cams AS (
  SELECT device_id, serial,
         lower(regexp_replace(regexp_replace(site, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS site,
         CAST(timezone('Europe/Madrid', installed_at) AS DATE) AS since,
         CAST(timezone('Europe/Madrid', retired_at) AS DATE) AS until
  FROM devices
)
SELECT c.device_id, c.serial, c.site, p.day_date
FROM cams c JOIN plant_days p USING (site)
WHERE p.day_date >= c.since AND (c.until IS NULL OR p.day_date <= c.until)
  AND NOT EXISTS (SELECT 1 FROM usage u WHERE u.serial = c.serial AND u.day_date = p.day_date)"""


GRADING_FACTS_SQL = rf"""WITH f AS (
  SELECT DISTINCT record_id, timestamp, intrinsics, results, year, month, day, {_FORMAT} AS fmt FROM data_consolidated
), i AS (
  SELECT *, {_SERIAL} AS serial, coalesce({_GRADED}, false) AS graded, CASE
    WHEN fmt = 'micros' THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%d %H:%M:%S.%f'))
    WHEN fmt = 'iso_z' THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'))
    WHEN fmt = 'offset' THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S%z')
    WHEN fmt = 'epoch' AND CAST(timestamp AS BIGINT) < 253402300800 THEN to_timestamp(CAST(timestamp AS BIGINT)) END AS captured_at
  FROM f
), n AS (SELECT row_number() OVER () AS n, * FROM i), d AS (
  SELECT n, arg_max(device_id, (installed_at, device_id)) AS device_id,
         arg_max(lower(regexp_replace(regexp_replace(site, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), (installed_at, device_id)) AS site
  FROM n JOIN devices v ON lower(v.serial) = lower(n.serial) AND installed_at <= captured_at AND (retired_at IS NULL OR retired_at > captured_at)
  GROUP BY n
)
SELECT record_id, year, month, day, captured_at, device_id, site,
       {_num('fat_depth_mm')} AS fat_depth_mm, {_num('loin_mm')} AS loin_mm, {_num('lean_pct')} AS lean_pct, {_num('conf')} AS conf,
       CASE WHEN graded AND json_type(results, '$.grade') = 'VARCHAR' THEN
         upper(regexp_replace(json_extract_string(results, '$.grade'), '^\s+|\s+$', '', 'g')) END AS grade,
       CASE WHEN record_id IS NULL OR record_id = '00000000' THEN 'no_id' WHEN captured_at IS NULL THEN 'no_time'
            WHEN NOT graded THEN 'not_graded' WHEN device_id IS NULL THEN 'no_device' END AS reject_reason
FROM n LEFT JOIN d USING (n)"""

_JSON_TYPES = ("CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' "
               "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END")

JSON_STRUCTURE_SQL = rf"""WITH texts AS (
  SELECT row_number() OVER () AS n, make_date(year, month, day) AS d, unnest(['intrinsics', 'results']) AS column_name,
         unnest([intrinsics, results]) AS text FROM data_consolidated
), judged AS (
  SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_object FROM texts WHERE text IS NOT NULL
), found AS (
  SELECT DISTINCT n, d, column_name, {_JSON_TYPES} AS json_type,
         regexp_replace(regexp_replace(regexp_replace(fullkey, '\[\d+\]', '[]', 'g'), '^\$\.?', ''), '"', '', 'g') AS path
  FROM (SELECT * FROM judged WHERE is_object) j, json_tree(j.text)
  UNION ALL SELECT n, d, column_name, 'no_object', '' FROM judged WHERE NOT is_object
)
SELECT column_name, path, json_type, count(*) AS n_rows, min(d) AS first_day, max(d) AS last_day FROM found GROUP BY ALL"""

FAT_DEPTH_SHIFTS_SQL = f"""WITH once AS (
  SELECT DISTINCT record_id, timestamp, intrinsics, results, year, month, day FROM data_consolidated
), v AS (
  SELECT {_SERIAL} AS serial, make_date(year, month, day) AS d, {_num('fat_depth_mm')} AS x FROM once
), r AS (SELECT * FROM v WHERE serial IS NOT NULL AND x IS NOT NULL), splits AS (
  SELECT c.serial, c.d AS change_day, count(*) FILTER (WHERE r.d < c.d) AS n_before, count(*) FILTER (WHERE r.d >= c.d) AS n_after,
         avg(x) FILTER (WHERE r.d < c.d) AS mean_before, avg(x) FILTER (WHERE r.d >= c.d) AS mean_after,
         var_pop(x) FILTER (WHERE r.d < c.d) * n_before + var_pop(x) FILTER (WHERE r.d >= c.d) * n_after AS rest,
         var_pop(x) * count(*) AS total, min(x) = max(x) AS level
  FROM (SELECT DISTINCT serial, d FROM r) c JOIN r ON r.serial = c.serial GROUP BY 1, 2
), near AS (
  SELECT *, rest <= min(rest) OVER (PARTITION BY serial) + 1e-9 * total AS best FROM splits WHERE n_before > 0
)
SELECT serial, change_day, n_before, n_after, mean_before, mean_after, mean_after - mean_before AS shift,
       CASE WHEN NOT level THEN 1 - rest / total END AS explained
FROM near WHERE best QUALIFY row_number() OVER (PARTITION BY serial ORDER BY change_day) = 1"""
