"""Data-file operators: from `(key, body)` files to conformed records.

Input is any DataFrame of file texts (the object-body table, or files read
from bronze with `sources.filesystem.read_texts`). `parse_bodies` splits each
file once; everything after is Spark expressions over the header and record
arrays, so files with different headers share one plan and one scan, and
names are matched exactly and case-sensitively (Spark's own resolution would
ignore case).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, PLACEHOLDER_ID, RECORD_COLUMNS, LakeConfig
from silverkiln.functions import paths as P
from silverkiln.functions.text import null_if_token
from silverkiln.session import ensure_checkpoint_dir
from silverkiln.sources.csvtext import header_text, parse_bodies

def data_files(files: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Files whose key, lower-cased, ends in '/data.csv'."""
    return files.where(P.is_data_file("key", config))


def fatal_flag():
    """A file consolidation refuses: empty, or a row longer than its header."""
    return (F.col("n_bytes") == 0) | F.coalesce(F.col("oversized"), F.lit(False))


def record_fields(parsed: DataFrame, extra=()) -> DataFrame:
    """One row per data row of every parsed file, before any conforming.

    Output: key, row_number (1-based), header, fields, fatal, plus `extra`
    columns carried from the file row.
    """
    return parsed.select(
        "key", *extra, "header", fatal_flag().alias("fatal"),
        F.posexplode("records").alias("pos", "fields"),
    ).select("key", *extra, (F.col("pos") + 1).cast("bigint").alias("row_number"), "header",
             "fields", "fatal")


def record_field(name: str, header: str = "header", fields: str = "fields"):
    """Field `name` of a row bound by its own header: exact name match, null
    when the header lacks it or the row is short, null for null tokens."""
    pos = F.array_position(F.col(header), F.lit(name)).cast("int")
    value = F.when(pos > 0, F.try_element_at(F.col(fields), pos))
    return null_if_token(value).alias(name)


def conform(rows: DataFrame, columns=RECORD_COLUMNS, extra=()) -> DataFrame:
    """Bind each row's fields to the expected columns by its own header.

    Names match exactly; a missing column or a short row gives null; extra
    columns are dropped; a field equal to a null token becomes null.
    """
    return rows.select("key", *extra, "row_number", *[record_field(c) for c in columns])


def conform_records(files: DataFrame) -> DataFrame:
    """Conformed records of every file, with the file key and 1-based row number.

    Files that are empty or hold a row longer than their header give no rows.
    Output: key, row_number, record_id, timestamp, intrinsics, results.
    """
    rows = record_fields(parse_bodies(files)).where(~F.col("fatal"))
    return conform(rows)


def read_record_csvs(files: DataFrame) -> DataFrame:
    """Every field of every data row under its own header name, as written.

    Output: key, row_number, position, column_name (null beyond the header),
    value.
    """
    rows = record_fields(parse_bodies(files))
    return rows.select(
        "key", "row_number", "header",
        F.posexplode("fields").alias("p", "value"),
    ).select("key", "row_number", (F.col("p") + 1).cast("int").alias("position"),
             F.try_element_at(F.col("header"), (F.col("p") + 1).cast("int")).alias("column_name"),
             "value")


def csv_header_variants(files: DataFrame, columns=RECORD_COLUMNS) -> DataFrame:
    """Distinct header layouts with file counts, missing and extra names."""
    expected = F.array(*[F.lit(c) for c in columns])
    parsed = (parse_bodies(files).where(F.col("n_bytes") > 0)
              .select(F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("h")))
    return (parsed.groupBy(header_text("h").alias("header"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.first("h").alias("h"))
            .select("header", "n_files",
                    F.filter(expected, lambda c: ~F.array_contains(F.col("h"), c)).alias("missing"),
                    F.filter("h", lambda c: ~F.array_contains(expected, c)).alias("extra")))


def malformed_csv_files(files: DataFrame) -> DataFrame:
    """(key, defect, n_rows, fatal) for data files with defects.

    Defects: empty, too_many_fields, header_only, short_rows, no_record_id,
    bom, crlf. Only empty and too_many_fields make consolidation fail.
    """
    parsed = parse_bodies(files)
    hsize = F.size(F.col("header"))
    long_rows = F.size(F.filter("records", lambda r: F.size(r) > hsize))
    short_rows = F.size(F.filter("records", lambda r: F.size(r) < hsize))
    empty = F.col("n_bytes") == 0
    has_header = F.col("header").isNotNull()

    def defect(name, cond, n_rows, fatal=False):
        return F.when(cond, F.struct(F.lit(name).alias("defect"),
                                     n_rows.cast("bigint").alias("n_rows"),
                                     F.lit(fatal).alias("fatal")))

    zero = F.lit(0)
    defects = F.array_compact(F.array(
        defect("empty", empty, zero, True),
        defect("too_many_fields", has_header & (long_rows > 0), long_rows, True),
        defect("header_only", has_header & (F.size("records") == 0), zero),
        defect("short_rows", has_header & (short_rows > 0), short_rows),
        defect("no_record_id", ~F.coalesce(
            F.array_contains(F.col("header"), "record_id"), F.lit(False)), zero),
        defect("bom", F.col("has_bom"), zero),
        defect("crlf", F.col("has_crlf"), zero),
    ))
    return (parsed.select("key", F.explode(defects).alias("d"))
            .select("key", "d.defect", "d.n_rows", "d.fatal"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with byte-identical bodies.

    Files are grouped on the SHA-256 of the body and its UTF-8 length, so only
    32-byte digests and keys are shuffled, never the bodies.
    """
    digests = files.where(F.octet_length("body") > 0).select(
        "key", F.sha2(F.col("body"), 256).alias("digest"),
        F.octet_length("body").cast("bigint").alias("n_bytes"))
    return (digests.groupBy("digest", "n_bytes")
            .agg(F.array_sort(F.collect_list("key")).alias("keys"),
                 F.count(F.lit(1)).alias("n_files"))
            .where(F.col("n_files") >= 2)
            .select(F.col("keys")[0].alias("first_key"), "keys", "n_files", "n_bytes"))


def file_record_counts(files: DataFrame) -> DataFrame:
    """Rows, missing, placeholder and distinct ids and graded results per file."""
    recs = conform_records(files)
    counts = recs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("record_id").isNull()).alias("n_null_id"),
        F.count_if(F.col("record_id") == PLACEHOLDER_ID).alias("n_placeholder_id"),
        F.count_distinct("record_id").alias("n_distinct_id"),
        F.count("results").alias("n_results"),
    )
    zero = F.lit(0).cast("bigint")
    return (files.select("key").join(counts, "key", "left")
            .select("key", *[F.coalesce(F.col(c), zero).alias(c) for c in
                             ("n_rows", "n_null_id", "n_placeholder_id", "n_distinct_id",
                              "n_results")]))


# --- bronze days -------------------------------------------------------------

def select_day_files(manifest: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Data files under each bronze day prefix: day, key, size, last_modified."""
    day = P.bronze_day_of_key("key", config)
    return (manifest.where(F.col("key").startswith(config.bronze) & P.is_data_file("key", config))
            .select(day.alias("day"), "key", "size", "last_modified")
            .where(F.col("day").isNotNull()))


def day_file_counts(day_files: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Data files and bytes per requested day; 'no_files' flags days consolidation refuses."""
    spark = day_files.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"))
    counts = (day_files.where(F.col("day").between(F.lit(start), F.lit(end)))
              .groupBy("day").agg(F.count(F.lit(1)).alias("n"),
                                  F.sum("size").cast("bigint").alias("b")))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (days.join(counts, "day", "left")
            .select("day", n.alias("n_files"),
                    F.coalesce(F.col("b"), F.lit(0)).cast("bigint").alias("total_bytes"),
                    F.when(n == 0, "no_files").otherwise("ok").alias("status")))


def _day_parsed(day_files: DataFrame, bodies: DataFrame) -> DataFrame:
    files = bodies.join(day_files.select("key", "day"), "key")
    return parse_bodies(files.select("key", "body")).join(files.select("key", "day"), "key")


def day_records(day_files: DataFrame, bodies: DataFrame) -> DataFrame:
    """Conformed records of the selected day files, tagged with their day.

    Fatal files give no rows. Output: key, day, row_number, record columns.
    """
    rows = record_fields(_day_parsed(day_files, bodies), extra=("day",)).where(~F.col("fatal"))
    return conform(rows, extra=("day",))




def bronze_day_summary(day_files: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per bronze day: files, records, records with results, id range, fatal files.

    Each file is parsed once: an outer explode keeps one row for files that
    give no records, so file counts, fatal flags and record statistics come
    from a single aggregation.
    """
    parsed = _day_parsed(day_files, bodies)
    fatal = fatal_flag()
    rows = parsed.select(
        "day", "key", fatal.alias("fatal"), "header",
        F.posexplode_outer(F.when(~fatal, F.col("records"))).alias("pos", "fields"))
    recs = rows.select("day", "key", "fatal", "pos", record_field("record_id"),
                       record_field("results"))
    return recs.groupBy("day").agg(
        F.count_distinct("key").alias("n_files"),
        F.count("pos").alias("n_records"),
        F.count(F.when(F.col("pos").isNotNull(), F.col("results"))).alias("n_results"),
        F.min("record_id").alias("first_id"),
        F.max("record_id").alias("last_id"),
        F.max("fatal").alias("has_fatal"),
    )


def ordered_day_records(day_files: DataFrame, bodies: DataFrame, day: _dt.date) -> DataFrame:
    """One day's records in file-key order, then position within the file.

    Row numbers inside a file are consecutive, so a record's ordinal is the
    number of records in files with smaller keys plus its row number. Files are
    dealt to tasks by ranges of keys, so each task sums up its own, and only the
    totals of the ranges are summed in one place. The day is parsed once.
    """
    ensure_checkpoint_dir(day_files.sparkSession)
    files = day_files.where(F.col("day") == F.lit(day))
    recs = day_records(files, bodies).drop("day").checkpoint()
    sizes = (recs.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
             .repartitionByRange("key").withColumn("range", F.spark_partition_id()).checkpoint())

    def before(n: str, order: WindowSpec) -> Column:
        return F.coalesce(F.sum(n).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = sizes.groupBy("range").agg(F.sum("n").alias("total")).select(
        "range", before("total", Window.orderBy("range")).alias("start"))
    offsets = sizes.join(ranges, "range").select(
        "key", (F.col("start") + before("n", Window.partitionBy("range").orderBy("key"))).alias("offset"))
    return (recs.join(offsets, "key")
            .select((F.col("offset") + F.col("row_number")).alias("ordinal"), "key",
                    "row_number", *RECORD_COLUMNS))


def stale_consolidated_files(manifest: DataFrame, bodies: DataFrame,
                             config: LakeConfig = DEFAULT) -> DataFrame:
    """Bronze days whose consolidated CSV is older than, or disagrees in row
    count with, the day's data files."""
    pattern = "^" + config.bronze + r"\d{4}/\d{2}/\d{2}/" + config.consolidated_dir + "/" \
        + config.consolidated_name.replace(".", r"\.") + "$"
    cons = (manifest.where(F.col("key").rlike(pattern))
            .select("key", P.bronze_day_of_key("key", config).alias("day"),
                    F.col("last_modified").alias("consolidated_modified")))
    cons_rows = (record_fields(parse_bodies(bodies.join(cons.select("key"), "key")))
                 .where(~F.col("fatal")).groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    day_files = select_day_files(manifest, config)
    newest = day_files.groupBy("day").agg(F.max("last_modified").alias("newest_data_modified"))
    data_rows = day_records(day_files, bodies).groupBy("day").agg(F.count(F.lit(1)).alias("d"))
    zero = F.lit(0).cast("bigint")
    out = (cons.join(cons_rows, "key", "left").join(newest, "day", "left")
           .join(data_rows, "day", "left")
           .select("day", "consolidated_modified", "newest_data_modified",
                   F.coalesce("n", zero).alias("consolidated_rows"),
                   F.coalesce("d", zero).alias("data_rows")))
    stale = (F.coalesce(F.col("newest_data_modified") > F.col("consolidated_modified"), F.lit(False))
             | (F.col("data_rows") != F.col("consolidated_rows")))
    return out.withColumn("stale", stale)



def consolidation_backlog(manifest: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per bronze day with data files: how many are newer than the day's
    consolidated export (all of them when there is none), the input of an
    incremental backfill. The export is a single file or a folder of part
    files; its time is its newest file."""
    pattern = "^" + config.bronze + r"\d{4}/\d{2}/\d{2}/" + config.consolidated_dir + "/" \
        + config.consolidated_name.replace(".", r"\.") + "(/[^/]+)?$"
    exports = (manifest.where(F.col("key").rlike(pattern))
               .groupBy(P.bronze_day_of_key("key", config).alias("day"))
               .agg(F.max("last_modified").alias("consolidated_modified")))
    files = select_day_files(manifest, config).join(exports, "day", "left")
    newer = F.col("consolidated_modified").isNull() | (
        F.col("last_modified") > F.col("consolidated_modified"))
    return (files.groupBy("day", "consolidated_modified").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(newer).alias("n_newer"),
        F.max("last_modified").alias("newest_file"))
        .select("day", "n_files", "n_newer", "newest_file", "consolidated_modified",
                (F.col("n_newer") > 0).alias("needs_backfill")))
