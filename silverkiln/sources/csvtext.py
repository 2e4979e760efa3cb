"""CSV text of uploaded data files, split into records on executors.

A data file is one row `(key, body)`: the object's whole text. Files differ in
header, so every file is parsed against its own first row. The only Python is
the record splitter below (the standard-library CSV tokenizer over Arrow
batches); header matching, null tokens, padding and conforming are Spark
expressions over the resulting arrays.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

csv.field_size_limit(sys.maxsize)

_BOM = "\ufeff"
# Text that is split at once: the fields take several times its size as Python objects.
_SPLIT_BYTES = 4 << 20


def split_csv_text(text: str | None) -> list[list[str]] | None:
    """All CSV rows of a text: comma separated, double-quoted fields may hold
    doubled quotes, commas and line breaks; LF, CR LF or CR end a row; a leading
    byte-order mark is dropped and blank lines are skipped."""
    if text is None:
        return None
    if text.startswith(_BOM):
        text = text[1:]
    return [row for row in csv.reader(io.StringIO(text, newline=""), strict=False) if row]


def _split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of each text, given back for a few files at a time however many a batch holds."""
    for bodies in batches:
        sizes = pc.fill_null(pc.binary_length(bodies), 0).to_pylist()
        start = held = 0
        for end, size in enumerate(sizes, 1):
            held += size
            if held >= _SPLIT_BYTES or end == len(sizes):
                rows = [split_csv_text(text.as_py()) for text in bodies.slice(start, end - start)]
                yield pa.array(rows, pa.list_(pa.list_(pa.string())))
                start, held = end, 0


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def csv_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _split(batches)


def parse_bodies(bodies: DataFrame, key: str = "key", body: str = "body") -> DataFrame:
    """One row per file: key, header (names of its first row), records (the
    other rows' fields), plus the file-level facts the quality checks need.

    Columns: key, n_bytes, has_bom, has_crlf, header array<string>,
    records array<array<string>>, oversized (a row longer than the header),
    has_short (a row shorter than the header).
    """
    from silverkiln.session import ship_to_executors

    ship_to_executors(bodies.sparkSession)
    rows = F.col("_rows")
    parsed = bodies.select(
        F.col(key).alias("key"),
        F.octet_length(F.col(body)).alias("n_bytes"),
        F.col(body).startswith(_BOM).alias("has_bom"),
        F.col(body).contains("\r\n").alias("has_crlf"),
        csv_rows(F.col(body)).alias("_rows"),
    )
    header = F.try_element_at(rows, F.lit(1))
    records = F.when(F.size(rows) > 1, F.slice(rows, 2, F.size(rows))).otherwise(
        F.array().cast("array<array<string>>"))
    return parsed.select(
        "key", "n_bytes", "has_bom", "has_crlf",
        header.alias("header"),
        records.alias("records"),
    ).select(
        "*",
        F.exists("records", lambda r: F.size(r) > F.size(F.col("header"))).alias("oversized"),
        F.exists("records", lambda r: F.size(r) < F.size(F.col("header"))).alias("has_short"),
    )


def header_text(header) -> Column:
    """Header names joined with ',' as the file's layout signature."""
    h = F.col(header) if isinstance(header, str) else header
    return F.array_join(h, ",")
