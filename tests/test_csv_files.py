"""Data-file parsing checked against pandas' CSV reader, file by file.

The upload format is whatever pandas reads with its defaults (all text kept
as text), so pandas is the brute-force check here.
"""

from __future__ import annotations

import io
import os

import pandas as pd
import pyarrow as pa
import pytest

from compare import data_root

from silverkiln.operators import records as RC
from silverkiln.sources import csvtext

COLS = ["record_id", "timestamp", "intrinsics", "results"]

# Made-up file bodies, one per awkward case.
ODD_BODIES = {
    "up/a/data.csv": "record_id,timestamp,intrinsics,results\n007,t1,\"{\"\"a\"\": 1}\",NA\n",
    "up/b/data.csv": "\ufeffresults,intrinsics,timestamp,record_id\r\nr,i,t,00000001\r\n",
    "up/c/data.csv": "record_id,timestamp\n1,\"line\nbreak\"\n\n2, padded \n",
    "up/d/data.csv": "record_id,timestamp,intrinsics,results\n1,t\n",
    "up/e/data.csv": "record_id,timestamp\n1,t,extra\n",
    "up/f/data.csv": "record_id,timestamp,intrinsics,results\n",
    "up/g/data.csv": "",
    "up/h/DATA.CSV": "Record_ID,timestamp,comment\nX,t,\"a, b\"\n",
    "up/i/data.csv": "record_id,record_id,timestamp\n1,2,t\n",
    "up/j/data.csv": "record_id,timestamp,intrinsics,results\nnull,None,n/a,#N/A\n\"\",x,y,z",
    "up/k/mydata.csv": "record_id\n1\n",
    "up/l/data.csv": "a,b\n1,2\n3,4\n",
}


def pandas_rows(key: str, body: str) -> list[tuple]:
    try:
        df = pd.read_csv(io.StringIO(body), dtype=str)
    except (pd.errors.EmptyDataError, pd.errors.ParserError):
        return []
    if not isinstance(df.index, pd.RangeIndex):
        # pandas turns a first extra field into an index; such a file has a
        # row longer than its header and is rejected whole.
        return []
    for c in COLS:
        if c not in df.columns:
            df[c] = None
    df = df[COLS].astype(object).where(df[COLS].notna(), None)
    return [(key, i + 1, *r) for i, r in enumerate(df.itertuples(index=False, name=None))]


def _expected(bodies: dict[str, str]) -> list[tuple]:
    out = []
    for k, b in bodies.items():
        if k.lower().endswith("/data.csv"):
            out.extend(pandas_rows(k, b))
    return sorted(out, key=repr)


def _got(spark, bodies: dict[str, str]) -> list[tuple]:
    df = spark.createDataFrame(list(bodies.items()), "key string, body string")
    rows = RC.conform_records(RC.data_files(df)).collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_odd_files_match_pandas(spark):
    assert _got(spark, ODD_BODIES) == _expected(ODD_BODIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_files_match_pandas(spark, folder):
    bodies = pd.read_parquet(os.path.join(data_root(), folder, "object_bodies.parquet"))
    as_dict = dict(zip(bodies["key"], bodies["body"]))
    assert _got(spark, as_dict) == _expected(as_dict)


def test_read_record_csvs_keeps_text_and_positions(spark):
    df = spark.createDataFrame(list(ODD_BODIES.items()), "key string, body string")
    rows = {(r.key, r.row_number, r.position): (r.column_name, r.value)
            for r in RC.read_record_csvs(RC.data_files(df)).collect()}
    assert rows[("up/a/data.csv", 1, 4)] == ("results", "NA")
    assert rows[("up/e/data.csv", 1, 3)] == (None, "extra")
    assert rows[("up/h/DATA.CSV", 1, 1)] == ("Record_ID", "X")
    assert ("up/d/data.csv", 1, 3) not in rows
    assert not any(k[0] in ("up/f/data.csv", "up/g/data.csv") for k in rows)


def test_malformed_defects(spark):
    df = spark.createDataFrame(list(ODD_BODIES.items()), "key string, body string")
    got = {(r.key, r.defect): (r.n_rows, r.fatal)
           for r in RC.malformed_csv_files(RC.data_files(df)).collect()}
    assert got[("up/e/data.csv", "too_many_fields")] == (1, True)
    assert got[("up/g/data.csv", "empty")] == (0, True)
    assert got[("up/g/data.csv", "no_record_id")] == (0, False)
    assert got[("up/f/data.csv", "header_only")] == (0, False)
    assert got[("up/d/data.csv", "short_rows")] == (1, False)
    assert got[("up/h/DATA.CSV", "no_record_id")] == (0, False)
    assert got[("up/b/data.csv", "bom")] == (0, False)
    assert got[("up/b/data.csv", "crlf")] == (0, False)
    assert ("up/a/data.csv", "short_rows") not in got


def test_header_variants(spark):
    df = spark.createDataFrame(list(ODD_BODIES.items()), "key string, body string")
    got = {r.header: (r.n_files, list(r.missing), list(r.extra))
           for r in RC.csv_header_variants(RC.data_files(df)).collect()}
    assert got["Record_ID,timestamp,comment"] == (
        1, ["record_id", "intrinsics", "results"], ["Record_ID", "comment"])
    assert got["record_id,timestamp,intrinsics,results"][0] == 4
    assert "" not in got


def test_file_record_counts_keep_rejected_files(spark):
    df = spark.createDataFrame(list(ODD_BODIES.items()), "key string, body string")
    got = {r.key: r for r in RC.file_record_counts(RC.data_files(df)).collect()}
    assert got["up/e/data.csv"].n_rows == 0
    assert got["up/g/data.csv"].n_rows == 0
    assert got["up/j/data.csv"].n_null_id == 2
    assert got["up/a/data.csv"].n_distinct_id == 1


def _has_long_row(text: str) -> bool:
    import csv

    rows = [r for r in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")) if r]
    return bool(rows) and any(len(r) > len(rows[0]) for r in rows[1:])


def test_large_batches_are_split_a_few_files_at_a_time():
    # Made-up files of 1 MB, and one without text.
    bodies = pa.array(["a,b\n" + "x" * (1 << 20)] * 10 + [None, "", "a\n1\n"])
    parts = list(csvtext._split(iter([bodies])))
    assert [len(p) for p in parts] == [4, 4, 5]
    assert [r for p in parts for r in p.to_pylist()] == [csvtext.split_csv_text(t) for t in bodies.to_pylist()]
