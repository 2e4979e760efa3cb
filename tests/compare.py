"""Compare a Spark result with a DuckDB statement of it, as unordered row bags."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("bucket_inventory", "object_bodies", "object_events", "run_ledger",
          "data_consolidated", "devices")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps rendered as UTC wall clock, independent of the session zone."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.timestamp_add("MICROSECOND", F.unix_micros(F.col(f"`{f.name}`")),
                                F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("string")
        cols.append(c.alias(f.name))
    is_ts = [isinstance(f.dataType, T.TimestampType) for f in df.schema.fields]
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_norm(_ts(x) if t else x) for x, t in zip(r, is_ts)))
    return out


def _ts(x):
    return dt.datetime.fromisoformat(x) if isinstance(x, str) else x


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df: DataFrame, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    e, g = sorted(expected, key=_key), sorted(got, key=_key)
    if e != g:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected\nmissing {missing}\nextra {extra}")
