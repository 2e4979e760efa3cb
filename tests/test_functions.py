"""Day and hour conversions, key paths and typed JSON members."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from silverkiln.functions import paths as P
from silverkiln.functions import text as X
from silverkiln.functions import time as TM

UTC = dt.timezone.utc

# UTC instant -> Europe/Madrid calendar day, across both daylight-saving changes.
MADRID_DAYS = [
    ("2024-01-15 22:59:59", "2024-01-15"),
    ("2024-01-15 23:00:00", "2024-01-16"),
    ("2024-03-31 21:59:59", "2024-03-31"),
    ("2024-03-31 22:00:00", "2024-04-01"),
    ("2024-10-27 22:59:59", "2024-10-27"),
    ("2024-10-27 23:00:00", "2024-10-28"),
    ("2024-12-31 23:00:00", "2025-01-01"),
    ("2024-03-10 02:30:00", "2024-03-10"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_local_day_ignores_session_zone(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = [(dt.datetime.fromisoformat(u).replace(tzinfo=UTC),) for u, _ in MADRID_DAYS]
        df = spark.createDataFrame(rows, "ts timestamp")
        got = [str(r[0]) for r in df.select(TM.local_day("ts")).collect()]
        assert got == [d for _, d in MADRID_DAYS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_spring_forward_has_no_hour_two(spark):
    start = dt.datetime(2024, 3, 31, 0, 0, tzinfo=UTC)
    rows = [(start + dt.timedelta(minutes=30 * i),) for i in range(8)]
    hours = {r[0] for r in spark.createDataFrame(rows, "ts timestamp")
             .select(TM.local_hour("ts")).collect()}
    assert 2 not in hours and {1, 3} <= hours


def test_target_day_adds_offset():
    late = dt.datetime(2024, 1, 15, 23, 30, tzinfo=UTC)
    assert TM.target_day(late) == dt.date(2024, 1, 16)
    assert TM.target_day(late, offset_days=-1) == dt.date(2024, 1, 15)


def test_iso_marker_time(spark):
    rows = [("2024-03-01T10:00:00+00:00",), ("2024-03-01T10:00:00.5+01:00",),
            ("2024-03-01T10:00:00Z",), ("2024-03-01 10:00:00+00:00",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(F.unix_micros(TM.parse_iso_instant("s"))).collect()]
    base = int(dt.datetime(2024, 3, 1, 10, tzinfo=UTC).timestamp()) * 1_000_000
    assert got == [base, base - 3_600_000_000 + 500_000, None, None, None]


def test_key_paths(spark):
    df = spark.createDataFrame([("uploads/x/y/sub/Intrinsics.JSON",)], "key string")
    r = df.select(P.basename("key"), P.parent_prefix("key"), P.is_marker("key"),
                  P.folder_prefixes("key", below="uploads/"),
                  P.folder_name(F.lit("uploads/x/y/"))).first()
    assert r[0] == "Intrinsics.JSON" and r[1] == "uploads/x/y/sub/" and r[2]
    assert list(r[3]) == ["uploads/x/", "uploads/x/y/", "uploads/x/y/sub/"]
    assert r[4] == "y"


def test_day_prefixes(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),)], "d date")
    r = df.select(P.bronze_day_prefix("d"), P.silver_day_prefix("d")).first()
    assert r[0] == "data/2024/03/05/" and r[1] == "silver/year=2024/month=03/day=05/"
    k = spark.createDataFrame([("data/2024/03/05/a/data.csv",), ("data/2024/13/05/x",),
                               ("silver/year=2024/month=03/day=05/p",)], "key string")
    got = [tuple(r) for r in k.select(P.bronze_day_of_key("key"), P.silver_day_of_key("key"))
           .collect()]
    assert got == [(dt.date(2024, 3, 5), None), (None, None), (None, dt.date(2024, 3, 5))]


def test_decode_object_key(spark):
    df = spark.createDataFrame([("uploads/a+b%5B1%5D/%C3%B1.csv",), ("uploads/100%",)], "k string")
    assert [r[0] for r in df.select(X.decode_object_key("k")).collect()] == [
        "uploads/a b[1]/ñ.csv", "uploads/100%"]


def test_typed_json_members(spark):
    df = spark.createDataFrame([('{"g": " u", "n": 1.5, "i": 7, "s": "2", "a": [1, 2.5]}',),
                                ("ERR:X",), ('[1]',)], "t string")
    v = X.parse_json_object("t")
    rows = df.select(X.is_json_object(v), X.json_string_member(v, "g"),
                     X.json_number_member(v, "n"), X.json_number_member(v, "s"),
                     X.json_integer_member(v, "i"), X.json_integer_member(v, "n"),
                     X.json_number_array_member(v, "a")).collect()
    assert tuple(rows[0])[:6] == (True, " u", 1.5, None, 7, None)
    assert list(rows[0][6]) == [1.0, 2.5]
    assert rows[1][0] is False and rows[2][0] is False


def test_only_a_single_json_object_counts(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} xyz', '{"a":1},{"b":2}', '{"a":1},"end"', '[1]', '{"a":', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    objects = X.with_json_object(df, "t", "v").where(X.is_json_object("v")).select("i").collect()
    assert sorted(r.i for r in objects) == [0, 1]
