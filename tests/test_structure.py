"""JSON structure of odd texts, frames with their calibration, and uids that clash, against plain Python."""

import collections
import json
import os
import re
from silverkiln.operators import landing
from silverkiln.operators.structure import structure_of


def test_structure_of_odd_texts():
    # Texts made up for the test.
    assert structure_of(' {"a": [[1, "x"], []], "A": {"b": null}, "a": true, "": 1e999} ') == {
        ("", "object"), ("a", "array"), ("a[]", "array"), ("a[][]", "number"), ("a[][]", "string"), ("A", "object"),
        ("A.b", "null"), ("a", "boolean"), ("", "number")}
    assert structure_of('{"n": ' + "9" * 5000 + "}") == {("", "object"), ("n", "number")}
    for text in ("", "timeout", "[1]", "{'a': 1}", '{"a": NaN}', '{"a": 1} x', "null", "[" * 100_000):
        assert structure_of(text) == {("", "no_object")}


def test_batches_of_one_folder_name_and_day_get_different_uids(spark, monkeypatch):
    monkeypatch.setattr(landing.P, "batch_uid", lambda prefix, time: landing.F.when(landing.F.col("run_key") < "k5", "00000a").otherwise("00000c"))
    rows = [(f"k{i}", f"uploads/{i}/same/", None, "2024-03-01") for i in range(8)] + [("k0x", "uploads/other/", None, "2024-03-01")]
    batches = spark.createDataFrame(rows, "run_key string, source_prefix string, last_modified timestamp, bronze_day string")
    uids = {r.run_key: r.uid for r in landing.distinct_uids(batches).collect()}
    assert uids["k0"] == uids["k0x"] == "00000a"
    assert sorted(uids[f"k{i}"] for i in range(8)) == [f"{n:06x}" for n in range(10, 18)]
