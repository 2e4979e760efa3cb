"""Property checks: conforming ignores column order and matches pandas, and
the consolidated CSV export reads back exactly."""

from __future__ import annotations

import io
import tempfile

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from silverkiln.operators import records as RC
from silverkiln.pipelines import consolidate as C
from silverkiln.sources import filesystem as FS

COLS = ["record_id", "timestamp", "intrinsics", "results"]
# Field texts mixing the characters CSV cares about with null tokens and spaces.
FIELD = st.one_of(
    st.sampled_from(["", "NA", "null", "007", " x ", "a,b", 'q"q', "l1\nl2", "{\"k\": 1}", "N/A"]),
    st.text(alphabet="ab ,\"\n\r;{}é", min_size=1, max_size=6),
)


def _csv(header, rows) -> str:
    buf = io.StringIO()
    pd.DataFrame(rows, columns=header).to_csv(buf, index=False)
    return buf.getvalue()


@st.composite
def files(draw):
    out = {}
    for i in range(draw(st.integers(1, 4))):
        cols = draw(st.permutations(COLS + ["extra"]))[: draw(st.integers(1, 5))]
        rows = draw(st.lists(st.lists(FIELD, min_size=len(cols), max_size=len(cols)),
                             max_size=4))
        out[f"up/f{i}/data.csv"] = (list(cols), rows)
    return out


def _pandas(key, text):
    try:
        df = pd.read_csv(io.StringIO(text), dtype=str)
    except pd.errors.EmptyDataError:
        return []
    for c in COLS:
        if c not in df.columns:
            df[c] = None
    df = df[COLS].astype(object).where(df[COLS].notna(), None)
    return [(key, i + 1, *r) for i, r in enumerate(df.itertuples(index=False, name=None))]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(files())
def test_conform_matches_pandas_for_any_column_order(spark, generated):
    bodies = {k: _csv(h, r) for k, (h, r) in generated.items()}
    df = spark.createDataFrame(list(bodies.items()), "key string, body string")
    got = sorted((tuple(r) for r in RC.conform_records(df).collect()), key=repr)
    want = sorted((r for k, b in bodies.items() for r in _pandas(k, b)), key=repr)
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=4, max_size=4), min_size=1, max_size=6))
def test_csv_export_round_trips(spark, rows):
    import datetime as dt

    records = [tuple(None if v in ("", "NA", "null", "N/A") else v for v in r) for r in rows]
    df = spark.createDataFrame(records, ", ".join(f"{c} string" for c in COLS))
    lake = C.Lake(root=tempfile.mkdtemp(prefix="lake-"))
    day = dt.date(2024, 3, 5)
    C.write_day_csv(df, lake, day)
    listed = FS.list_objects(spark, lake.root, lake.consolidated_csv(day))
    texts = FS.read_texts(listed.where(listed.key.endswith(".csv")), lake.root)
    back = RC.conform_records(texts)
    assert sorted((tuple(r[2:]) for r in back.collect()), key=repr) == sorted(records, key=repr)
