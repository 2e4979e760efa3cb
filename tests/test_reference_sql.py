"""Every table-level query that states its result in SQL matches DuckDB.

A query function `name` in a `silverkiln.plans` module with a constant
`NAME_SQL` beside it is run on Spark and compared with DuckDB running the SQL
over the same tables, at scale 0.01 and on the small table copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same, data_root, duck

MODULES = ["silverkiln.plans.landing", "silverkiln.plans.files", "silverkiln.plans.records",
           "silverkiln.plans.notifications"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn, sql", _pairs())
def test_matches_reference_sql(spark, fn, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(fn(spark, tables), duck(tables), sql)
