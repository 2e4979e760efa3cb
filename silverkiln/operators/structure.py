"""What the JSON text columns hold: every member and type, how often and since when."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverkiln.functions.time import partition_date
from silverkiln.session import ship_to_executors

_SCHEMA = "column_name string, path string, json_type string, day date, n bigint"


class _Members(list):
    """An object's members in order, names that repeat included."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


@lru_cache(maxsize=4096)
def structure_of(text: str) -> frozenset[tuple[str, str]]:
    """(path, type) of every value in a text that is one JSON object, else one ('', 'no_object')."""
    try:
        # A number's value doesn't matter here, and may be too long for an int.
        whole = json.loads(text, object_pairs_hook=_Members, parse_constant=_refuse, parse_int=float, parse_float=float)
    except (ValueError, RecursionError):
        whole = None
    if not isinstance(whole, _Members):
        return frozenset({("", "no_object")})
    found, waiting = set(), [("", whole)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            found.add((path, "object"))
            waiting += [(f"{path}.{name}" if path else name, member) for name, member in value]
        elif isinstance(value, list):
            found.add((path, "array"))
            waiting += [(path + "[]", element) for element in value]
        else:
            found.add((path, {str: "string", float: "number", bool: "boolean", type(None): "null"}[type(value)]))
    return frozenset(found)


def _describe(names: list[str]):
    def work(batches):
        for batch in batches:
            seen: Counter[tuple[str, str, str, dt.date]] = Counter()
            for k, name in enumerate(names, start=1):
                for (day, text), n in Counter(zip(batch.column(0).to_pylist(), batch.column(k).to_pylist())).items():
                    if text is not None:
                        seen.update({(name, path, kind, day): n for path, kind in structure_of(text)})
            columns = list(zip(*((*key, n) for key, n in seen.items()))) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.date32(), pa.int64()))],
                                             ["column_name", "path", "json_type", "day", "n"])
    return work


def json_structure(loaded: DataFrame, columns: tuple[str, ...] = ("intrinsics", "results")) -> DataFrame:
    """Every member of the JSON objects in text columns, at any depth.

    path joins the names that lead to a value by '.', with '[]' for each array
    level; json_type is object, array, string, number, boolean or null, or
    no_object for a text that isn't a JSON object. One row per column_name, path
    and json_type: n_rows (rows with such a value), first_day and last_day.

    Tasks count what their rows hold, so only one row per member and day is shuffled.
    """
    ship_to_executors(loaded.sparkSession)
    counts = loaded.select(partition_date().alias("day"), *columns).mapInArrow(_describe(list(columns)), _SCHEMA)
    return counts.groupBy("column_name", "path", "json_type").agg(
        F.sum("n").alias("n_rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
