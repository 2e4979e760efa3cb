"""Object-key expressions: names, folders, ancestors and zone prefixes.

Keys are compared byte for byte (Spark string comparison is binary), so these
helpers never change case or encoding. They are pure column expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT, LakeConfig


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(key) -> Column:
    """Last path segment of a key ('' for a key ending in '/')."""
    return F.substring_index(_col(key), "/", -1)


def parent_prefix(key) -> Column:
    """Key up to and including its last '/' ('' when it has none)."""
    k = _col(key)
    return F.left(k, F.length(k) - F.length(F.substring_index(k, "/", -1)))


def strip_trailing_slashes(prefix) -> Column:
    return F.regexp_replace(_col(prefix), "/+$", "")


def folder_name(prefix) -> Column:
    """Last folder name of a prefix without its slash: 'uploads/x/y/' gives 'y'."""
    return F.substring_index(strip_trailing_slashes(prefix), "/", -1)


def relative_key(key, prefix) -> Column:
    """Key with a known leading prefix removed."""
    return F.substr(_col(key), F.length(_col(prefix)) + 1)


def zone_of(key) -> Column:
    """Text before the first '/' of a key."""
    return F.substring_index(_col(key), "/", 1)


def is_placeholder(key) -> Column:
    """Folder placeholder: a key ending in '/', not an object."""
    return _col(key).endswith("/")


def folder_prefixes(key, below: str | None = None) -> Column:
    """Every folder prefix of a key, shortest first, each ending in '/'.

    'uploads/a/b/c.txt' gives ['uploads/', 'uploads/a/', 'uploads/a/b/']. With
    `below`, prefixes not strictly longer than it are left out. Exploding this
    array turns "which folder owns this key" into an equi-join on the prefix
    instead of a nested-loop `startswith` join.
    """
    k = _col(key)
    parts = F.split(k, "/")
    n = F.size(parts) - 1
    prefixes = F.when(
        n >= 1,
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    if below is not None:
        prefixes = F.filter(prefixes, lambda p: F.length(p) > len(below))
    return prefixes


def is_marker(key, config: LakeConfig = DEFAULT) -> Column:
    """The key's last segment is the batch marker name, ignoring case."""
    return F.lower(basename(key)) == config.marker_name.lower()


def is_data_file(key, config: LakeConfig = DEFAULT) -> Column:
    """The key, lower-cased, ends in '/data.csv' (at any depth)."""
    return F.lower(_col(key)).endswith("/" + config.data_file_name.lower())


def bronze_day_prefix(day, config: LakeConfig = DEFAULT) -> Column:
    """'<bronze>YYYY/MM/DD/' of a DATE column."""
    d = _col(day)
    return F.concat(F.lit(config.bronze),
                    F.format_string("%04d/%02d/%02d/", F.year(d), F.month(d), F.dayofmonth(d)))


def silver_day_prefix(day, config: LakeConfig = DEFAULT) -> Column:
    """'<silver>year=YYYY/month=MM/day=DD/' of a DATE column, zero-padded."""
    d = _col(day)
    return F.concat(F.lit(config.silver),
                    F.format_string("year=%04d/month=%02d/day=%02d/", F.year(d), F.month(d),
                                    F.dayofmonth(d)))


def bronze_day_of_key(key, config: LakeConfig = DEFAULT) -> Column:
    """Day named by a bronze key 'data/YYYY/MM/DD/...', else null."""
    pattern = "^" + config.bronze + r"(\d{4})/(\d{2})/(\d{2})/"
    k = _col(key)
    text = F.concat_ws(
        "-", F.regexp_extract(k, pattern, 1), F.regexp_extract(k, pattern, 2),
        F.regexp_extract(k, pattern, 3),
    )
    return F.when(k.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


def silver_day_of_key(key, config: LakeConfig = DEFAULT) -> Column:
    """Day named by a silver key 'silver/year=YYYY/month=MM/day=DD/...', else null."""
    pattern = "^" + config.silver + r"year=(\d{4})/month=(\d{2})/day=(\d{2})/"
    k = _col(key)
    text = F.concat_ws(
        "-", F.regexp_extract(k, pattern, 1), F.regexp_extract(k, pattern, 2),
        F.regexp_extract(k, pattern, 3),
    )
    return F.when(k.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


def batch_uid(source_prefix, marker_time) -> Column:
    """Six lowercase hex digits naming one batch's bronze folder.

    A hash of the source prefix and the marker's epoch microseconds: stable
    across retries of the same batch, so a rerun copies to the same place, and
    different for two batches of the same folder name landing on one day.
    """
    seed = F.concat(_col(source_prefix), F.lit("|"),
                    F.unix_micros(_col(marker_time)).cast("string"))
    return F.substring(F.sha2(seed, 256), 1, 6)


def bronze_batch_prefix(day, folder, uid, config: LakeConfig = DEFAULT) -> Column:
    """'<bronze>YYYY/MM/DD/<folder>_<uid>/' for a batch."""
    return F.concat(bronze_day_prefix(day, config), _col(folder), F.lit("_"), _col(uid), F.lit("/"))
