"""Calendar and instant conversions that do not depend on the session time zone.

Spark renders a TIMESTAMP (an instant) through the session time zone, so
`to_date(ts)` or `from_utc_timestamp` give different days on different
sessions. Every conversion here first turns the instant into its UTC wall
clock as TIMESTAMP_NTZ (pure arithmetic on epoch microseconds), then moves that
wall clock between zones with `convert_timezone`, which applies daylight
saving from the zone rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverkiln.config import DEFAULT


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts) -> Column:
    """UTC wall clock of an instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _ntz_epoch())


def local_wall(ts, tz: str = DEFAULT.time_zone) -> Column:
    """Wall clock of an instant in time zone `tz`, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall(ts))


def local_day(ts, tz: str = DEFAULT.time_zone) -> Column:
    """Calendar date of an instant in time zone `tz` (the lake's upload day)."""
    return local_wall(ts, tz).cast("date")


def utc_day(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return utc_wall(ts).cast("date")


def local_hour(ts, tz: str = DEFAULT.time_zone) -> Column:
    """Hour 0-23 of an instant's wall clock in time zone `tz`."""
    return F.hour(local_wall(ts, tz))






def partition_date() -> Column:
    """DATE of a loaded row's (year, month, day) partition."""
    return F.make_date("year", "month", "day")


def target_day(as_of: _dt.datetime | None = None, offset_days: int = 0,
               tz: str = DEFAULT.time_zone) -> _dt.date:
    """Day a scheduled consolidation targets: the local date of `as_of` plus the offset.

    `as_of` defaults to now. Naive datetimes are taken as UTC.
    """
    from zoneinfo import ZoneInfo

    now = as_of or _dt.datetime.now(_dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return (now.astimezone(ZoneInfo(tz)) + _dt.timedelta(days=offset_days)).date()


def target_day_col(created_at, offset_days: int = 0, tz: str = DEFAULT.time_zone) -> Column:
    """Column form of `target_day` for a column of run start instants."""
    return F.date_add(local_day(created_at, tz), offset_days)


# Marker time as the scheduler records it: date, 'T', time with an optional
# fraction of up to six digits, then a numeric offset.
ISO_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}$"


def parse_iso_instant(text) -> Column:
    """Instant of an ISO-8601 text with a numeric offset; null when malformed."""
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(t.rlike(ISO_OFFSET_PATTERN), parsed)


def format_utc_iso(ts) -> Column:
    """ISO-8601 UTC text of an instant, with microseconds and '+00:00'."""
    text = F.regexp_replace(utc_wall(ts).cast("string"), " ", "T")
    return F.concat(text, F.lit("+00:00"))
