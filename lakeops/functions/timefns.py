"""Time helpers that do not depend on the session time zone: everything is computed in UTC
from epoch microseconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware or UTC-naive datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 UTC as a double, with microsecond precision."""
    return F.unix_micros(_col(c)) / F.lit(1_000_000.0)


def seconds_between(start, end) -> Column:
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def utc_hour(c) -> Column:
    return F.pmod(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(c) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_weekday(c) -> Column:
    """1 = Monday ... 7 = Sunday, in UTC. 1970-01-01 was a Thursday."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


# English three-letter day names, Monday first (ISO order).
WEEKDAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def weekday_abbrev(iso_day) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_ABBREVIATIONS]), _col(iso_day))


def in_window(c, as_of: dt.datetime, length: dt.timedelta, include_start: bool) -> Column:
    """as_of - length < c <= as_of (or <= at the start when ``include_start``)."""
    c = _col(c)
    end = ts_lit(as_of)
    start = ts_lit(as_of - length)
    lower = c >= start if include_start else c > start
    return lower & (c <= end)
