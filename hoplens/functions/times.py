"""Time expressions. All timestamps are UTC instants with microsecond precision."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 with 'Z' or a numeric offset and 0 to 9 fraction digits (cut to microseconds).
RFC3339_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Base time embedded in older capture and event file names: fies-20261001T000000Z-o000.parquet.
NAME_TIME_REGEX = r"([0-9]{8}T[0-9]{6}Z)"
NAME_TIME_PATTERN = "yyyyMMdd'T'HHmmss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rfc3339(text) -> Column:
    """RFC 3339 text to a timestamp; NULL when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(RFC3339_PATTERN))


def plus_seconds(ts, seconds) -> Column:
    """``ts + seconds`` exactly, NULL when either side is NULL."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + _col(seconds).cast("long") * F.lit(1_000_000))


def minus_seconds(ts, seconds) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) - _col(seconds).cast("long") * F.lit(1_000_000))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (F.when(micros >= 0, F.floor(micros / 1_000_000))
            .otherwise(-F.floor(-micros / 1_000_000))).cast("long")


def name_base_time(file_name) -> Column:
    """The UTC base time a file name carries, e.g. ``fies-20261001T000000Z-o000.parquet``."""
    return F.try_to_timestamp(F.regexp_extract(_col(file_name), NAME_TIME_REGEX, 1),
                              F.lit(NAME_TIME_PATTERN))


def to_utc(value) -> dt.datetime | None:
    """A bound given as RFC 3339 text or datetime, as an aware UTC datetime."""
    if value is None:
        return None
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00").replace("z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ceil_second(value) -> dt.datetime | None:
    """Round a bound up to the next whole second (11:00:00.5 -> 11:00:01)."""
    value = to_utc(value)
    if value is None:
        return None
    if value.microsecond:
        value = value.replace(microsecond=0) + dt.timedelta(seconds=1)
    return value
