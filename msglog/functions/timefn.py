"""Time bucketing that never depends on the session time zone.

Buckets are computed on epoch microseconds with integer arithmetic, so a
window of ``s`` seconds always starts at a multiple of ``s`` seconds since
1970-01-01 00:00:00 UTC, whatever ``spark.sql.session.timeZone`` says and
across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_window_seconds(seconds) -> int:
    """Validate a window size: a positive whole number of seconds.

    Raises ``ValueError`` for zero, negatives, fractions, booleans and
    non-numbers, before any data is read."""
    if isinstance(seconds, bool):
        raise ValueError(f"window size must be a positive whole number of seconds, got {seconds!r}")
    if isinstance(seconds, float):
        if not seconds.is_integer():
            raise ValueError(f"window size must be a positive whole number of seconds, got {seconds!r}")
        seconds = int(seconds)
    if not isinstance(seconds, int) or seconds <= 0:
        raise ValueError(f"window size must be a positive whole number of seconds, got {seconds!r}")
    return seconds


def exact_div(a: Column, b: int) -> Column:
    """a / b for a BIGINT a that is a multiple of b, exactly: the division runs
    in DECIMAL, since a double cannot hold every BIGINT above 2^53."""
    return (a.cast("decimal(38,0)") / F.lit(b)).cast("long")


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division of a BIGINT, exact for negative values too."""
    return exact_div(a - F.pmod(a, F.lit(b)), b)


def floor_micros(ts: str | Column, seconds: int) -> Column:
    """Epoch microseconds of the start of the ``seconds`` bucket holding ts."""
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(seconds * MICROS))


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ts."""
    return F.timestamp_micros(floor_micros(ts, seconds))



def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, as DATE. Whole seconds are few enough
    for a double to hold their number of days exactly rounded down."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86_400)).cast("int"))



def date_bucket(ts: str | Column) -> Column:
    """Day bucket name ``date_YYYY_MM_DD`` of the UTC date of ts; null for a
    null ts. The day changes at 00:00:00.000000 UTC."""
    d = utc_date(ts)
    return F.when(d.isNotNull(), F.format_string("date_%04d_%02d_%02d", F.year(d), F.month(d), F.dayofmonth(d)))


def diff_millis(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in milliseconds as a double, microsecond precise."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1000.0)


def wall_time_as_utc(ts: str | Column) -> Column:
    """A TIMESTAMP_NTZ (wall time, no zone) read as UTC, as TIMESTAMP.

    The wall time is printed and parsed back with an explicit UTC marker, so
    the session time zone and its daylight-saving gaps play no part."""
    return F.concat(_col(ts).cast("string"), F.lit("Z")).cast("timestamp")
