"""Time-zone-independent time expressions.

All timestamps are instants; days and epoch seconds are computed from
microseconds since the epoch, so results do not depend on the session's
time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def instant(value: str | datetime) -> Column:
    """A timestamp literal for an instant given as ISO text (UTC when no zone) or datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def plus_seconds(ts: Column, seconds: Column | int) -> Column:
    """``ts`` plus a number of seconds, exact to the microsecond."""
    if not isinstance(seconds, Column):
        seconds = F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * F.lit(1_000_000))


def rfc3339(ts: Column) -> Column:
    """RFC 3339 text in UTC with 'Z'; fractional seconds only when non-zero, no trailing zeros."""
    micros = F.unix_micros(ts)
    day_us = F.pmod(micros, F.lit(MICROS_PER_DAY))
    secs = F.floor(day_us / F.lit(1_000_000)).cast("long")
    frac = F.pmod(micros, F.lit(1_000_000))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
    frac_text = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")))
    return F.concat(F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit("T"), clock, frac_text, F.lit("Z"))
