"""Time ``Column`` builders. The session time zone must be UTC (``session.ensure_utc``)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def epoch_to_time(c: Column | str) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


def seconds_to_hours(seconds: Column, scale: int | None = 4) -> Column:
    """Seconds as hours, rounded half up to ``scale`` places (``None``: unrounded)."""
    hours = seconds.cast("double") / F.lit(float(SECONDS_PER_HOUR))
    return hours if scale is None else F.round(hours, scale)


def as_date_literal(today: dt.date | str | None) -> Column:
    """A date literal, or the run date when ``today`` is None."""
    if today is None:
        return F.current_date()
    if isinstance(today, str):
        today = dt.date.fromisoformat(today)
    return F.lit(today)


def display_time(ts: Column, today: dt.date | str | None = None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` when the time falls on ``today``, else ``dd-MM-yyyy HH:mm``."""
    return F.when(F.to_date(ts) == as_date_literal(today), F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).otherwise(
        F.date_format(ts, "dd-MM-yyyy HH:mm")
    )


def month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both timestamps)."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def load_time(now: dt.datetime | None = None, nearest: bool = False) -> Column:
    """The load time stamped on rows: ``now`` (default: the current time) cut to the
    second, or rounded to the nearest second with ``nearest=True``."""
    ts = F.current_timestamp() if now is None else F.lit(now)
    if nearest:
        return F.timestamp_seconds(F.round(F.unix_micros(ts) / F.lit(1_000_000.0)).cast("bigint"))
    return F.date_trunc("second", ts)


def strict_time(c: Column | str, pattern: str) -> Column:
    """Read text written exactly as ``pattern`` (such as ``MM-dd-yyyy HH:mm:ss``, all digits given), but
    for white space around it. Other text, and dates that don't exist, give null."""
    text = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")
    shape = re.sub(r"[A-Za-z]", r"[0-9]", re.sub(r"([^A-Za-z0-9 ])", r"\\\1", pattern))
    return F.when(text.rlike(rf"\A{shape}\z"), F.try_to_timestamp(text, F.lit(pattern)))
