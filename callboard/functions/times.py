"""Time helpers that do not depend on the session time zone (capture times are UTC)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc(text: str) -> Column:
    """Timestamp literal for a UTC wall-clock time such as ``2026-07-04 00:00:00``."""
    return F.lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _DAY_MICROS).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / _HOUR_MICROS) * _HOUR_MICROS)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(_DAY_MICROS)).cast("int")
