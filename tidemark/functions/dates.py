"""Date helpers for zone-less event timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def _ts_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_days(ts: Column | str, start: DateLike | None, end: DateLike | None) -> Column:
    """``ts`` falls on a day from ``start`` to ``end`` inclusive.

    Written as a half-open range on the raw timestamp column, so the bound
    reaches the Parquet reader as a pushed filter and row groups outside the
    range are skipped.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = col.isNotNull()
    if start is not None:
        cond = cond & (col >= _ts_literal(as_date(start)))
    if end is not None:
        cond = cond & (col < _ts_literal(as_date(end) + dt.timedelta(days=1)))
    return cond


def next_midnight(day: Column, days: int = 1) -> Column:
    """00:00 of the day ``days`` after ``day``, as a zone-less timestamp."""
    return F.date_add(day, days).cast("timestamp_ntz")
