"""Day-slot arrays: one array element per day of a month, 1-based slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def put_slot(arr: Column | str, slot: Column | int, value: Column | float) -> Column:
    """``arr`` with 1-based ``slot`` set to ``value``, zero-padding any gap.

    Writing by slot instead of appending makes a rerun of the same day
    idempotent: the slot is overwritten, not appended twice.
    """
    a = F.coalesce(_c(arr), F.array().cast("array<double>"))
    s = slot if isinstance(slot, Column) else F.lit(slot)
    v = value if isinstance(value, Column) else F.lit(value)
    n = F.greatest(F.size(a), s)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.when(i == s, v.cast("double")).otherwise(
            F.coalesce(F.try_element_at(a, i), F.lit(0.0))
        ),
    )


def dense_slots(by_slot: Column | str, first: Column | int, last: Column | int) -> Column:
    """Array of slots ``first..last`` read from a ``map<int, double>``, 0 where absent."""
    m = _c(by_slot)
    lo = first if isinstance(first, Column) else F.lit(first)
    hi = last if isinstance(last, Column) else F.lit(last)
    return F.transform(
        F.sequence(lo, hi),
        lambda i: F.coalesce(F.try_element_at(m, i), F.lit(0.0)).cast("double"),
    )


def slot_sum(arr: Column | str, slot: int) -> Column:
    """Aggregate: sum of 1-based ``slot`` over rows; arrays without the slot are skipped."""
    return F.sum(F.try_element_at(_c(arr), F.lit(slot)))
