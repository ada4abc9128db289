"""32-bit activity masks over a trailing window of days.

A mask packs "was active on day d" for the window ending at ``as_of`` into
one ``bigint``.  Two layouts exist:

* ``aligned``: a day of age ``a`` (``as_of - d``) sets bit ``31 - a``, so the
  last day is the top bit and a 31-day window leaves bit 0 clear.
* ``legacy``: the day weighs ``2^(32 - a)`` and the sum is kept modulo
  ``2^32``, which drops the last day entirely; kept for compatibility with
  masks produced that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.dates import DateLike, as_date

LAYOUTS = ("aligned", "legacy")
_LOW32 = 0xFFFFFFFF


def _check(days: int, layout: str) -> None:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    if not 1 <= days <= 32:
        raise ValueError("a 32-bit mask holds 1 to 32 days")


def _age(day: Column, as_of: DateLike) -> Column:
    return F.datediff(F.lit(as_date(as_of)), day)


def day_weight(day: Column, as_of: DateLike, days: int = 31, layout: str = "aligned") -> Column:
    """The weight of ``day`` in the window; 0 outside it.

    In the legacy layout the last day weighs ``2^32``, which the mask cuts off.
    """
    _check(days, layout)
    age = _age(day, as_of)
    shift = (F.lit(31) if layout == "aligned" else F.lit(32)) - age
    inside = (age >= 0) & (age < days)
    return F.when(inside, F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)).otherwise(F.lit(0).cast("bigint"))


def day_mask(dates: Column | str, as_of: DateLike, days: int = 31, layout: str = "aligned") -> Column:
    """Fold an array of active dates into the window's mask, in place.

    No explode and regroup: the array is folded with a bitwise OR, so the
    mask costs no shuffle.  Dates outside the window are ignored.
    """
    _check(days, layout)
    arr = F.col(dates) if isinstance(dates, str) else dates
    folded = F.aggregate(
        F.coalesce(arr, F.array().cast("array<date>")),
        F.lit(0).cast("bigint"),
        lambda acc, d: acc.bitwiseOR(day_weight(d, as_of, days, layout)),
    )
    return folded.bitwiseAND(F.lit(_LOW32).cast("bigint"))


def mask_bits(mask: Column | str) -> Column:
    """The mask as 32 binary digits with leading zeros."""
    col = F.col(mask) if isinstance(mask, str) else mask
    return F.lpad(F.bin(col), 32, "0")


def bit_pattern(bits: str) -> Column:
    """A 32-digit binary pattern, leftmost digit the top bit, as a ``bigint`` literal."""
    if len(bits) != 32 or set(bits) - {"0", "1"}:
        raise ValueError("a day pattern is 32 binary digits")
    return F.lit(int(bits, 2)).cast("bigint")
