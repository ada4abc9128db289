"""Box-score clock text to fractional minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"


def clock_minutes(text: Column | str) -> Column:
    """``MM:SS`` text as minutes, a double.

    The text is split at its first colon: the part before is whole minutes,
    the part after is seconds.  Text without a colon is whole minutes.  Any
    part that is not a plain digit string (empty, ``-``, ``NA``) gives NULL,
    and NULL stays NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    pos = F.instr(col, ":")
    minutes = F.when(pos > 0, F.substring_index(col, ":", 1)).otherwise(col)
    seconds = F.when(pos > 0, col.substr(pos + 1, F.length(col))).otherwise(F.lit("0"))
    valid = minutes.rlike(_DIGITS) & seconds.rlike(_DIGITS)
    return F.when(valid, minutes.cast("double") + seconds.cast("double") / 60.0)
