"""Days on which a daily measure lies far from its usual level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _median(values: Column, size: int) -> Column:
    """The mean of the middle two of ``size`` values (of the middle one, if ``size`` is odd)."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))) / F.lit(2.0)


def unusual_days(daily: DataFrame, key: str, value: str, end: dt.date, history: int = 28, far: float = 5.0) -> DataFrame:
    """Each entity's days through ``end`` that have ``history`` days before them, with an alert if they are unusual.

    ``daily`` has one row per entity and ``date`` with a count; other days since the
    entity's first one count as 0.  The usual level is the median of the days before,
    and the usual spread the median distance from it, at least 1: single outages
    and floods in the history hardly move them.  ``alert`` is ``high`` or ``low`` when the
    day is more than ``far`` spreads away, else NULL.

    An entity's days meet in one row, as an array no longer than the calendar.
    """
    counts = F.map_from_entries(F.collect_list(F.struct("date", value)))
    per = daily.where(F.col("date") <= F.lit(end)).groupBy(key).agg(F.min("date").alias("_first"), counts.alias("_counts"))
    dates = F.sequence("_first", F.lit(end))
    filled = per.select(
        key, "_first", F.transform(dates, lambda d: F.coalesce(F.try_element_at("_counts", d), F.lit(0).cast("bigint"))).alias("_values")
    ).where(F.size("_values") > history)
    # ``greatest`` keeps the sequence ascending should the filter run after it.
    places = F.sequence(F.lit(history), F.greatest(F.size("_values") - 1, F.lit(history)))
    placed = filled.select("*", F.explode(places).alias("_at"))
    before = placed.select(
        key, F.date_add("_first", F.col("_at")).alias("date"), F.get("_values", F.col("_at")).alias(value),
        F.slice("_values", F.col("_at") - history + 1, history).alias("_before"),
    )
    usual = before.withColumn("usual", _median(F.col("_before"), history))
    away = F.transform("_before", lambda v: F.abs(v - F.col("usual")))
    spread = usual.withColumn("spread", F.greatest(_median(away, history), F.lit(1.0)))
    distance = F.col(value) - F.col("usual")
    alert = F.when(distance > far * F.col("spread"), "high").when(distance < -far * F.col("spread"), "low")
    return spread.select(key, "date", value, "usual", "spread", alert.alias("alert"))
