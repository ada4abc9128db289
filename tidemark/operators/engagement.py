"""Engagement metrics over daily activity: rolling active counts and cohort retention."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


DEFAULT_WINDOWS = {"dau": 1, "wau": 7, "mau": 28}


def rolling_active_counts(
    daily: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "date",
    windows: Mapping[str, int] = DEFAULT_WINDOWS,
) -> DataFrame:
    """Distinct active entities over trailing windows, for every day with activity.

    ``daily`` holds distinct (keys, day).  For a window of ``n`` days an
    entity active on day ``a`` counts on days ``a .. a + n - 1``, cut short
    at its next active day so that its intervals never overlap.  Each
    interval becomes a +1 and a -1 event; events are summed per day (a
    partial aggregate, so no key is ever collected) and a running sum over
    the days gives the counts.  Only the per-day totals, one row per
    calendar day, meet in the final running sum.  The first column of
    ``windows`` decides which days are reported: those where it is > 0.
    """
    ks = _keys(keys)
    names = list(windows)
    w_entity = Window.partitionBy(*ks).orderBy(day_col)
    nxt = F.lead(day_col).over(w_entity)
    per = daily.select(F.col(day_col).alias("_d"), nxt.alias("_next"))
    events = []
    for name, n in windows.items():
        stop = F.least(F.date_add("_d", n), F.coalesce(F.col("_next"), F.date_add("_d", n)))
        events.append(F.struct(F.col("_d").alias("_at"), F.lit(name).alias("_w"), F.lit(1).alias("_delta")))
        events.append(F.struct(stop.alias("_at"), F.lit(name).alias("_w"), F.lit(-1).alias("_delta")))
    deltas = (
        per.select(F.inline(F.array(*events)))
        .groupBy("_at")
        .pivot("_w", names)
        .agg(F.sum("_delta"))
        .na.fill(0, names)
    )
    # The per-day totals are one row per calendar day; a running sum over them is tiny.
    w_days = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = deltas.select(
        F.col("_at").alias(day_col), *[F.sum(n).over(w_days).cast("bigint").alias(n) for n in names]
    )
    return running.where(F.col(names[0]) > 0)


def cohort_retention(
    daily: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "date",
    grain: str = "week",
) -> DataFrame:
    """Share of each first-seen cohort active again N periods later.

    A period is ``date_trunc(grain, day)`` (weeks start on Monday).  One row
    per (cohort, offset) with at least one active cohort member.  Activity is
    first reduced to distinct (entity, period), so every aggregate below is
    bounded by periods, never by raw events.
    """
    if grain not in ("week", "month"):
        raise ValueError("grain is 'week' or 'month'")
    ks = _keys(keys)
    period = F.date_trunc(grain, F.col(day_col)).cast("date")
    active = daily.select(*ks, period.alias("_p")).distinct()
    cohort = F.min("_p").over(Window.partitionBy(*ks))
    if grain == "week":
        offset = (F.datediff("_p", "_c") / 7).cast("int")
    else:
        offset = F.months_between("_p", "_c").cast("int")
    counts = (
        active.select(cohort.alias("_c"), "_p")
        .select(F.col("_c").alias(f"cohort_{grain}"), offset.alias(f"{grain}_offset"))
        .groupBy(f"cohort_{grain}", f"{grain}_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    size = F.max(F.when(F.col(f"{grain}_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy(f"cohort_{grain}")
    )
    return counts.select(
        f"cohort_{grain}",
        f"{grain}_offset",
        size.alias("cohort_size"),
        "active_users",
        (F.col("active_users") / size).cast("double").alias("retention"),
    )


def growth_states(snapshots: DataFrame, keys: str | Sequence[str], dates: str = "dates_active", day_col: str = "date") -> DataFrame:
    """Label each row of a date-list snapshot by the activity of its day and of the day before.

    Active on the first day ever: ``new``; on both days: ``retained``; on the day
    only: ``resurrected``; on the day before only: ``churned``; on neither: ``stale``.
    """
    today = F.array_contains(dates, F.col(day_col))
    yesterday = F.array_contains(dates, F.date_sub(day_col, 1))
    first = F.array_min(dates)
    state = (
        F.when(first == F.col(day_col), "new").when(today & yesterday, "retained").when(today, "resurrected")
        .when(yesterday, "churned").otherwise("stale")
    )
    return snapshots.select(
        *_keys(keys), day_col, first.alias("first_active_date"), F.array_max(dates).alias("last_active_date"), state.alias("state")
    )
