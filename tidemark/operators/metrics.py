"""Reduced facts: one row per entity and month with one array slot per day.

A metric array replaces up to 31 daily rows with one row.  Slot ``i``
(1-based) holds day ``i`` of the month.  Padded arrays always start on the
1st, so every array is aligned to the calendar; unpadded arrays start on
the entity's first active day of the month (the layout some consumers
still read).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.arrays import dense_slots, put_slot
from tidemark.functions.dates import DateLike, as_date, day_of, in_days


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def daily_metrics(
    events: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    metrics: Mapping[str, Column],
    start: DateLike | None = None,
    end: DateLike | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Per non-NULL entity and day, the given aggregate columns.

    ``metrics`` maps an output name to an aggregate such as
    ``F.count(F.lit(1))`` or ``F.count_distinct("user_id")``.  The day range
    is pushed to the scan; aggregates combine map-side.
    """
    ks = _keys(keys)
    return (
        events.where(_not_null(ks) & in_days(ts, start, end))
        .groupBy(*ks, day_of(ts).alias(date_col))
        .agg(*[agg.alias(name) for name, agg in metrics.items()])
    )


def _month_end(month_start: dt.date) -> dt.date:
    nxt = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def month_arrays(
    daily: DataFrame,
    keys: str | Sequence[str],
    values: Mapping[str, str],
    month_start: DateLike,
    end: DateLike | None = None,
    pad: bool = True,
    date_col: str = "date",
) -> DataFrame:
    """Whole-month arrays in one pass: (keys, month_start, one array per value column).

    ``values`` maps an output array column to a daily value column.  The
    arrays run to ``end`` (default: the month's last day).  ``pad=True``
    starts at slot 1 with 0 on idle days; ``pad=False`` starts at the
    entity's first active day.  Entities without activity in the month are
    absent.  The per-entity collect holds at most one entry per day.
    """
    m0 = as_date(month_start).replace(day=1)
    last = min(as_date(end), _month_end(m0)) if end is not None else _month_end(m0)
    month = daily.where((F.col(date_col) >= F.lit(m0)) & (F.col(date_col) <= F.lit(last)))
    dom = F.dayofmonth(date_col)
    by_slot = month.groupBy(*_keys(keys)).agg(
        *[
            F.map_from_entries(F.collect_list(F.struct(dom, F.col(src).cast("double")))).alias(f"_m_{out}")
            for out, src in values.items()
        ]
    )
    first_map = f"_m_{next(iter(values))}"
    first = F.lit(1) if pad else F.array_min(F.map_keys(F.col(first_map)))
    return by_slot.select(
        *_keys(keys),
        F.lit(m0).alias("month_start"),
        *[dense_slots(f"_m_{out}", first, last.day).alias(out) for out in values],
    )


def metric_array_backfill(
    daily: DataFrame,
    keys: str | Sequence[str],
    metric_name: str,
    value_col: str,
    month_start: DateLike,
    end: DateLike | None = None,
    pad: bool = True,
    date_col: str = "date",
) -> DataFrame:
    """The long layout: (keys, month_start, metric_name, metric_array)."""
    arrays = month_arrays(daily, keys, {"metric_array": value_col}, month_start, end, pad, date_col)
    return arrays.select(*_keys(keys), "month_start", F.lit(metric_name).alias("metric_name"), "metric_array")


def metric_array_step(
    prev: DataFrame,
    today: DataFrame,
    keys: str | Sequence[str],
    metric_name: str,
    value_col: str,
    day: DateLike,
    pad: bool = True,
) -> DataFrame:
    """One day added to each month array of ``metric_name``; 0 for idle entities.

    ``prev`` holds (keys, month_start, metric_name, metric_array) rows;
    those of the day's month and metric are advanced, and ``today`` holds
    (keys, value_col) for ``day``.  Padded mode writes the value at the
    day's slot (zero-padding new entities), so rerunning a day rewrites the
    same slot.  Unpadded mode appends the value, and a new entity's array
    starts with it.  One full outer join on the key.
    """
    ks = _keys(keys)
    d = as_date(day)
    m0 = d.replace(day=1)
    old = prev.where((F.col("month_start") == F.lit(m0)) & (F.col("metric_name") == F.lit(metric_name)))
    joined = old.select(*ks, F.col("metric_array").alias("_a")).join(
        today.select(*ks, F.col(value_col).cast("double").alias("_v")), ks, "full"
    )
    v = F.coalesce(F.col("_v"), F.lit(0.0))
    if pad:
        arr = put_slot("_a", d.day, v)
    else:
        arr = F.when(F.col("_a").isNull(), F.array(v)).otherwise(F.concat(F.col("_a"), F.array(v)))
    return joined.select(
        *ks, F.lit(m0).alias("month_start"), F.lit(metric_name).alias("metric_name"), arr.alias("metric_array")
    )


def wide_array_step(
    prev: DataFrame,
    today: DataFrame,
    keys: str | Sequence[str],
    arrays: Mapping[str, str],
    day: DateLike,
) -> DataFrame:
    """Padded step for several arrays side by side: each array takes its value at the day's slot.

    ``arrays`` maps an array column of ``prev`` to a value column of
    ``today``.  Entities idle today get 0 at the slot; new entities are
    padded with zeros.  Returns (keys, month_start, arrays...).
    """
    ks = _keys(keys)
    d = as_date(day)
    m0 = d.replace(day=1)
    old = prev.where(F.col("month_start") == F.lit(m0)).select(*ks, *[F.col(a).alias(f"_a_{a}") for a in arrays])
    new = today.select(*ks, *[F.col(v).cast("double").alias(f"_v_{a}") for a, v in arrays.items()])
    joined = old.join(new, ks, "full")
    return joined.select(
        *ks,
        F.lit(m0).alias("month_start"),
        *[put_slot(f"_a_{a}", d.day, F.coalesce(F.col(f"_v_{a}"), F.lit(0.0))).alias(a) for a in arrays],
    )


def array_length_histogram(df: DataFrame, col: str = "metric_array") -> DataFrame:
    """Rows per array length; more than one length per month means misaligned arrays."""
    return df.groupBy(F.size(col).cast("int").alias("array_length")).agg(F.count(F.lit(1)).alias("arrays"))


def sum_metric_arrays(
    df: DataFrame,
    keys: str | Sequence[str],
    col: str = "metric_array",
    slots: int | None = None,
    max_slots: int = 31,
    out: str = "summed_array",
) -> DataFrame:
    """Element-wise sums per group: slot ``i`` sums slot ``i`` of every array that has it.

    A slot no array has is NULL.  ``slots=n`` sums exactly ``n`` slots;
    ``None`` sums as many as the longest input has, and raises an error if that is
    more than ``max_slots``.  One
    partial and one final aggregate of ``n`` sums: a group spanning every
    row of the table is combined map-side, never collected.
    """
    ks = _keys(keys)
    n = slots or max_slots
    sums = [F.sum(F.try_element_at(F.col(col), F.lit(i))).alias(f"_s{i}") for i in range(1, n + 1)]
    agg = df.groupBy(*ks).agg(*sums, F.max(F.size(col)).alias("_len"))
    arr = F.array(*[F.col(f"_s{i}") for i in range(1, n + 1)])
    if slots is None:
        too_long = F.raise_error(F.concat(F.lit(f"arrays may have {n} slots, but one has "), F.col("_len").cast("string")))
        arr = F.slice(arr, 1, F.when(F.col("_len") > n, too_long.cast("int")).otherwise(F.col("_len")))
    return agg.select(*ks, arr.alias(out))


def metric_array_to_days(
    df: DataFrame, keys: str | Sequence[str], month_col: str = "month_start", col: str = "metric_array",
    value_col: str = "value",
) -> DataFrame:
    """One row per slot, dated ``month_start + slot - 1``; NULL slots kept."""
    ks = _keys(keys)
    exploded = df.select(*ks, month_col, F.posexplode(col).alias("_pos", value_col))
    return exploded.select(*ks, F.date_add(month_col, F.col("_pos")).alias("date"), value_col)


def merge_days_into_arrays(
    prev: DataFrame,
    daily: DataFrame,
    keys: str | Sequence[str],
    metric_name: str,
    value_col: str,
    month_start: DateLike,
    last_day: DateLike,
    date_col: str = "date",
) -> DataFrame:
    """Write several closed days of one month into the month arrays at once.

    ``daily`` holds (keys, date, value) for days of the month; each such
    day's slot takes the value, other slots keep ``prev``'s, and every
    array is zero-padded to ``last_day``'s slot (entities idle on the new
    days included).  Equal to one padded step per day, in one full outer
    join; writing by slot makes a replay idempotent.
    """
    ks = _keys(keys)
    m0 = as_date(month_start).replace(day=1)
    n = as_date(last_day).day
    month = daily.where(
        (F.col(date_col) >= F.lit(m0)) & (F.col(date_col) <= F.lit(as_date(last_day)))
    )
    new = month.groupBy(*ks).agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(date_col), F.col(value_col).cast("double")))).alias("_m")
    )
    old = prev.where((F.col("month_start") == F.lit(m0)) & (F.col("metric_name") == F.lit(metric_name))).select(
        *ks, F.col("metric_array").alias("_a")
    )
    joined = old.join(new, ks, "full")
    a = F.coalesce(F.col("_a"), F.array().cast("array<double>"))
    m = F.coalesce(F.col("_m"), F.create_map().cast("map<int,double>"))
    arr = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(n))),
        lambda i: F.coalesce(F.try_element_at(m, i), F.try_element_at(a, i), F.lit(0.0)),
    )
    return joined.select(*ks, F.lit(m0).alias("month_start"), F.lit(metric_name).alias("metric_name"), arr.alias("metric_array"))


def daily_metric_versions(hits: DataFrame, key: str, visitor: str, time: str, received: str) -> DataFrame:
    """Every version of an entity's daily hits and distinct visitors, as late hits became known.

    A version is valid from a day on which hits of the entity's day were received,
    through the day before the next version.  A visitor counts from the first day
    on which one of their hits was known.
    """
    known = hits.groupBy(key, day_of(time).alias("date"), visitor, day_of(received).alias("valid_from")).agg(F.count(F.lit(1)).alias("hits"))
    first = F.min("valid_from").over(Window.partitionBy(key, "date", visitor))
    known = known.withColumn("_is_new", F.col(visitor).isNotNull() & (F.col("valid_from") == first))
    per_day = known.groupBy(key, "date", "valid_from").agg(F.sum("hits").alias("hits"), F.count_if("_is_new").alias("visitors"))
    versions = Window.partitionBy(key, "date").orderBy("valid_from")
    return per_day.select(
        key, "date", "valid_from", F.date_sub(F.lead("valid_from").over(versions), 1).alias("valid_to"),
        F.sum("hits").over(versions).alias("site_hits"), F.sum("visitors").over(versions).alias("unique_visitors"),
    )


def visitor_summaries(hits: DataFrame, key: str, visitor: str, ts: str, accuracy: int = 12) -> DataFrame:
    """Per entity and day the number of hits and a mergeable sketch of the distinct visitors.

    Distinct counts of days cannot be added up, but their sketches can be merged.
    A sketch holds at most about ``2^accuracy`` bytes, whatever it counts; with 12 its
    estimates are off by 1.6 % (one standard error), and hardly at all for small counts.
    """
    rows = hits.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    return rows.groupBy(key, day_of(ts).alias("date")).agg(
        F.count(F.lit(1)).alias("site_hits"), F.hll_sketch_agg(F.col(visitor).cast("string"), F.lit(accuracy)).alias("visitors")
    )


def merge_summaries(summaries: DataFrame, key: str, periods: Sequence[str] = ("week", "month")) -> DataFrame:
    """Hits and estimated distinct visitors per entity and period, from daily summaries alone."""
    starts = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "date")).alias("period_start")) for p in periods]
    rows = summaries.select(key, "site_hits", "visitors", F.inline(F.array(*starts)))
    return rows.groupBy(key, "period", "period_start").agg(
        F.sum("site_hits").alias("site_hits"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("unique_visitors_approx")
    )
