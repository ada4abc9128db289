"""Cumulative activity: date lists, per-browser date maps and 32-bit masks.

A *date-list snapshot* holds, per entity and snapshot date ``d``, the
distinct days the entity was active up to ``d``.  Entities enter on their
first active day and carry forward while idle; they never expire.  Two ways
to build it agree by construction:

* ``datelist_backfill`` computes every snapshot of a range from the raw
  activity in one pass: one collect of at most ``range`` days per entity,
  then ``explode(sequence(first, end))`` and an array filter.  No loop, no
  per-day job, no self-join.
* ``datelist_step`` advances yesterday's snapshot by one day with a full
  outer join, the incremental job a daily schedule runs.

The device flavour keeps a ``map<browser, array<date>>`` per user, and the
masks fold a snapshot's dates into a ``bigint`` in place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bits import day_mask, day_weight, mask_bits
from tidemark.functions.dates import DateLike, as_date, day_of, in_days



def _empty_dates() -> Column:
    return F.array().cast("array<date>")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def daily_active(
    events: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Distinct (entity, day) pairs with at least one event in ``[start, end]``.

    Events with a NULL key or timestamp are dropped.  The day range is a
    pushed-down timestamp filter, and ``distinct`` combines map-side, so a
    very active entity contributes one row per day and map task before the
    shuffle.
    """
    ks = _keys(keys)
    return (
        events.where(_not_null(ks) & in_days(ts, start, end))
        .select(*ks, day_of(ts).alias(date_col))
        .distinct()
    )


def activity_days(
    events: DataFrame,
    keys: str | Sequence[str],
    ts: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    date_col: str = "date",
) -> DataFrame:
    """(entity, day) of every event in ``[start, end]``, repeats kept.

    The input of the backfills, which collect distinct days per entity
    themselves: their partial ``collect_set`` already drops repeats
    map-side, so a separate ``distinct`` would only add a shuffle.
    """
    ks = _keys(keys)
    return events.where(_not_null(ks) & in_days(ts, start, end)).select(*ks, day_of(ts).alias(date_col))


def _order(days: Column, newest_first: bool) -> Column:
    return F.reverse(days) if newest_first else days


def datelist_backfill(
    daily: DataFrame,
    keys: str | Sequence[str],
    end: DateLike,
    day_col: str = "date",
    newest_first: bool = False,
    latest_only: bool = False,
    list_col: str = "dates_active",
    date_col: str = "date",
    snapshot_dates: Sequence[DateLike] | None = None,
) -> DataFrame:
    """Every daily snapshot from each entity's first active day to ``end``.

    ``daily`` holds (keys, day) activity, repeats allowed (``activity_days``
    or ``daily_active``); days after ``end`` are ignored.  Lists are ascending unless ``newest_first``.
    ``latest_only`` returns just the ``end`` snapshot; ``snapshot_dates``
    restricts the output to the given dates (to rebuild single partitions).
    The per-entity collect is bounded by the number of days in the range.
    """
    ks = _keys(keys)
    end_d = as_date(end)
    per_entity = (
        daily.where(F.col(day_col) <= F.lit(end_d))
        .groupBy(*ks)
        .agg(F.sort_array(F.collect_set(day_col)).alias("_days"))
    )
    if latest_only:
        snapshot_dates = [end_d]
    if snapshot_dates is not None:
        wanted = F.array(*[F.lit(as_date(d)) for d in snapshot_dates])
        exploded = per_entity.select(
            *ks, "_days", F.explode(F.filter(wanted, lambda d: d >= F.col("_days")[0])).alias(date_col)
        )
    else:
        exploded = per_entity.select(
            *ks, "_days", F.explode(F.sequence(F.col("_days")[0], F.lit(end_d))).alias(date_col)
        )
    return exploded.select(
        *ks,
        _order(F.filter("_days", lambda d: d <= F.col(date_col)), newest_first).alias(list_col),
        F.col(date_col),
    )


def datelist_step(
    prev: DataFrame,
    today: DataFrame,
    keys: str | Sequence[str],
    day: DateLike,
    newest_first: bool = False,
    list_col: str = "dates_active",
    date_col: str = "date",
) -> DataFrame:
    """Yesterday's snapshot plus today's activity gives today's snapshot.

    ``prev`` is the snapshot of ``day - 1`` (keys, list_col, ...); ``today``
    holds the keys active on ``day`` (duplicates allowed).  New entities
    start a list, idle ones carry their list forward unchanged.  ``day`` is
    appended, or put in front when ``newest_first``.  One full outer join on
    the key.
    """
    ks = _keys(keys)
    d = F.lit(as_date(day))
    active = today.select(*ks).distinct().withColumn("_active", F.lit(True))
    joined = prev.select(*ks, F.col(list_col).alias("_prev")).join(active, ks, "full")
    base = F.coalesce(F.col("_prev"), _empty_dates())
    grown = F.concat(F.array(d), base) if newest_first else F.concat(base, F.array(d))
    return joined.select(
        *ks,
        F.when(F.col("_active"), grown).otherwise(base).alias(list_col),
        d.alias(date_col),
    )


def datelist_extend(
    prev: DataFrame,
    daily: DataFrame,
    keys: str | Sequence[str],
    first_day: DateLike,
    last_day: DateLike,
    day_col: str = "date",
    list_col: str = "dates_active",
    date_col: str = "date",
) -> DataFrame:
    """Snapshots of ``first_day .. last_day`` from the snapshot of the day before and the new activity.

    Equal to applying ``datelist_step`` once per day, but as one job: the
    previous lists (ascending) and each entity's new active days meet in one
    full outer join, then every snapshot date of the span is generated with
    ``explode(sequence)`` and an array filter.  Used when several days close
    at once, e.g. after a stream catches up.
    """
    ks = _keys(keys)
    lo, hi = as_date(first_day), as_date(last_day)
    new = (
        daily.where((F.col(day_col) >= F.lit(lo)) & (F.col(day_col) <= F.lit(hi)))
        .groupBy(*ks)
        .agg(F.sort_array(F.collect_set(day_col)).alias("_new"))
    )
    joined = prev.select(*ks, F.col(list_col).alias("_old")).join(new, ks, "full")
    days = F.concat(F.coalesce(F.col("_old"), _empty_dates()), F.coalesce(F.col("_new"), _empty_dates()))
    start = F.when(F.size(F.coalesce(F.col("_old"), _empty_dates())) > 0, F.lit(lo)).otherwise(F.col("_new")[0])
    exploded = joined.select(*ks, days.alias("_days"), F.explode(F.sequence(start, F.lit(hi))).alias(date_col))
    return exploded.select(*ks, F.filter("_days", lambda d: d <= F.col(date_col)).alias(list_col), date_col)


def activity_calendar(
    snapshot: DataFrame,
    keys: str | Sequence[str],
    dates: str,
    as_of: DateLike,
    days: int = 31,
    layout: str = "aligned",
) -> DataFrame:
    """One row per entity and window day with its bit weight, 0 when idle.

    The window is the ``days`` days ending at ``as_of``.  In the legacy
    layout the last day shows its uncut weight ``2^32``.
    """
    ks = _keys(keys)
    as_of_d = as_date(as_of)
    window = F.sequence(F.date_sub(F.lit(as_of_d), days - 1), F.lit(as_of_d))
    rows = snapshot.select(*ks, dates, F.explode(window).alias("day"))
    active = F.coalesce(F.array_contains(F.col(dates), F.col("day")), F.lit(False))
    return rows.select(
        *ks,
        "day",
        active.alias("is_active"),
        F.when(active, day_weight(F.col("day"), as_of_d, days, layout)).otherwise(F.lit(0).cast("bigint")).alias(
            "bit_weight"
        ),
    )


def activity_bitmask(
    snapshot: DataFrame,
    keys: str | Sequence[str],
    dates: str,
    as_of: DateLike,
    days: int = 31,
    layout: str = "aligned",
) -> DataFrame:
    """Per entity: the window mask, its 32-digit form, its bit count and active flag.

    Folds each row's date array in place; no explode, no shuffle.
    """
    ks = _keys(keys)
    masked = snapshot.select(*ks, day_mask(F.col(dates), as_of, days, layout).alias("activity_mask"))
    return masked.select(
        *ks,
        "activity_mask",
        mask_bits("activity_mask").alias("activity_bits"),
        F.bit_count("activity_mask").cast("int").alias("active_days"),
        (F.bit_count("activity_mask") > 0).alias("dim_is_active"),
    )


def active_in_pattern(masks: DataFrame, keys: str | Sequence[str], pattern: Column, mask_col: str = "activity_mask") -> DataFrame:
    """Entities active on any day a bit pattern selects, with the matched day count."""
    ks = _keys(keys)
    hits = F.bit_count(F.col(mask_col).bitwiseAND(pattern)).cast("int")
    return masks.select(*ks, hits.alias("matched_days"), (hits > 0).alias("active_in_pattern"))


# ---------------------------------------------------------------------------
# Per-browser date maps
# ---------------------------------------------------------------------------


def daily_subkey_activity(
    events: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    on: str,
    subkey: str,
    ts: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Distinct (keys, subkey, day): events joined to every ``subkey`` of their ``on`` value.

    Events are first reduced to distinct (keys, on, day), so the join sees
    one row per device and day however many hits there were; the lookup is
    reduced to distinct (on, subkey) with NULL sub-keys dropped.  An inner
    join, so events with an unknown ``on`` value vanish.  It merges sorted
    sides: a broadcast would send the whole lookup through the driver, and a
    daily loop would do so again for every day.
    """
    ks = _keys(keys)
    daily = (
        events.where(_not_null([*ks, on]) & in_days(ts, start, end))
        .select(*ks, on, day_of(ts).alias(date_col))
        .distinct()
    )
    pairs = lookup.where(F.col(on).isNotNull() & F.col(subkey).isNotNull()).select(on, subkey).distinct()
    return daily.join(pairs.hint("merge"), on, "inner").select(*ks, subkey, date_col).distinct()


def daily_activity_map(
    daily_sub: DataFrame,
    keys: str | Sequence[str],
    subkey: str,
    date_col: str = "date",
    map_col: str = "device_activity_datelist",
) -> DataFrame:
    """Per entity and day, a map of each sub-key used that day to ``[day]``."""
    ks = _keys(keys)
    entry = F.struct(F.col(subkey), F.array(F.col(date_col)))
    return daily_sub.groupBy(*ks, date_col).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(map_col)
    ).select(*ks, map_col, date_col)


def _trim_map(m: Column, upto: Column) -> Column:
    cut = F.transform_values(m, lambda k, v: F.filter(v, lambda d: d <= upto))
    return F.map_filter(cut, lambda k, v: F.size(v) > 0)


def activity_map_backfill(
    daily_sub: DataFrame,
    keys: str | Sequence[str],
    subkey: str,
    end: DateLike,
    date_col: str = "date",
    map_col: str = "device_activity_datelist",
    snapshot_dates: Sequence[DateLike] | None = None,
) -> DataFrame:
    """Every daily map snapshot from each entity's first active day to ``end``.

    Each sub-key maps to its ascending distinct active days up to the
    snapshot date; sub-keys without such a day are absent.  Two aggregates
    (per sub-key, then per entity), each bounded by the days in the range
    and the entity's sub-keys, then ``explode(sequence)`` and map filters.
    """
    ks = _keys(keys)
    end_d = as_date(end)
    per_sub = (
        daily_sub.where(F.col(date_col) <= F.lit(end_d))
        .groupBy(*ks, subkey)
        .agg(F.sort_array(F.collect_set(date_col)).alias("_days"))
    )
    per_entity = per_sub.groupBy(*ks).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(subkey), F.col("_days"))))).alias("_m"),
        F.min(F.col("_days")[0]).alias("_first"),
    )
    if snapshot_dates is not None:
        wanted = F.array(*[F.lit(as_date(d)) for d in snapshot_dates])
        dates = F.filter(wanted, lambda d: d >= F.col("_first"))
    else:
        dates = F.sequence(F.col("_first"), F.lit(end_d))
    exploded = per_entity.select(*ks, "_m", F.explode(dates).alias(date_col))
    return exploded.select(*ks, _trim_map(F.col("_m"), F.col(date_col)).alias(map_col), date_col)


MERGES = ("union", "keep_first")


def activity_map_step(
    prev: DataFrame,
    today: DataFrame,
    keys: str | Sequence[str],
    day: DateLike,
    merge: str = "union",
    map_col: str = "device_activity_datelist",
    date_col: str = "date",
) -> DataFrame:
    """Merge today's sub-key map into yesterday's; idle entities carry forward.

    ``today`` holds (keys, map_col) for the day.  ``merge='union'`` gives
    each sub-key the ascending distinct union of both lists;
    ``'keep_first'`` keeps yesterday's list for a known sub-key, so a
    sub-key only ever holds its first day.  Entries come out sorted by
    sub-key, as the backfill writes them.
    """
    if merge not in MERGES:
        raise ValueError(f"merge must be one of {MERGES}")
    ks = _keys(keys)
    empty = F.create_map().cast("map<string,array<date>>")
    joined = prev.select(*ks, F.col(map_col).alias("_y")).join(
        today.select(*ks, F.col(map_col).alias("_t")), ks, "full"
    )
    y = F.coalesce(F.col("_y"), empty)
    t = F.coalesce(F.col("_t"), empty)
    if merge == "union":
        merged = F.map_zip_with(
            y,
            t,
            lambda k, a, b: F.array_sort(
                F.array_distinct(F.concat(F.coalesce(a, _empty_dates()), F.coalesce(b, _empty_dates())))
            ),
        )
    else:
        merged = F.map_zip_with(y, t, lambda k, a, b: F.coalesce(a, b))
    ordered = F.map_from_entries(F.array_sort(F.map_entries(merged)))
    return joined.select(*ks, ordered.alias(map_col), F.lit(as_date(day)).alias(date_col))


def explode_activity_map(
    df: DataFrame, map_col: str = "device_activity_datelist", subkey: str = "browser_type", list_col: str = "dates_active"
) -> DataFrame:
    """One row per (entity, date, sub-key) with that sub-key's date list."""
    others = [c for c in df.columns if c != map_col]
    return df.select(*others, F.explode(map_col).alias(subkey, list_col))


def keyed_activity_bitmask(
    rows: DataFrame,
    keys: str | Sequence[str],
    subkey: str,
    dates: str,
    as_of: DateLike,
    days: int = 31,
    layout: str = "aligned",
) -> DataFrame:
    """One mask per (entity, sub-key), all-zero masks dropped.

    ``rows`` holds one date list per (entity, sub-key), e.g. from
    ``explode_activity_map``.  Each list is folded on its own, so two
    sub-keys active on one day never collide in a bit.
    """
    ks = _keys(keys)
    masked = activity_bitmask(rows, [*ks, subkey], dates, as_of, days, layout)
    return masked.where(F.col("activity_mask") != 0).select(
        *ks, subkey, "activity_mask", "activity_bits", "active_days"
    )
