"""Cumulative yearly dimensions and type-2 slowly changing history.

The cumulative dimension holds one row per entity and period from its first
period to ``end``: everything accumulated so far (an array of items), a
class derived from the career mean of a rating, and whether the entity was
active in exactly that period.  The type-2 history collapses those rows into
streaks of unchanged tracked columns with inclusive start and end periods.

Plan shape.  ``period_states`` shuffles the raw items once, on the entity
key.  Per (entity, period) it aggregates the period's sorted items, rating
sums and counts; a running window over the same partitioning accumulates
them, and ``explode(sequence(...))`` fills the idle periods up to the next
active one, so no spine join is needed.  The history operators use one
window on the key and, for the increment, one window over the union of the
history and the new snapshot instead of three joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Career-mean bands of the quality class, highest first: strictly above the threshold.
QUALITY_BANDS: tuple[tuple[str, float], ...] = (("star", 8.0), ("good", 7.0), ("average", 6.0))
QUALITY_DEFAULT = "bad"
QUALITY_CLASSES = ("star", "good", "average", "bad")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def classify_mean(
    rating_sum: Column,
    rating_count: Column,
    bands: Sequence[tuple[str, float]] = QUALITY_BANDS,
    default: str = QUALITY_DEFAULT,
) -> Column:
    """The first band whose threshold the mean strictly exceeds; ``default`` otherwise.

    Compared as ``sum > threshold * count`` so that no division rounds a mean
    onto or off a threshold; no rating at all gives ``default``.
    """
    expr = None
    for label, threshold in bands:
        cond = (rating_count > 0) & (rating_sum > F.lit(float(threshold)) * rating_count)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def period_states(
    items: DataFrame,
    keys: str | Sequence[str],
    period: str,
    item_cols: Sequence[str],
    rating: str,
    start: int,
    end: int,
    name: str | None = None,
) -> DataFrame:
    """One row per entity and period from ``max(first period, start)`` to ``end``.

    Columns: the keys, ``period``, ``first_period`` (over all items),
    ``name`` (the greatest non-NULL name over all items, if ``name`` is
    given), ``items`` (every item with period up to the row's, sorted by
    item period and then by ``item_cols`` with NULL first), ``rating_sum`` /
    ``rating_count`` (non-NULL ratings so far, widened to double),
    ``items_in_period``, ``period_rating_sum`` / ``period_rating_count``
    (exactly that period) and ``is_active``.

    Items before ``start`` count toward the accumulated columns from the
    first row on.  Items with a NULL key are ignored.  Entities first seen
    after ``end`` are absent.
    """
    ks = _keys(keys)
    item_cols = list(item_cols)
    bucket = F.greatest(F.col(period), F.lit(start))
    r = F.col(rating).cast("double")
    exact = F.col(period) == F.col("_b")
    aggs = [
        F.sort_array(F.collect_list(F.struct(F.col(period).alias("_p"), *item_cols))).alias("_items"),
        F.sum(r).alias("_rsum"),
        F.count(r).alias("_rcnt"),
        F.count_if(exact).alias("_n"),
        F.sum(F.when(exact, r)).alias("_prsum"),
        F.count(F.when(exact, r)).alias("_prcnt"),
        F.min(period).alias("_first"),
    ]
    if name:
        aggs.append(F.max(name).alias("_name"))
    per = (
        items.where(_not_null(ks))
        .repartition(*[F.col(k) for k in ks])
        .withColumn("_b", bucket)
        .groupBy(*ks, "_b")
        .agg(*aggs)
    )
    w_all = Window.partitionBy(*ks)
    w_ord = Window.partitionBy(*ks).orderBy("_b")
    w_run = w_ord.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strip = F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in item_cols]))
    cols = [
        *ks,
        "_b",
        F.lead("_b").over(w_ord).alias("_next"),
        F.min("_first").over(w_all).alias("first_period"),
        F.flatten(F.collect_list(strip).over(w_run)).alias("items"),
        F.sum("_rsum").over(w_run).alias("rating_sum"),
        F.sum("_rcnt").over(w_run).alias("rating_count"),
        "_n",
        "_prsum",
        "_prcnt",
    ]
    if name:
        cols.append(F.max("_name").over(w_all).alias("name"))
    running = per.select(*cols).where(F.col("_b") <= F.lit(end))
    last = F.least(F.coalesce(F.col("_next") - 1, F.lit(end)), F.lit(end))
    dense = running.select("*", F.explode(F.sequence(F.col("_b"), last)).alias(period))
    here = F.col(period) == F.col("_b")
    out = [
        *ks,
        period,
        "first_period",
        "items",
        F.coalesce(F.col("rating_sum"), F.lit(0.0)).alias("rating_sum"),
        F.col("rating_count"),
        F.when(here, F.col("_n")).otherwise(F.lit(0)).cast("bigint").alias("items_in_period"),
        F.when(here, F.col("_prsum")).alias("period_rating_sum"),
        F.when(here, F.col("_prcnt")).otherwise(F.lit(0)).cast("bigint").alias("period_rating_count"),
        (here & (F.col("_n") > 0)).alias("is_active"),
    ]
    if name:
        out.insert(3, "name")
    return dense.select(*out)


def period_spine(
    items: DataFrame, keys: str | Sequence[str], period: str, start: int, end: int
) -> DataFrame:
    """One row per entity and period from ``max(first period, start)`` to ``end``, with the first period."""
    ks = _keys(keys)
    per = items.where(_not_null(ks)).groupBy(*ks).agg(F.min(period).alias("first_period"))
    first = F.greatest(F.col("first_period"), F.lit(start))
    return per.where(F.col("first_period") <= F.lit(end)).select(
        *ks, F.explode(F.sequence(first, F.lit(end))).alias(period), "first_period"
    )


def cumulative_items(
    items: DataFrame, keys: str | Sequence[str], period: str, item_cols: Sequence[str], start: int, end: int,
    items_col: str = "items",
) -> DataFrame:
    """Per spine row, every item with period up to the row's (earlier ones included), sorted."""
    ks = _keys(keys)
    states = period_states(items, ks, period, item_cols, item_cols[0], start, end)
    return states.select(*ks, period, F.col("items").alias(items_col))


def mark_active(items: DataFrame, keys: str | Sequence[str], period: str, start: int, end: int) -> DataFrame:
    """Per spine row, whether the entity has an item in exactly that period, and how many."""
    ks = _keys(keys)
    states = period_states(items, ks, period, [period], period, start, end)
    return states.select(*ks, period, "is_active", "items_in_period")


def classify_by_average(
    df: DataFrame,
    items_col: str,
    field: str,
    bands: Sequence[tuple[str, float]] = QUALITY_BANDS,
    default: str = QUALITY_DEFAULT,
    out: str = "quality_class",
) -> DataFrame:
    """Class of each row from the unweighted mean of ``field`` over its item array.

    NULL values are ignored and no value gives ``default``; the array is
    folded in place, once, for both sum and count.
    """
    values = F.filter(F.transform(F.col(items_col), lambda x: x[field].cast("double")), lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return df.withColumn(out, classify_mean(total, F.size(values), bands, default))


def cumulative_dimension(
    items: DataFrame,
    keys: str | Sequence[str],
    name: str,
    period: str,
    item_cols: Sequence[str],
    rating: str,
    start: int,
    end: int,
    items_col: str = "films",
    bands: Sequence[tuple[str, float]] = QUALITY_BANDS,
    default: str = QUALITY_DEFAULT,
    missing_name: str = "-",
) -> DataFrame:
    """The cumulative dimension table: name, keys, items so far, period, class, active flag."""
    ks = _keys(keys)
    states = period_states(items, ks, period, item_cols, rating, start, end, name=name)
    return states.select(
        F.coalesce(F.col("name"), F.lit(missing_name)).alias(name),
        *ks,
        F.col("items").alias(items_col),
        period,
        classify_mean(F.col("rating_sum"), F.col("rating_count"), bands, default).alias("quality_class"),
        "is_active",
    )


def class_before(items: DataFrame, keys: str | Sequence[str], period: str, rating: str, start: int) -> DataFrame:
    """For each entity and period with items, its class at the end of the period before.

    ``class_before`` is what :func:`cumulative_dimension` has in that earlier row; NULL
    where it has none, because the entity was new or the row would lie before ``start``.
    Ratings are summed per entity and period first, so no entity's items meet as rows.
    """
    ks = _keys(keys)
    r = F.col(rating).cast("double")
    per = items.where(_not_null(ks)).groupBy(*ks, period).agg(F.sum(r).alias("_sum"), F.count(r).alias("_count"))
    earlier = Window.partitionBy(*ks).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0))
    count = F.sum("_count").over(earlier)
    known = count.isNotNull() & (F.col(period) > F.lit(start))
    return per.select(*ks, period, F.when(known, classify_mean(total, count)).alias("class_before"))


def change_streaks(
    snapshot: DataFrame, keys: str | Sequence[str], period: str, tracked: Sequence[str]
) -> DataFrame:
    """Previous values, a 0/1 change flag and a running streak id per entity and period.

    NULL compares equal to NULL.  The first period of an entity has no
    previous values and ``changed = 0``; ``streak_id`` is the running sum of
    ``changed``, so it starts at 0.
    """
    ks = _keys(keys)
    w = Window.partitionBy(*ks).orderBy(period)
    same = F.lit(True)
    prevs = []
    for c in tracked:
        p = F.lag(c).over(w)
        prevs.append(p.alias(f"prev_{c}"))
        same = same & F.col(c).eqNullSafe(p)
    first = F.lag(period).over(w).isNull()
    changed = F.when(first | same, F.lit(0)).otherwise(F.lit(1))
    flagged = snapshot.select("*", *prevs, changed.alias("changed"))
    run = Window.partitionBy(*ks).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("streak_id", F.sum("changed").over(run).cast("bigint"))


def scd2_backfill(
    snapshot: DataFrame,
    keys: str | Sequence[str],
    period: str,
    tracked: Sequence[str],
    carried: Mapping[str, str],
    as_of: int,
) -> DataFrame:
    """Type-2 history as of ``as_of`` from the yearly snapshots, in one pass.

    One row per entity and streak of unchanged ``tracked`` values, with
    inclusive ``start_date`` and ``end_date``.  ``carried`` maps an output
    column to the snapshot column whose value in the streak's last period it
    takes.  ``current_year`` is ``as_of``.  The window and the streak
    aggregate share one shuffle on the key.
    """
    ks = _keys(keys)
    streaks = change_streaks(snapshot.where(F.col(period) <= F.lit(as_of)), ks, period, tracked)
    aggs = [F.max_by(F.col(src), F.col(period)).alias(out) for out, src in carried.items()]
    aggs += [F.max_by(F.col(c), F.col(period)).alias(c) for c in tracked]
    aggs += [F.min(period).alias("start_date"), F.max(period).alias("end_date")]
    hist = streaks.groupBy(*ks, "streak_id").agg(*aggs)
    return hist.select(
        *ks, *carried.keys(), *tracked, "start_date", "end_date", F.lit(as_of).alias("current_year")
    )


def scd2_increment(
    history: DataFrame,
    snapshot: DataFrame,
    keys: str | Sequence[str],
    period: str,
    tracked: Sequence[str],
    carried: Mapping[str, str],
    as_of: int,
    dense: bool = False,
) -> DataFrame:
    """Advance a type-2 history to ``as_of`` with that period's snapshot rows.

    An entity's latest row (greatest ``start_date``) is extended to
    ``as_of`` when the snapshot's tracked values equal its own (NULL equal
    to NULL) and its carried columns take the snapshot's values; otherwise it
    stays and a new row ``[as_of, as_of]`` follows.  Earlier rows pass
    through, new entities open a row, entities absent from the snapshot keep
    their rows.  Every row is stamped ``current_year = as_of``.

    One window over the union of history and snapshot, partitioned by the
    key: each snapshot row sorts after its entity's latest history row, so
    ``lead``/``lag`` decide extend, close or open without any join.

    ``dense`` says that an entity, once seen, is in every later snapshot.  Then a row
    that ended before the previous period is closed for good: such rows are
    copied without a shuffle, and the work follows the open rows, not the history.
    """
    ks = _keys(keys)
    value_cols = [*carried.keys(), *tracked]
    if dense:
        ended = F.col("end_date") < F.lit(as_of - 1)
        closed = history.where(ended).select(*ks, *value_cols, "start_date", "end_date", F.lit(as_of).alias("current_year"))
        opened = scd2_increment(history.where(~ended), snapshot, keys, period, tracked, carried, as_of)
        return opened.unionByName(closed)
    h = history.select(*ks, *value_cols, "start_date", "end_date", F.lit(0).alias("_src"))
    s = snapshot.where(F.col(period) == F.lit(as_of)).select(
        *ks,
        *[F.col(src).alias(out) for out, src in carried.items()],
        *tracked,
        F.lit(as_of).alias("start_date"),
        F.lit(as_of).alias("end_date"),
        F.lit(1).alias("_src"),
    )
    w = Window.partitionBy(*ks).orderBy("start_date", "_src")
    nxt = F.lead(F.struct("_src", *tracked, *carried.keys())).over(w)
    prv = F.lag(F.struct("_src", *tracked)).over(w)
    marked = h.unionByName(s).select("*", nxt.alias("_n"), prv.alias("_p"))
    same_next = F.lit(True)
    same_prev = F.lit(True)
    for c in tracked:
        same_next = same_next & F.col(c).eqNullSafe(F.col(f"_n.{c}"))
        same_prev = same_prev & F.col(c).eqNullSafe(F.col(f"_p.{c}"))
    nxt_is_snap = F.coalesce(F.col("_n._src") == 1, F.lit(False))
    prv_is_hist = F.coalesce(F.col("_p._src") == 0, F.lit(False))
    marked = marked.select(
        "*",
        ((F.col("_src") == 0) & nxt_is_snap & same_next).alias("_extend"),
        ((F.col("_src") == 1) & prv_is_hist & same_prev).alias("_absorbed"),
        *[F.col(f"_n.{c}").alias(f"_next_{c}") for c in carried],
    )
    kept = marked.where(~F.col("_absorbed"))
    return kept.select(
        *ks,
        *[F.when(F.col("_extend"), F.col(f"_next_{c}")).otherwise(F.col(c)).alias(c) for c in carried],
        *tracked,
        "start_date",
        F.when(F.col("_extend"), F.lit(as_of)).otherwise(F.col("end_date")).alias("end_date"),
        F.lit(as_of).alias("current_year"),
    )


def as_of_lookup(history: DataFrame, period_value: int) -> DataFrame:
    """The history rows in force at ``period_value``: ``start_date <= p <= end_date``."""
    p = F.lit(period_value)
    return history.where((F.col("start_date") <= p) & (F.col("end_date") >= p))


def class_transitions(snapshot: DataFrame, keys: str | Sequence[str], period: str, cls: str) -> DataFrame:
    """Entities moving between classes from one period to the next, counted per pair.

    Only consecutive periods and actual changes are reported; the count is
    a plain aggregate, combined map-side.
    """
    ks = _keys(keys)
    w = Window.partitionBy(*ks).orderBy(period)
    moves = snapshot.select(
        period,
        F.lag(cls).over(w).alias("from_class"),
        F.col(cls).alias("to_class"),
        F.lag(period).over(w).alias("_prev_period"),
    )
    return (
        moves.where(
            (F.col("_prev_period") == F.col(period) - 1)
            & F.col("from_class").isNotNull()
            & F.col("to_class").isNotNull()
            & (F.col("from_class") != F.col("to_class"))
        )
        .groupBy(period, "from_class", "to_class")
        .agg(F.count(F.lit(1)).alias("actors"))
    )


def period_over_period(
    df: DataFrame,
    keys: str | Sequence[str],
    period: str,
    measures: Mapping[str, Column],
    consecutive_only: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each measure next to its value in the preceding period, and the change.

    ``measures`` maps an output name to a column of ``df``.  With
    ``consecutive_only`` the previous value is taken only from period
    ``p - 1``; otherwise from the previous row of the entity.  Columns named
    in ``carry`` are kept as they are.
    """
    ks = _keys(keys)
    w = Window.partitionBy(*ks).orderBy(period)
    base = df.select(*ks, period, *carry, *[c.alias(n) for n, c in measures.items()])
    prev_ok = (F.lag(period).over(w) == F.col(period) - 1) if consecutive_only else F.lit(True)
    cols = [*ks, period, *carry]
    for n in measures:
        prev = F.when(prev_ok, F.lag(n).over(w))
        cols += [F.col(n), prev.alias(f"prev_{n}"), (F.col(n) - prev).alias(f"{n}_change")]
    return base.select(*cols)
