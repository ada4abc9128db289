"""User activity jobs over the web hit feed: ``users_cumulated`` and its masks.

``users_cumulated`` is the daily date-list snapshot: per user and date, the
distinct days the user was active so far.  The backfill builds a whole range
in one pass; the step and the daily loop are the incremental form a
scheduler runs.  The masks encode the last 31 days of a snapshot in 32 bits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DateType, DecimalType, StructField, StructType

from tidemark.functions.bits import bit_pattern
from tidemark.functions.dates import DateLike, as_date
from tidemark.operators import activity, engagement, returning
from tidemark.operators.upkeep import assert_unique, read_snapshot, write_period, write_snapshot, written_partitions
from tidemark.plans.common import feed, out_path, read_partition, run_daily_loop

# The date-list range of the January 2023 load: the last day of 2022 through January 31.
RANGE_START = dt.date(2022, 12, 31)
RANGE_END = dt.date(2023, 1, 31)
# The day the incremental examples advance to.
STEP_DAY = dt.date(2023, 1, 15)
# The 32-bit day pattern used to select days from the 31-day mask (leftmost digit = today).
DAY_PATTERN = "01100000000000100001010000110000"

USERS_CUMULATED = StructType(
    [
        StructField("user_id", DecimalType(38, 0)),
        StructField("dates_active", ArrayType(DateType())),
        StructField("date", DateType()),
    ]
)


def active_days(spark: SparkSession, tables: str, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """Distinct (user_id, date) with a hit; NULL users and times ignored."""
    return activity.daily_active(feed(spark, tables, "web_events"), "user_id", "event_time", start, end)


def user_daily_active(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users active on each day of the date-list range."""
    return active_days(spark, tables, RANGE_START, RANGE_END)


def users_cumulated_snapshots(
    spark: SparkSession,
    tables: str,
    start: DateLike = RANGE_START,
    end: DateLike = RANGE_END,
    snapshot_dates=None,
    newest_first: bool = False,
) -> DataFrame:
    """The ``users_cumulated`` rule over ``[start, end]`` as a DataFrame (not written)."""
    daily = activity.activity_days(feed(spark, tables, "web_events"), "user_id", "event_time", start, end)
    return activity.datelist_backfill(
        daily, "user_id", end, newest_first=newest_first, snapshot_dates=snapshot_dates
    )


def users_cumulated_backfill(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    start: DateLike = RANGE_START,
    end: DateLike = RANGE_END,
    snapshot_dates=None,
) -> DataFrame:
    """Build and write every daily ``users_cumulated`` snapshot, one partition per date.

    ``snapshot_dates`` rebuilds only those dates; dynamic partition
    overwrite then replaces just their partitions.
    """
    path = out_path(spark, out_dir, "users_cumulated")
    write_snapshot(users_cumulated_snapshots(spark, tables, start, end, snapshot_dates), path, "date")
    written = read_snapshot(spark, path, USERS_CUMULATED)
    check_users_cumulated(written)
    return written


def _users_step(
    spark: SparkSession, tables: str, path: str, day: dt.date, newest_first: bool, start: dt.date
) -> None:
    prev = read_partition(spark, path, "date", day - dt.timedelta(days=1), USERS_CUMULATED)
    today = active_days(spark, tables, max(day, start), day)
    snap = activity.datelist_step(prev, today, "user_id", day, newest_first=newest_first)
    write_period(snap, path, "date", day)


def _ensure_state(
    spark: SparkSession, tables: str, path: str, day: dt.date, start: dt.date, newest_first: bool
) -> None:
    """Make sure the snapshot of ``day`` exists, building it by the backfill rule if not."""
    if day.isoformat() not in written_partitions(spark, path, "date"):
        snap = users_cumulated_snapshots(spark, tables, start, day, [day], newest_first)
        write_snapshot(snap, path, "date")


def users_cumulated_step(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    day: DateLike = STEP_DAY,
    newest_first: bool = False,
    start: DateLike = RANGE_START,
) -> DataFrame:
    """Advance ``users_cumulated`` by one day and return the new partition.

    Reads only yesterday's partition and today's hits and writes today's
    partition; rerunning the day rewrites the same partition.  When the
    table at ``out_dir`` has no snapshot for yesterday, it is first built by
    the backfill rule.
    """
    d, s = as_date(day), as_date(start)
    path = out_path(spark, out_dir, "users_cumulated_newest_first" if newest_first else "users_cumulated")
    _ensure_state(spark, tables, path, d - dt.timedelta(days=1), s, newest_first)
    _users_step(spark, tables, path, d, newest_first, s)
    return read_partition(spark, path, "date", d, USERS_CUMULATED)


def users_cumulated_step_newest_first(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The daily step with date lists kept newest first."""
    return users_cumulated_step(spark, tables, out_dir, newest_first=True)


def users_cumulated_daily_loop(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    start: DateLike = RANGE_START,
    end: DateLike = RANGE_END,
    max_days: int | None = None,
) -> DataFrame:
    """Run the daily step for each day of the range in order, resuming after a stop.

    Each day reads the previous day's written partition, so the lineage of
    a day never reaches back past yesterday.  On restart the loop continues
    after the last day whose partition was committed (the first day starts
    from an empty state).  ``max_days`` stops after that many days, as a
    scheduler window would.
    """
    s, e = as_date(start), as_date(end)
    path = out_path(spark, out_dir, "users_cumulated_loop")

    def step(day: dt.date, prev: DataFrame) -> DataFrame:
        return activity.datelist_step(prev, active_days(spark, tables, day, day), "user_id", day)

    run_daily_loop(spark, path, s, e, step, USERS_CUMULATED, max_days)
    return read_snapshot(spark, path, USERS_CUMULATED)


def _last_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return users_cumulated_snapshots(spark, tables, RANGE_START, RANGE_END, [RANGE_END])


def user_activity_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """One row per user and day of the 31-day window with that day's bit weight."""
    return activity.activity_calendar(_last_snapshot(spark, tables), "user_id", "dates_active", RANGE_END)


def user_activity_bitmask(spark: SparkSession, tables: str) -> DataFrame:
    """The 31-day activity mask of each user as of the range's last day."""
    return activity.activity_bitmask(_last_snapshot(spark, tables), "user_id", "dates_active", RANGE_END)


def user_activity_bitmask_legacy(spark: SparkSession, tables: str) -> DataFrame:
    """The mask with weights ``2^(32 - age)`` cut to 32 bits (the last day is lost)."""
    return activity.activity_bitmask(
        _last_snapshot(spark, tables), "user_id", "dates_active", RANGE_END, layout="legacy"
    )


def user_active_in_pattern(spark: SparkSession, tables: str, pattern: str = DAY_PATTERN) -> DataFrame:
    """Users active on any day the day pattern selects."""
    return activity.active_in_pattern(user_activity_bitmask(spark, tables), "user_id", bit_pattern(pattern))


def active_user_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily, weekly and 28-day active users for every day with activity."""
    daily = active_days(spark, tables, None, None)
    return engagement.rolling_active_counts(daily, "user_id")


def user_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each first-seen week's users active again N weeks later."""
    daily = active_days(spark, tables, None, None)
    return engagement.cohort_retention(daily, "user_id", grain="week")


def check_users_cumulated(df: DataFrame) -> None:
    """The snapshot key (user_id, date) holds."""
    assert_unique(df, ["user_id", "date"], "users_cumulated")


__all__ = [
    "active_user_counts",
    "user_active_in_pattern",
    "user_activity_bitmask",
    "user_activity_bitmask_legacy",
    "user_activity_calendar",
    "user_cohort_retention",
    "user_daily_active",
    "users_cumulated_backfill",
    "users_cumulated_daily_loop",
    "users_cumulated_step",
    "users_cumulated_step_newest_first",
]



def user_growth_accounting(spark: SparkSession, tables: str) -> DataFrame:
    """Each user on each day since the first active one: new, retained, resurrected, churned or stale."""
    return engagement.growth_states(users_cumulated_snapshots(spark, tables), "user_id")


def user_return_forecast(spark: SparkSession, tables: str, week: DateLike = "2023-02-22") -> DataFrame:
    """The chance that each user known before ``week`` comes back in the seven days from there."""
    return returning.return_probability(feed(spark, tables, "web_events"), "user_id", "event_time", as_date(week))
