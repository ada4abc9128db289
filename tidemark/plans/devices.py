"""Per-browser activity jobs: ``user_devices_cumulated`` and its masks.

Hits are joined to every browser their device is registered with; the
snapshot maps each browser a user used to its active dates so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DecimalType, MapType, StringType, StructField, StructType

from tidemark.functions.dates import DateLike, as_date, day_of
from tidemark.operators import activity
from tidemark.operators.components import components, stored
from tidemark.operators.upkeep import assert_unique, read_snapshot, write_period, write_snapshot, written_partitions
from tidemark.plans.common import feed, out_path, read_partition, run_daily_loop
from tidemark.plans.users import RANGE_END, RANGE_START, STEP_DAY

USER_DEVICES = StructType(
    [
        StructField("user_id", DecimalType(38, 0)),
        StructField("device_activity_datelist", MapType(StringType(), ArrayType(DateType()))),
        StructField("date", DateType()),
    ]
)


def browser_days(spark: SparkSession, tables: str, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """Distinct (user_id, browser_type, date) from hits joined to every browser of their device."""
    return activity.daily_subkey_activity(
        feed(spark, tables, "web_events"),
        feed(spark, tables, "devices"),
        "user_id",
        "device_id",
        "browser_type",
        "event_time",
        start,
        end,
    )


def user_device_daily_map(spark: SparkSession, tables: str) -> DataFrame:
    """Per user and day, each browser used that day mapped to ``[day]``."""
    return activity.daily_activity_map(browser_days(spark, tables, RANGE_START, RANGE_END), "user_id", "browser_type")


def device_snapshots(
    spark: SparkSession, tables: str, start: DateLike = RANGE_START, end: DateLike = RANGE_END, snapshot_dates=None
) -> DataFrame:
    """The ``user_devices_cumulated`` rule over ``[start, end]`` (not written)."""
    return activity.activity_map_backfill(
        browser_days(spark, tables, start, end), "user_id", "browser_type", end, snapshot_dates=snapshot_dates
    )


def user_devices_cumulated_backfill(
    spark: SparkSession, tables: str, out_dir: str | None = None, snapshot_dates=None
) -> DataFrame:
    """Build and write every daily device snapshot, one partition per date."""
    path = out_path(spark, out_dir, "user_devices_cumulated")
    write_snapshot(device_snapshots(spark, tables, snapshot_dates=snapshot_dates), path, "date")
    written = read_snapshot(spark, path, USER_DEVICES)
    assert_unique(written, ["user_id", "date"], "user_devices_cumulated")
    return written


def _first_day_state(spark: SparkSession, tables: str, day: dt.date) -> DataFrame:
    """Per user, each browser used up to ``day`` mapped to ``[its first active day]``."""
    snap = device_snapshots(spark, tables, RANGE_START, day, [day])
    return snap.select(
        "user_id",
        F.transform_values("device_activity_datelist", lambda k, v: F.slice(v, 1, 1)).alias("device_activity_datelist"),
        "date",
    )


def user_devices_cumulated_step(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    day: DateLike = STEP_DAY,
    merge: str = "union",
) -> DataFrame:
    """Merge one day's browser activity into yesterday's snapshot and write today's partition.

    Reads only yesterday's partition and the day's hits.  When the table at
    ``out_dir`` lacks yesterday's snapshot it is first built by the rule of
    the chosen merge.
    """
    d = as_date(day)
    y = d - dt.timedelta(days=1)
    path = out_path(spark, out_dir, f"user_devices_cumulated_{merge}")
    if y.isoformat() not in written_partitions(spark, path, "date"):
        state = device_snapshots(spark, tables, RANGE_START, y, [y]) if merge == "union" else _first_day_state(spark, tables, y)
        write_snapshot(state, path, "date")
    prev = read_partition(spark, path, "date", y, USER_DEVICES)
    today = activity.daily_activity_map(browser_days(spark, tables, d, d), "user_id", "browser_type")
    write_period(activity.activity_map_step(prev, today, "user_id", d, merge=merge), path, "date", d)
    written = read_partition(spark, path, "date", d, USER_DEVICES)
    assert_unique(written, "user_id", "user_devices_cumulated")
    return written


def user_devices_cumulated_step_keep_first(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The daily device step with the shallow merge: a browser keeps its first date only."""
    return user_devices_cumulated_step(spark, tables, out_dir, merge="keep_first")


def user_device_datelist_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The last snapshot of the range as one row per user and browser."""
    snap = device_snapshots(spark, tables, snapshot_dates=[RANGE_END])
    rows = activity.explode_activity_map(snap)
    return rows.select("user_id", "date", "browser_type", "dates_active")


def user_device_bitmask(spark: SparkSession, tables: str) -> DataFrame:
    """The 31-day activity mask of each user and browser; all-zero masks dropped."""
    return activity.keyed_activity_bitmask(
        user_device_datelist_rows(spark, tables), "user_id", "browser_type", "dates_active", RANGE_END
    )


def browser_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Hits and distinct users per browser type and day across all devices.

    A hit counts for every distinct browser_type its device is registered
    with, and for NULL when the device is NULL, unknown or has none.
    Hits are first reduced to counts per (device, day, user), so the join
    to devices sees one row per visitor and device and day.
    """
    events = feed(spark, tables, "web_events").where(F.col("event_time").isNotNull())
    per_device = events.groupBy("device_id", day_of("event_time").alias("date"), "user_id").agg(
        F.count(F.lit(1)).alias("_hits")
    )
    browsers = feed(spark, tables, "devices").select("device_id", "browser_type").where("browser_type IS NOT NULL").distinct()
    joined = per_device.join(browsers, "device_id", "left")
    return joined.groupBy("date", "browser_type").agg(
        F.sum("_hits").cast("bigint").alias("hits"), F.count_distinct("user_id").alias("users")
    )


def devices_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Device ids registered more than once, and whether the registrations disagree."""
    devices = feed(spark, tables, "devices")
    whole_row = F.struct(*[F.col(c) for c in devices.columns])
    agg = devices.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("registrations"), F.count_distinct(whole_row).alias("distinct_rows")
    )
    return agg.where(F.col("registrations") > 1).select(
        "device_id", "registrations", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def user_devices_cumulated_daily_loop(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    start: DateLike = RANGE_START,
    end: DateLike = RANGE_END,
    max_days: int | None = None,
) -> DataFrame:
    """Maintain ``user_devices_cumulated`` with one merge step per day, resuming after a stop.

    Each day merges that day's browser map into the previous day's written
    snapshot; the written snapshots equal the backfill.
    """
    path = out_path(spark, out_dir, "user_devices_cumulated_loop")

    def step(day: dt.date, prev: DataFrame) -> DataFrame:
        today = activity.daily_activity_map(browser_days(spark, tables, day, day), "user_id", "browser_type")
        return activity.activity_map_step(prev, today, "user_id", day)

    run_daily_loop(spark, path, as_date(start), as_date(end), step, USER_DEVICES, max_days)
    return read_snapshot(spark, path, USER_DEVICES)


def user_device_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Users who share devices, directly or through other users, as groups named by their smallest user id.

    Each device links its users to the smallest of them, so a device with many
    users adds one link for each, not one for each pair.
    """
    hits = feed(spark, tables, "web_events").where("user_id IS NOT NULL").select("user_id", "device_id").distinct()
    hits = stored(hits, "user_devices")
    devices = hits.where("device_id IS NOT NULL")
    lowest = devices.groupBy("device_id").agg(F.min("user_id").alias("root"))
    roots = components(devices.join(lowest, "device_id").select(F.col("user_id").alias("id"), "root"))
    roots = roots.select(F.col("id").alias("user_id"), "root")
    users = hits.select("user_id").distinct().join(roots, "user_id", "left")
    users = users.select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    # A device's users are all in one group, so it counts where its smallest user is.
    owned = lowest.groupBy(F.col("root").alias("user_id")).agg(F.count(F.lit(1)).alias("devices"))
    sizes = users.join(owned, "user_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_users"), F.coalesce(F.sum("devices"), F.lit(0)).alias("group_devices")
    )
    return users.join(sizes, "group_id").select("user_id", "group_id", "group_users", "group_devices")
