"""Host jobs over the web hit feed: ``hosts_cumulated`` and daily host metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DateType, LongType, StringType, StructField, StructType

from tidemark.functions.dates import DateLike, as_date, in_days
from tidemark.operators import activity, alerts, metrics
from tidemark.operators.upkeep import assert_unique, read_snapshot, write_period, write_snapshot, written_partitions
from tidemark.plans.common import feed, out_path, read_partition, run_daily_loop
from tidemark.plans.users import RANGE_END, RANGE_START, STEP_DAY

HOSTS_CUMULATED = StructType(
    [
        StructField("host_name", StringType()),
        StructField("host_activity_datelist", ArrayType(DateType())),
        StructField("date", DateType()),
    ]
)
# Relative standard deviation of the approximate distinct count: 2%, well inside a 10% bound.
APPROX_RSD = 0.02


def _host_hits(spark: SparkSession, tables: str) -> DataFrame:
    return feed(spark, tables, "web_events").withColumnRenamed("host", "host_name")


def host_days(spark: SparkSession, tables: str, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """Distinct (host_name, date) with a hit; anonymous hits count."""
    return activity.daily_active(_host_hits(spark, tables), "host_name", "event_time", start, end)


def host_snapshots(spark: SparkSession, tables: str, end: DateLike = RANGE_END, snapshot_dates=None) -> DataFrame:
    """The ``hosts_cumulated`` rule (newest first) up to ``end`` (not written)."""
    return activity.datelist_backfill(
        activity.activity_days(_host_hits(spark, tables), "host_name", "event_time", RANGE_START, end),
        "host_name",
        end,
        newest_first=True,
        list_col="host_activity_datelist",
        snapshot_dates=snapshot_dates,
    )


def hosts_cumulated_backfill(spark: SparkSession, tables: str, out_dir: str | None = None, snapshot_dates=None) -> DataFrame:
    """Build and write every daily host snapshot, one partition per date, and check its key."""
    path = out_path(spark, out_dir, "hosts_cumulated")
    write_snapshot(host_snapshots(spark, tables, snapshot_dates=snapshot_dates), path, "date")
    written = read_snapshot(spark, path, HOSTS_CUMULATED)
    assert_unique(written, ["host_name", "date"], "hosts_cumulated")
    return written


def hosts_cumulated_step(spark: SparkSession, tables: str, out_dir: str | None = None, day: DateLike = STEP_DAY) -> DataFrame:
    """Advance ``hosts_cumulated`` by one day (newest first) and write today's partition."""
    d = as_date(day)
    y = d - dt.timedelta(days=1)
    path = out_path(spark, out_dir, "hosts_cumulated")
    if y.isoformat() not in written_partitions(spark, path, "date"):
        write_snapshot(host_snapshots(spark, tables, y, [y]), path, "date")
    prev = read_partition(spark, path, "date", y, HOSTS_CUMULATED)
    today = host_days(spark, tables, d, d)
    step = activity.datelist_step(prev, today, "host_name", d, newest_first=True, list_col="host_activity_datelist")
    write_period(step, path, "date", d)
    return read_partition(spark, path, "date", d, HOSTS_CUMULATED)


def host_daily_metrics(spark: SparkSession, tables: str, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Hits and exact distinct visitors per host and day."""
    return metrics.daily_metrics(
        _host_hits(spark, tables),
        "host_name",
        "event_time",
        {"site_hits": F.count(F.lit(1)), "unique_visitors": F.count_distinct("user_id")},
        start,
        end,
    )


def host_daily_unique_visitors_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Hits and HyperLogLog++ distinct visitors per host and day.

    The sketch merges map-side, so no (host, day, user) shuffle is needed,
    and its buffer is fixed-size however many visitors a host has.
    """
    return metrics.daily_metrics(
        _host_hits(spark, tables),
        "host_name",
        "event_time",
        {
            "site_hits": F.count(F.lit(1)),
            "unique_visitors_approx": F.approx_count_distinct("user_id", APPROX_RSD),
        },
    )


def hosts_cumulated_daily_loop(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    start: DateLike = RANGE_START,
    end: DateLike = RANGE_END,
    max_days: int | None = None,
) -> DataFrame:
    """Maintain ``hosts_cumulated`` (newest first) with one step per day, resuming after a stop."""
    path = out_path(spark, out_dir, "hosts_cumulated_loop")

    def step(day: dt.date, prev: DataFrame) -> DataFrame:
        return activity.datelist_step(
            prev, host_days(spark, tables, day, day), "host_name", day, newest_first=True, list_col="host_activity_datelist"
        )

    run_daily_loop(spark, path, as_date(start), as_date(end), step, HOSTS_CUMULATED, max_days)
    written = read_snapshot(spark, path, HOSTS_CUMULATED)
    assert_unique(written, ["host_name", "date"], "hosts_cumulated")
    return written


def host_activity_bitmask(spark: SparkSession, tables: str) -> DataFrame:
    """The 31-day activity mask of each host as of the range's last day.

    Folds the newest-first host list in place; the mask does not depend on
    the list's order.
    """
    snap = host_snapshots(spark, tables, snapshot_dates=[RANGE_END])
    return activity.activity_bitmask(snap, "host_name", "host_activity_datelist", RANGE_END)


def host_daily_metrics_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each host's daily hits and visitors, to reproduce past reports."""
    hits = feed(spark, tables, "web_events").where("host IS NOT NULL AND event_time IS NOT NULL").withColumnRenamed("host", "host_name")
    return metrics.daily_metric_versions(hits, "host_name", "user_id", "event_time", "received_at")


HOST_VISITORS = StructType(
    [StructField("host_name", StringType()), StructField("site_hits", LongType()), StructField("visitors", BinaryType()), StructField("date", DateType())]
)


def store_host_visitors(spark: SparkSession, tables: str, path: str, start: DateLike | None = None, end: DateLike | None = None) -> None:
    """Write one visitor summary per host and day to ``path``; days that are there are replaced."""
    hits = _host_hits(spark, tables).where(in_days("event_time", start, end))
    write_snapshot(metrics.visitor_summaries(hits, "host_name", "user_id", "event_time"), path, "date")


def host_period_visitors(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Weekly and monthly distinct visitors per host, merged from stored daily summaries.

    Summaries that are already in ``out_dir`` are used as they are; run
    :func:`store_host_visitors` for days that got new hits.
    """
    path = out_path(spark, out_dir, "host_visitors")
    if not written_partitions(spark, path, "date"):
        store_host_visitors(spark, tables, path)
    return metrics.merge_summaries(read_snapshot(spark, path, HOST_VISITORS), "host_name")


def host_traffic_alerts(spark: SparkSession, tables: str, start: DateLike = "2023-01-01", end: DateLike = "2023-02-28") -> DataFrame:
    """Days on which a host had far more or fewer hits than on the 28 days before."""
    hits = _host_hits(spark, tables)
    daily = metrics.daily_metrics(hits, "host_name", "event_time", {"site_hits": F.count(F.lit(1))}, start, end)
    found = alerts.unusual_days(daily, "host_name", "site_hits", as_date(end))
    return found.withColumnsRenamed({"usual": "usual_hits", "spread": "usual_spread"})
