"""Monthly metric-array jobs: user hit arrays, host hit and visitor arrays, roll-ups.

``array_metrics`` holds one row per (user, month, metric) with a slot per
day; ``host_array_metrics`` holds a host's hit and distinct-visitor arrays
side by side.  Both can be built for a whole month in one pass or
maintained by a daily upsert that writes each day's slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DecimalType, DoubleType, StringType, StructField, StructType

from tidemark.functions.dates import DateLike, as_date
from tidemark.operators import metrics
from tidemark.operators.publish import exists
from tidemark.operators.upkeep import assert_unique, mark_partition, read_snapshot, write_snapshot, written_partitions
from tidemark.plans.common import days, feed, out_path, read_partition
from tidemark.plans.hosts import host_daily_metrics

# The month of the metric-array load, its last day, and the day the daily step adds.
MONTH = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
STEP_DAY = dt.date(2023, 1, 4)
# Slots summed by the daily roll-up.
ROLLUP_SLOTS = 4

SITE_HITS = "site_hits"
UNIQUE_VISITORS = "unique_visitors"

ARRAY_METRICS = StructType(
    [
        StructField("user_id", DecimalType(38, 0)),
        StructField("month_start", DateType()),
        StructField("metric_name", StringType()),
        StructField("metric_array", ArrayType(DoubleType())),
    ]
)
ARRAY_KEY = ["user_id", "month_start", "metric_name"]
HOST_ARRAYS = StructType(
    [
        StructField("host_name", StringType()),
        StructField("month_start", DateType()),
        StructField("metric_name_hits", StringType()),
        StructField("metric_array_hit", ArrayType(DoubleType())),
        StructField("metric_name_unique_visitors", StringType()),
        StructField("metric_array_unique_visitors", ArrayType(DoubleType())),
    ]
)
HOST_KEY = ["host_name", "month_start"]
HOST_ARRAY_VALUES = {"metric_array_hit": "site_hits", "metric_array_unique_visitors": "unique_visitors"}


def user_hits(spark: SparkSession, tables: str, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Hits per user and day (NULL users and times ignored)."""
    return metrics.daily_metrics(
        feed(spark, tables, "web_events"), "user_id", "event_time", {"hits": F.count(F.lit(1))}, start, end
    )


def user_daily_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's hits per day, over all days."""
    return user_hits(spark, tables)


def user_arrays(spark: SparkSession, tables: str, end: DateLike = MONTH_END, pad: bool = True) -> DataFrame:
    """User hit arrays of the month through ``end`` (not written)."""
    daily = user_hits(spark, tables, MONTH, end)
    return metrics.metric_array_backfill(daily, "user_id", SITE_HITS, "hits", MONTH, end, pad=pad)


def user_metric_array_backfill(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Build the whole month of user hit arrays, write it as the month's partition and check its key."""
    path = out_path(spark, out_dir, "array_metrics")
    write_snapshot(user_arrays(spark, tables), path, "month_start")
    result = read_partition(spark, path, "month_start", MONTH, ARRAY_METRICS)
    assert_unique(result, ARRAY_KEY, "array_metrics")
    return result


def user_metric_array_step(
    spark: SparkSession, tables: str, out_dir: str | None = None, day: DateLike = STEP_DAY
) -> DataFrame:
    """Upsert one day's hits into the month's user arrays, at the day's slot.

    The month partition is joined once with the day's hits: known users are
    updated, new ones inserted, and rows of other metrics stay.  The result is
    written beside the partition, which it then replaces.
    Rerunning the day rewrites the same slot, so nothing changes.  When the
    table lacks the month, it is first built through the previous day.
    """
    d = as_date(day)
    m0 = d.replace(day=1)
    path = out_path(spark, out_dir, "array_metrics")
    if m0.isoformat() not in written_partitions(spark, path, "month_start") and d > m0:
        write_snapshot(user_arrays(spark, tables, d - dt.timedelta(days=1)), path, "month_start")
    prev = read_partition(spark, path, "month_start", m0, ARRAY_METRICS)
    today = user_hits(spark, tables, d, d)
    rows = metrics.metric_array_step(prev, today, "user_id", SITE_HITS, "hits", d)
    merged = rows.unionByName(prev.where(~F.col("metric_name").eqNullSafe(SITE_HITS)))
    write_snapshot(merged, path, "month_start", rebalance=False)
    result = read_partition(spark, path, "month_start", m0, ARRAY_METRICS)
    assert_unique(result, ARRAY_KEY, "array_metrics")
    return result


def user_metric_array_step_unpadded(spark: SparkSession, tables: str, day: DateLike = STEP_DAY) -> DataFrame:
    """The step with arrays that start on each user's first active day of the month."""
    d = as_date(day)
    prev = user_arrays(spark, tables, d - dt.timedelta(days=1), pad=False)
    today = user_hits(spark, tables, d, d)
    return metrics.metric_array_step(prev, today, "user_id", SITE_HITS, "hits", d, pad=False)


def metric_array_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Arrays per length under the unpadded layout carried through the month."""
    return metrics.array_length_histogram(user_arrays(spark, tables, MONTH_END, pad=False))


def metric_array_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Slot-by-slot sums of the month's user arrays per metric and month."""
    return metrics.sum_metric_arrays(user_arrays(spark, tables), ["metric_name", "month_start"])


def metric_array_to_days(spark: SparkSession, tables: str) -> DataFrame:
    """Each month array back as one row per day."""
    return metrics.metric_array_to_days(user_arrays(spark, tables), ["user_id", "metric_name"])


def metric_array_daily_rollup(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Total site hits per day over the first four slots, after the 2023-01-04 daily step."""
    table = user_metric_array_step(spark, tables, out_dir)
    summed = metrics.sum_metric_arrays(table, ["metric_name", "month_start"], slots=ROLLUP_SLOTS)
    per_day = metrics.metric_array_to_days(summed, ["metric_name"], col="summed_array")
    return per_day.select("metric_name", "date", "value")


def host_layout(df: DataFrame) -> DataFrame:
    """Month arrays of hosts in the columns of ``host_array_metrics``."""
    return df.select(
        "host_name",
        "month_start",
        F.lit(SITE_HITS).alias("metric_name_hits"),
        "metric_array_hit",
        F.lit(UNIQUE_VISITORS).alias("metric_name_unique_visitors"),
        "metric_array_unique_visitors",
    )


def host_metric_arrays_backfill(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Build the month's host hit and visitor arrays in one pass and write the month's partition."""
    path = out_path(spark, out_dir, "host_array_metrics")
    daily = host_daily_metrics(spark, tables, MONTH, MONTH_END)
    arrays = metrics.month_arrays(daily, "host_name", HOST_ARRAY_VALUES, MONTH, MONTH_END)
    write_snapshot(host_layout(arrays), path, "month_start")
    result = read_partition(spark, path, "month_start", MONTH, HOST_ARRAYS)
    assert_unique(result, HOST_KEY, "host_array_metrics")
    return result


def _host_arrays(spark: SparkSession, tables: str, end: dt.date) -> DataFrame:
    daily = host_daily_metrics(spark, tables, MONTH, end)
    return host_layout(metrics.month_arrays(daily, "host_name", HOST_ARRAY_VALUES, MONTH, end))


def host_metric_arrays_step(
    spark: SparkSession, tables: str, out_dir: str | None = None, day: DateLike = STEP_DAY
) -> DataFrame:
    """Upsert one day's host hits and distinct visitors into the month's arrays, at the day's slot.

    Reads the month partition and the day's hits only; hosts idle that day
    get 0 at the slot, new hosts are zero-padded.  The merged month is written
    beside the partition, which it then replaces; rerunning the day rewrites the
    same slot.  When the table lacks the
    month, it is first built through the previous day.
    """
    d = as_date(day)
    m0 = d.replace(day=1)
    path = out_path(spark, out_dir, "host_array_metrics")
    if m0.isoformat() not in written_partitions(spark, path, "month_start") and d > m0:
        write_snapshot(_host_arrays(spark, tables, d - dt.timedelta(days=1)), path, "month_start")
    prev = read_partition(spark, path, "month_start", m0, HOST_ARRAYS)
    today = host_daily_metrics(spark, tables, d, d)
    merged = host_layout(metrics.wide_array_step(prev, today, "host_name", HOST_ARRAY_VALUES, d))
    write_snapshot(merged, path, "month_start", rebalance=False)
    result = read_partition(spark, path, "month_start", m0, HOST_ARRAYS)
    assert_unique(result, HOST_KEY, "host_array_metrics")
    return result


def host_metric_arrays_daily_loop(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    start: DateLike = MONTH,
    end: DateLike = MONTH_END,
    max_days: int | None = None,
) -> DataFrame:
    """Maintain ``host_array_metrics`` with one upsert per day, resumable after a stop.

    Below ``out_dir``: ``host_array_metrics/`` (by month) and ``_loop_log/``,
    where a day's marker is written after its upsert committed.  A restart
    continues with the first day without a marker; a day interrupted between
    its upsert and its marker is simply rerun, which changes nothing.  A month
    lost by a stop while it was being replaced is built again from its first day.
    """
    s, e = as_date(start), as_date(end)
    root = out_path(spark, out_dir, "host_array_metrics_loop")
    path, log = f"{root}/host_array_metrics", f"{root}/_loop_log"
    done = set(written_partitions(spark, log, "day"))
    todo = days(s, e)
    months = written_partitions(spark, path, "month_start")
    while todo and todo[0].isoformat() in done and todo[0].replace(day=1).isoformat() in months:
        todo.pop(0)
    for n, d in enumerate(todo):
        if max_days is not None and n >= max_days:
            break
        m0 = d.replace(day=1)
        prev = read_partition(spark, path, "month_start", m0, HOST_ARRAYS)
        today = host_daily_metrics(spark, tables, d, d)
        # The slot-writing full outer join is the upsert: existing hosts are updated, new ones inserted.
        merged = host_layout(metrics.wide_array_step(prev, today, "host_name", HOST_ARRAY_VALUES, d))
        write_snapshot(merged, path, "month_start", rebalance=False)
        mark_partition(spark, log, "day", d.isoformat())
    result = read_snapshot(spark, path, HOST_ARRAYS) if exists(spark, path) else spark.createDataFrame([], HOST_ARRAYS)
    assert_unique(result, HOST_KEY, "host_array_metrics")
    return result.where((F.col("month_start") >= F.lit(s.replace(day=1))) & (F.col("month_start") <= F.lit(e)))
