"""Streaming counts of the hit feed that are published when a day or hour closes, and tables built on them.

Files may come in any order, and a stream may stop and restart anywhere: each hit counts
exactly once, as on time or as late (see :mod:`tidemark.streaming.closing`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField

from tidemark.functions.dates import day_of
from tidemark.operators import activity, metrics
from tidemark.operators.upkeep import read_snapshot, write_period, write_snapshot, written_partitions
from tidemark.plans.common import empty, read_partition
from tidemark.plans.metrics import ARRAY_METRICS, SITE_HITS
from tidemark.plans.users import USERS_CUMULATED
from tidemark.sources.streams import read_table_stream
from tidemark.streaming.closing import PeriodCounts

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


def user_days(root: str, disorder: dt.timedelta = HOUR) -> PeriodCounts:
    """Hits per user and day; on time when received before 00:00 of the third day after the day."""
    return PeriodCounts(f"{root}/user_days", [StructField("user_id", DecimalType(38, 0))], DAY, 3 * DAY, disorder)


def host_hours(root: str, disorder: dt.timedelta = HOUR / 6) -> PeriodCounts:
    """Hits per host and hour; on time when received within an hour of the hour's end."""
    return PeriodCounts(f"{root}/host_hours", [StructField("host_name", StringType())], HOUR, 2 * HOUR, disorder)


def _consume(raw: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int, dt.datetime | None], None]) -> None:
    """Give every micro-batch of the files present to ``handle``, with the time its newest row was received."""
    def run(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id, batch.agg(F.max("received_at")).first()[0])

    (
        raw.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _user_hits(batch: DataFrame) -> DataFrame:
    known = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    return batch.where(known).withColumn("start", day_of("event_time").cast("timestamp_ntz"))


def stream_user_daily_hits(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> PeriodCounts:
    """Daily hits per user, published as each day closes; late hits also go to ``root/late``, by batch."""
    counts = user_days(root)

    def handle(batch: DataFrame, batch_id: int, latest: dt.datetime | None) -> None:
        hits = _user_hits(batch)
        write_period(hits.where(~counts.on_time()).drop("start"), f"{root}/late", "batch", batch_id)
        counts.add(hits, batch_id, latest)

    _consume(read_table_stream(spark, source, "web_events", file_glob, max_files_per_trigger), f"{root}/_checkpoints/daily_hits", handle)
    return counts


def stream_host_hourly_hits(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> PeriodCounts:
    """Hourly hits per host, published as each hour closes."""
    counts = host_hours(root)

    def handle(batch: DataFrame, batch_id: int, latest: dt.datetime | None) -> None:
        hits = batch.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())
        hits = hits.select(F.col("host").alias("host_name"), F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("start"), "received_at")
        counts.add(hits, batch_id, latest)

    _consume(read_table_stream(spark, source, "web_events", file_glob, max_files_per_trigger), f"{root}/_checkpoints/hourly_hits", handle)
    return counts


def _on_time_days(spark: SparkSession, counts: PeriodCounts, days: list[dt.date] | None = None) -> DataFrame:
    return counts.published(spark, days).where("on_time_hits > 0").select("user_id", "date", F.col("on_time_hits").alias("hits"))


def _advance_days(spark: SparkSession, table: str, counts: PeriodCounts, changed: list[dt.date]) -> None:
    """Write the snapshots from the first changed day to the last day with activity, in one job.

    The span is seeded with the snapshot of the day before it; days closed without
    any activity are carried forward too.  Days that close in order add only their
    own snapshots; a correction also renews the later ones.
    """
    active = _on_time_days(spark, counts)
    last = active.agg(F.max("date")).first()[0]
    earlier = [d for v in written_partitions(spark, table, "date") if (d := dt.date.fromisoformat(v)) < min(changed)]
    first = earlier[-1] + DAY if earlier else min(changed)
    if last is None or last < first:
        return
    prev = read_partition(spark, table, "date", first - DAY, USERS_CUMULATED)
    write_snapshot(activity.datelist_extend(prev, active, "user_id", first, last), table, "date")


def stream_users_cumulated(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Write each day's ``users_cumulated`` snapshot to ``root/users_cumulated`` once the day closes."""
    counts, table = user_days(root), f"{root}/users_cumulated"

    def handle(batch: DataFrame, batch_id: int, latest: dt.datetime | None) -> None:
        changed = counts.add(_user_hits(batch), batch_id, latest)
        if changed:
            _advance_days(batch.sparkSession, table, counts, changed)

    _consume(read_table_stream(spark, source, "web_events", file_glob, max_files_per_trigger), f"{root}/_checkpoints/users_cumulated", handle)


def read_users_cumulated(spark: SparkSession, root: str) -> DataFrame:
    table = f"{root}/users_cumulated"
    return read_snapshot(spark, table, USERS_CUMULATED) if written_partitions(spark, table, "date") else empty(
        spark, USERS_CUMULATED
    )


def _write_slots(spark: SparkSession, table: str, counts: PeriodCounts, changed: list[dt.date]) -> None:
    """Write the changed days' hits into their slots, one job per month touched.

    Each month is padded to its last day with activity, or to its end if a later
    month has any; so the month before the changed ones may have to grow.
    """
    last = _on_time_days(spark, counts).agg(F.max("date")).first()[0]
    months = {d.replace(day=1) for d in changed}
    earlier = [v for v in written_partitions(spark, table, "month_start") if v < min(months).isoformat()]
    for month in sorted(months | {dt.date.fromisoformat(v) for v in earlier[-1:]}):
        end = (month + 31 * DAY).replace(day=1) - DAY
        if last is None or last < month:
            continue
        prev = read_partition(spark, table, "month_start", month, ARRAY_METRICS)
        daily = _on_time_days(spark, counts, [d for d in changed if month <= d <= end])
        merged = metrics.merge_days_into_arrays(prev, daily, "user_id", SITE_HITS, "hits", month, min(last, end))
        write_snapshot(merged, table, "month_start", rebalance=False)


def stream_user_metric_arrays(
    spark: SparkSession, source: str, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """As each day closes, write its on-time hits into each user's month array in ``root/array_metrics``."""
    counts, table = user_days(root), f"{root}/array_metrics"

    def handle(batch: DataFrame, batch_id: int, latest: dt.datetime | None) -> None:
        changed = counts.add(_user_hits(batch), batch_id, latest)
        if changed:
            _write_slots(batch.sparkSession, table, counts, changed)

    _consume(read_table_stream(spark, source, "web_events", file_glob, max_files_per_trigger), f"{root}/_checkpoints/array_metrics", handle)
