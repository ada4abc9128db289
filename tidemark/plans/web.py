"""Quality jobs over the raw hit feed: repeated deliveries, late days, rule violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import day_of, next_midnight
from tidemark.operators.facts import equal_rows_together
from tidemark.operators.upkeep import read_snapshot, write_snapshot
from tidemark.plans.common import feed, out_path
from tidemark.sources.tables import SCHEMAS


def web_events_dedup(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the hit feed without repeated deliveries, partitioned by event date.

    Rows are repeats when all seven columns are equal (NULL equal to NULL).
    One shuffle by time serves both the comparison and the layout by date.
    A rerun replaces the whole table.  Hits without an event time land in the NULL date partition.
    """
    path = out_path(spark, out_dir, "web_events_clean")
    hits = equal_rows_together(feed(spark, tables, "web_events"), "event_time", "received_at", "url")
    write_snapshot(hits.distinct().withColumn("event_date", day_of("event_time")), path, "event_date", rebalance=False, whole=True)
    return read_snapshot(spark, path, SCHEMAS["web_events"])


def late_arrival_days(spark: SparkSession, tables: str) -> DataFrame:
    """Event days that received hits after they ended, with the worst delay.

    One aggregate per event day; a day with late hits must have its daily
    loads rerun.
    """
    hits = feed(spark, tables, "web_events").where(F.col("event_time").isNotNull())
    day = day_of("event_time")
    late = F.col("received_at") >= next_midnight(day)
    delay = F.timestamp_diff("SECOND", next_midnight(day), F.col("received_at"))
    agg = hits.groupBy(day.alias("date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(late).alias("late_hits"),
        F.max(F.when(late, delay)).alias("max_delay_seconds"),
    )
    return agg.select("date", "hits", "late_hits", "max_delay_seconds", (F.col("late_hits") > 0).alias("needs_rerun"))


def web_events_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the hit feed breaking each of seven quality rules: ``rule`` and ``violations``.

    A repeated row counts as often as it surpasses its first delivery.  Row
    rules take one scan.  For unregistered devices the hits are counted per
    device first, so a busy device is one row in the join.
    """
    hits = feed(spark, tables, "web_events")
    rules = {
        "event_time_null": F.col("event_time").isNull(),
        "host_null": F.col("host").isNull(),
        "user_id_null": F.col("user_id").isNull(),
        "device_id_null": F.col("device_id").isNull(),
        "received_before_event": F.col("received_at") < F.col("event_time"),
    }
    counts = hits.agg(*[F.count_if(broken).alias(name) for name, broken in rules.items()])
    by_row = counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in rules])))
    per_device = hits.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count(F.lit(1)).alias("hits"))
    unknown = per_device.join(feed(spark, tables, "devices").select("device_id"), "device_id", "left_anti")
    copies = equal_rows_together(hits).groupBy(*hits.columns).agg((F.count(F.lit(1)) - 1).alias("hits"))
    total = F.coalesce(F.sum("hits"), F.lit(0)).alias("violations")
    return by_row.unionByName(unknown.agg(total).withColumn("rule", F.lit("device_unregistered"))).unionByName(
        copies.agg(total).withColumn("rule", F.lit("repeated_row"))
    )
