"""Streaming jobs run over the files of a feed folder until they are consumed.

Each job streams the hit feed from ``tables`` (new files become new rows),
writes its tables and checkpoints below ``out_dir`` and returns the result
as written so far.  Rerunning with the same ``out_dir`` resumes from
the checkpoints and only reads files that arrived since.  Files may arrive in any
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.upkeep import read_snapshot, written_partitions
from tidemark.plans.common import empty, out_path
from tidemark.plans.metrics import ARRAY_METRICS
from tidemark.streaming import jobs
from tidemark.streaming.ingest import IngestPaths, ingest_web_events, read_ingested

def web_events_stream_ingest(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the hit feed as a stream; returns the ingested table."""
    paths = IngestPaths(out_path(spark, out_dir, "web_events_stream"))
    ingest_web_events(spark, tables, paths, max_files_per_trigger=max_files_per_trigger)
    return read_ingested(spark, paths.ingested)


def stream_user_daily_hits(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming daily hits per user with two days of grace; returns those of the closed days."""
    root = out_path(spark, out_dir, "stream_user_daily_hits")
    counts = jobs.stream_user_daily_hits(spark, tables, root, max_files_per_trigger=max_files_per_trigger)
    return counts.published(spark).where("on_time_hits > 0").select("user_id", "date", F.col("on_time_hits").alias("hits"))


def stream_late_hit_corrections(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every user's daily hits, on time and late, with closed days corrected as late hits arrive.

    Below ``out_dir``, ``user_days/published`` holds the days that have closed, as they
    stand now, and ``user_days/corrections`` what was added to them after that.  The
    returned rows include days that are still open.
    """
    root = out_path(spark, out_dir, "stream_late_hit_corrections")
    counts = jobs.stream_user_daily_hits(spark, tables, root, max_files_per_trigger=max_files_per_trigger)
    both = F.col("on_time_hits") + F.col("late_hits")
    return counts.so_far(spark).select("user_id", "date", "on_time_hits", "late_hits", both.alias("hits"))


def stream_host_hourly_hits(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming hourly hits per host with one hour of grace; returns the closed hours."""
    root = out_path(spark, out_dir, "stream_host_hourly_hits")
    counts = jobs.stream_host_hourly_hits(spark, tables, root, max_files_per_trigger=max_files_per_trigger)
    hours = counts.published(spark).where("on_time_hits > 0")
    return hours.select("host_name", F.col("start").alias("window_start"), (F.col("start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), F.col("on_time_hits").alias("hits"))


def stream_users_cumulated(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming ``users_cumulated``: every snapshot written as its day closed."""
    root = out_path(spark, out_dir, "stream_users_cumulated")
    jobs.stream_users_cumulated(spark, tables, root, max_files_per_trigger=max_files_per_trigger)
    return jobs.read_users_cumulated(spark, root)


def stream_user_metric_arrays(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming ``array_metrics``: each closed day's on-time hits written at its slot."""
    root = out_path(spark, out_dir, "stream_user_metric_arrays")
    jobs.stream_user_metric_arrays(spark, tables, root, max_files_per_trigger=max_files_per_trigger)
    table = f"{root}/array_metrics"
    if not written_partitions(spark, table, "month_start"):
        return empty(spark, ARRAY_METRICS)
    return read_snapshot(spark, table, ARRAY_METRICS)
