"""Loading the whole warehouse, and keeping its activity tables right when hits arrive late."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import activity, metrics
from tidemark.operators.upkeep import load_checked, mark_partition, renew_partitions, write_snapshot, written_partitions
from tidemark.plans import actors, devices, games, graph, hosts, users
from tidemark.plans import metrics as arrays
from tidemark.plans.common import feed, out_path


@dataclass(frozen=True)
class Table:
    """A declared table: columns and types, key, and the column it is partitioned by."""

    schema: StructType
    key: list[str]
    partition: str


TABLES = {
    "actors": Table(actors.ACTORS, ["actorid", "year"], "year"),
    "actors_history_scd": Table(actors.ACTORS_HISTORY, ["actorid", "start_date"], "current_year"),
    "fct_game_details": Table(games.GAME_FACT, games.FACT_KEY, "dim_season"),
    "users_cumulated": Table(users.USERS_CUMULATED, ["user_id", "date"], "date"),
    "user_devices_cumulated": Table(devices.USER_DEVICES, ["user_id", "date"], "date"),
    "hosts_cumulated": Table(hosts.HOSTS_CUMULATED, ["host_name", "date"], "date"),
    "array_metrics": Table(arrays.ARRAY_METRICS, arrays.ARRAY_KEY, "month_start"),
    "host_array_metrics": Table(arrays.HOST_ARRAYS, arrays.HOST_KEY, "month_start"),
    "vertices": Table(graph.VERTICES, graph.VERTEX_KEY, "type"),
    "edges": Table(graph.EDGES, graph.EDGE_KEY, "edge_type"),
}


def warehouse_load(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Build every declared table from the raw feeds, check its key, publish it, and report on each.

    Each table is brought to its declared columns and types and written beside its
    published version, which it replaces whole if no key stands on more than one
    row.  Otherwise the earlier version stays, and the other tables go on.
    Returns ``table_name``, ``rows``, ``repeated_keys`` and ``published``.
    """
    root = out_path(spark, out_dir, "warehouse")
    vertices, edges = graph.graph_tables(spark, tables)
    built = {
        "actors": actors.actors_dimension(spark, tables),
        "actors_history_scd": actors.actors_history(spark, tables, actors.HISTORY_YEAR),
        "fct_game_details": games.game_fact_rows(spark, tables),
        **{name: rows(None) for name, rows in activity_tables(feed(spark, tables, "web_events"), feed(spark, tables, "devices")).items()},
        "vertices": vertices,
        "edges": edges,
    }
    report = []
    for name, table in TABLES.items():
        rows, repeated = load_checked(built[name], f"{root}/{name}", table.schema, table.key, table.partition)
        report.append((name, rows, repeated, repeated == 0))
    return spark.createDataFrame(report, "table_name string, rows long, repeated_keys long, published boolean")


def activity_tables(hits: DataFrame, registered: DataFrame) -> dict[str, Callable[[list[dt.date] | None], DataFrame]]:
    """The five activity tables over the hits; each takes the partitions to build, or None for all."""
    start, end, month = users.RANGE_START, users.RANGE_END, arrays.MONTH
    sites = hits.withColumnRenamed("host", "host_name")

    def host_arrays(_: list[dt.date] | None) -> DataFrame:
        values = {"site_hits": F.count(F.lit(1)), "unique_visitors": F.count_distinct("user_id")}
        daily = metrics.daily_metrics(sites, "host_name", "event_time", values, month, arrays.MONTH_END)
        return arrays.host_layout(metrics.month_arrays(daily, "host_name", arrays.HOST_ARRAY_VALUES, month, arrays.MONTH_END))

    def user_arrays(_: list[dt.date] | None) -> DataFrame:
        daily = metrics.daily_metrics(hits, "user_id", "event_time", {"hits": F.count(F.lit(1))}, month, arrays.MONTH_END)
        return metrics.metric_array_backfill(daily, "user_id", arrays.SITE_HITS, "hits", month, arrays.MONTH_END)

    return {
        "users_cumulated": lambda dates: activity.datelist_backfill(
            activity.activity_days(hits, "user_id", "event_time", start, end), "user_id", end, snapshot_dates=dates
        ),
        "user_devices_cumulated": lambda dates: activity.activity_map_backfill(
            activity.daily_subkey_activity(hits, registered, "user_id", "device_id", "browser_type", "event_time", start, end),
            "user_id", "browser_type", end, snapshot_dates=dates,
        ),
        "hosts_cumulated": lambda dates: activity.datelist_backfill(
            activity.activity_days(sites, "host_name", "event_time", start, end), "host_name", end,
            newest_first=True, list_col="host_activity_datelist", snapshot_dates=dates,
        ),
        "array_metrics": user_arrays,
        "host_array_metrics": host_arrays,
    }


def _first_new_days(hits: DataFrame, late: DataFrame, registered: DataFrame) -> dict[str, dt.date | None]:
    """For each date-list table the first day on which late hits show someone active who was not known to be."""
    span = late.agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")).first()
    if span["first"] is None:
        return {}
    start, end = max(users.RANGE_START, span["first"].date()), min(users.RANGE_END, span["last"].date())
    days = {
        "users_cumulated": lambda rows: activity.daily_active(rows, "user_id", "event_time", start, end),
        "user_devices_cumulated": lambda rows: activity.daily_subkey_activity(
            rows, registered, "user_id", "device_id", "browser_type", "event_time", start, end
        ),
        "hosts_cumulated": lambda rows: activity.daily_active(rows, "host", "event_time", start, end),
    }
    return {name: pairs(late).subtract(pairs(hits)).agg(F.min("date")).first()[0] for name, pairs in days.items()}


def late_hits_repair(spark: SparkSession, tables: str, out_dir: str | None = None, cutoff: dt.datetime = dt.datetime(2023, 2, 1)) -> DataFrame:
    """Bring the activity tables up to date with hits that arrived after they were built.

    The tables are first built from the hits received before ``cutoff``, if they are
    not there yet.  A late hit that shows someone active on a new day changes that
    day's snapshot and all later ones; any late hit changes its month's metrics.
    Only those partitions are built again, and then equal a full backfill.

    Returns a row per table and partition that changed: ``rows`` after the repair,
    ``added_rows`` and ``changed_rows``.  How far hits have been taken in is recorded
    in ``received/``, so running it again changes nothing until more arrive.
    """
    root = out_path(spark, out_dir, "activity_tables")
    hits, registered = feed(spark, tables, "web_events"), feed(spark, tables, "devices")
    log, epoch = f"{root}/received", dt.datetime(1970, 1, 1)
    micros = lambda moment: (moment - epoch) // dt.timedelta(microseconds=1)
    taken = [int(v) for v in written_partitions(spark, log, "before")]
    if not taken:
        for name, rows in activity_tables(hits.where(F.col("received_at") < F.lit(cutoff)), registered).items():
            write_snapshot(rows(None), f"{root}/{name}", TABLES[name].partition, whole=True)
        taken = [micros(cutoff)]
        mark_partition(spark, log, "before", str(taken[0]))
    since = F.lit(epoch + dt.timedelta(microseconds=max(taken)))
    late = hits.where(F.col("received_at") >= since)
    first_days = _first_new_days(hits.where(F.col("received_at") < since), late, registered)
    in_month = late.where((F.col("event_time") >= F.lit(arrays.MONTH)) & (F.col("event_time") < F.lit(arrays.MONTH_END + dt.timedelta(days=1))))
    counted = in_month.agg(F.count("user_id").alias("array_metrics"), F.count("host").alias("host_array_metrics")).first().asDict()
    report = []
    for name, rows in activity_tables(hits, registered).items():
        table, path = TABLES[name], f"{root}/{name}"
        if name in counted:
            dates = [arrays.MONTH] if counted[name] else []
        else:
            first = first_days.get(name)
            dates = [first + dt.timedelta(days=i) for i in range((users.RANGE_END - first).days + 1)] if first else []
        if dates:
            changes = renew_partitions(rows(dates), path, table.schema, table.key, table.partition)
            report += [(name, *change) for change in changes]
    newest = hits.agg(F.max("received_at")).first()[0]
    if newest is not None:
        mark_partition(spark, log, "before", str(max(micros(newest) + 1, *taken)))
    return spark.createDataFrame(report, "table_name string, partition_date date, rows long, added_rows long, changed_rows long")
