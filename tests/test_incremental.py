"""Incremental jobs: reruns change nothing, loops resume, steps equal backfills."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from compare import spark_rows
from conftest import tables
from tidemark.operators.upkeep import write_period, write_snapshot, written_partitions
from tidemark.plans import actors, games, hosts, metrics, users

SMALL = "sf0.001"


def test_users_step_rerun_rewrites_only_its_partition(spark, scratch):
    first = spark_rows(users.users_cumulated_step(spark, tables(SMALL), scratch))
    assert written_partitions(spark, scratch, "date") == ["2023-01-14", "2023-01-15"]
    again = spark_rows(users.users_cumulated_step(spark, tables(SMALL), scratch))
    assert first == again
    expected = users.users_cumulated_snapshots(spark, tables(SMALL), snapshot_dates=[dt.date(2023, 1, 15)])
    assert first == spark_rows(expected)


def test_backfill_of_one_date_replaces_only_that_partition(spark, scratch):
    full = spark_rows(users.users_cumulated_backfill(spark, tables(SMALL), scratch))
    redo = users.users_cumulated_backfill(spark, tables(SMALL), scratch, snapshot_dates=[dt.date(2023, 1, 20)])
    assert spark_rows(redo) == full


def test_users_daily_loop_resumes_after_a_stop(spark, scratch):
    partial = users.users_cumulated_daily_loop(spark, tables(SMALL), scratch, max_days=10)
    assert partial.select(F.max("date")).first()[0] == dt.date(2023, 1, 9)
    finished = sorted(glob.glob(f"{scratch}/date=*/*.parquet"))
    resumed = users.users_cumulated_daily_loop(spark, tables(SMALL), scratch)
    # The first day has no activity and so no partition; resuming still skips every finished day.
    assert set(finished) <= set(glob.glob(f"{scratch}/date=*/*.parquet"))
    assert spark_rows(resumed) == spark_rows(users.users_cumulated_snapshots(spark, tables(SMALL)))


def test_actor_yearly_loop_resumes_and_equals_one_pass(spark, scratch):
    actors.actors_scd_yearly_loop(spark, tables(SMALL), scratch, max_years=30)
    done = written_partitions(spark, f"{scratch}/actors_history_scd/_loop_log", "current_year")
    assert done[0] == "1970" and done[-1] == "1999"
    finished = sorted(glob.glob(f"{scratch}/actors_history_scd/current_year=19*/*.parquet"))
    resumed = actors.actors_scd_yearly_loop(spark, tables(SMALL), scratch)
    # Finished years keep their files: the resumed run never rewrote them.
    assert sorted(glob.glob(f"{scratch}/actors_history_scd/current_year=19*/*.parquet")) == finished
    assert spark_rows(resumed) == spark_rows(actors.actors_history(spark, tables(SMALL), 2021))


def test_actor_increment_equals_one_pass(spark, scratch):
    inc = spark_rows(actors.actors_scd_increment(spark, tables(SMALL), scratch))
    assert inc == spark_rows(actors.actors_history(spark, tables(SMALL), 2021))
    again = spark_rows(actors.actors_scd_increment(spark, tables(SMALL), scratch))
    assert again == inc


def test_host_array_loop_resumes_and_equals_backfill(spark, scratch):
    metrics.host_metric_arrays_daily_loop(spark, tables(SMALL), scratch, max_days=12)
    assert written_partitions(spark, f"{scratch}/_loop_log", "day")[-1] == "2023-01-12"
    resumed = metrics.host_metric_arrays_daily_loop(spark, tables(SMALL), scratch)
    assert spark_rows(resumed) == spark_rows(metrics.host_metric_arrays_backfill(spark, tables(SMALL)))


def test_user_array_step_rerun_changes_nothing(spark, scratch):
    first = spark_rows(metrics.user_metric_array_step(spark, tables(SMALL), scratch))
    again = spark_rows(metrics.user_metric_array_step(spark, tables(SMALL), scratch))
    assert first == again
    through_day4 = metrics.user_arrays(spark, tables(SMALL), dt.date(2023, 1, 4))
    assert first == spark_rows(through_day4)


def test_hosts_step_equals_snapshot(spark, scratch):
    step = hosts.hosts_cumulated_step(spark, tables(SMALL), scratch)
    snap = hosts.host_snapshots(spark, tables(SMALL), snapshot_dates=[dt.date(2023, 1, 15)])
    assert spark_rows(step) == spark_rows(snap)


def test_fact_season_reload_replaces_only_that_season(spark, scratch):
    full = spark_rows(games.game_fact_load(spark, tables(SMALL), scratch))
    season = games.game_fact_rows(spark, tables(SMALL)).select(F.min("dim_season")).first()[0]
    reloaded = games.game_fact_load(spark, tables(SMALL), scratch, seasons=[season])
    assert spark_rows(reloaded) == full


def test_results_do_not_depend_on_partitioning(spark):
    base = users.user_activity_bitmask(spark, tables(SMALL))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = users.user_activity_bitmask(spark, tables(SMALL))
        assert spark_rows(base) == spark_rows(other)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_host_array_step_rerun_changes_nothing(spark, scratch):
    first = spark_rows(metrics.host_metric_arrays_step(spark, tables(SMALL), scratch))
    again = spark_rows(metrics.host_metric_arrays_step(spark, tables(SMALL), scratch))
    assert first == again


def test_actor_year_rerun_replaces_only_that_year(spark, scratch):
    full = spark_rows(actors.actors_cumulative_backfill(spark, tables(SMALL), scratch))
    years = written_partitions(spark, scratch, "year")
    again = actors.actors_cumulative_backfill(spark, tables(SMALL), scratch, years=[2000])
    assert spark_rows(again) == full
    assert written_partitions(spark, scratch, "year") == years


def test_a_rerun_replaces_a_period_that_became_empty(spark, scratch):
    rows = spark.createDataFrame([(1, 10), (2, 20)], "date int, x int")
    write_snapshot(rows, scratch, "date")
    write_period(rows.where("x > 20"), scratch, "date", 2)
    assert [tuple(r) for r in spark.read.parquet(scratch).select("date", "x").collect()] == [(1, 10)]
    write_snapshot(rows.where("date = 2"), scratch, "date", whole=True)
    assert [tuple(r) for r in spark.read.parquet(scratch).select("date", "x").collect()] == [(2, 20)]


def test_a_month_lost_while_being_replaced_is_built_again(spark, scratch):
    """Only the log of finished days is left; the loop does not take their month for empty."""
    before, after = os.path.join(scratch, "before"), os.path.join(scratch, "after")
    span = {"start": "2023-01-01", "end": "2023-01-03"}
    first = metrics.host_metric_arrays_daily_loop(spark, tables("sf0.001"), before, **span).collect()
    shutil.copytree(os.path.join(before, "_loop_log"), os.path.join(after, "_loop_log"))
    again = metrics.host_metric_arrays_daily_loop(spark, tables("sf0.001"), after, **span).collect()
    assert first and sorted(again, key=str) == sorted(first, key=str)
