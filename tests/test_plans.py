"""Plan shape: built-in operators only, filters reach the scan, shuffles stay few."""

from __future__ import annotations

import pytest

from conftest import tables
from tidemark.operators.activity import daily_subkey_activity
from tidemark.plans import actors, devices, games, graph, hosts, metrics, users, web

SCALE = "sf0.001"

BATCH_JOBS = [
    users.user_daily_active,
    users.user_activity_bitmask,
    users.active_user_counts,
    users.user_cohort_retention,
    actors.actor_cumulative_films,
    actors.actor_change_streaks,
    actors.actor_class_transitions,
    actors.actor_year_over_year,
    games.player_season_over_season,
    games.team_season_records,
    graph.player_pair_edges,
    graph.plays_on_edges,
    devices.user_device_bitmask,
    devices.browser_daily_activity,
    hosts.host_daily_unique_visitors_approx,
    metrics.metric_array_sum,
    metrics.metric_array_length_histogram,
    web.late_arrival_days,
    web.web_events_validation,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, job):
    text = plan_text(job(spark, tables(SCALE)))
    assert not [op for op in FORBIDDEN if op in text], text


def test_date_range_reaches_the_parquet_scan(spark):
    text = plan_text(users.user_daily_active(spark, tables(SCALE)))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_time), GreaterThanOrEqual(event_time" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(hosts.host_daily_metrics(spark, tables(SCALE)))
    assert "ReadSchema: struct<user_id:decimal(38,0),host:string,event_time:timestamp_ntz>" in text


def test_actor_dimension_shuffles_once(spark):
    df = actors.actors_dimension(spark, tables(SCALE))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1, text


def test_bitmask_adds_no_shuffle_to_the_snapshot(spark):
    snap = users._last_snapshot(spark, tables(SCALE))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        before = plan_text(snap).count("Exchange")
        after = plan_text(users.user_activity_bitmask(spark, tables(SCALE))).count("Exchange")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after


def test_registrations_do_not_pass_through_the_driver(spark):
    hits = spark.createDataFrame([], "user_id int, device_id int, event_time timestamp_ntz")
    devices = spark.range(3).selectExpr("int(id) AS device_id", "string(id) AS browser_type")
    hits = hits.union(devices.selectExpr("1", "device_id", "timestamp_ntz'2023-01-05 12:00:00'"))
    found = daily_subkey_activity(hits, devices, "user_id", "device_id", "browser_type", "event_time")
    assert found.count() == 3
    assert "Broadcast" not in plan_text(found)
