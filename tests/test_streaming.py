"""Streaming jobs survive a stop: a run over part of the files, resumed later, equals one run."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same
from conftest import duck, tables
from tidemark.plans import streams
from tidemark.plans.reference_sql import reference_sql
from tidemark.streaming import jobs
from tidemark.streaming.ingest import IngestPaths, read_ingested

SCALE = "sf0.01"
PARTS = 4


@pytest.fixture(scope="module")
def feed_files(tmp_path_factory):
    """The hit feed cut into arrival-ordered files, as a collector would deliver it."""
    table = pq.read_table(os.path.join(tables(SCALE), "web_events.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    folder = tmp_path_factory.mktemp("feed_parts")
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = folder / f"web_events-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _deliver(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(target, os.path.basename(p)))


@pytest.fixture(scope="module")
def duck_full():
    return duck(SCALE)


COUNTING = ["stream_user_daily_hits", "stream_late_hit_corrections", "stream_host_hourly_hits", "stream_users_cumulated", "stream_user_metric_arrays"]


@pytest.mark.parametrize(
    ("job", "order"), [("web_events_stream_ingest", [0, 1, 2, 3]), ("stream_users_cumulated", [0, 1, 2, 3]), *[(job, [3, 1, 0, 2]) for job in COUNTING]]
)
def test_stream_resumes_without_loss_or_duplicates(spark, scratch, feed_files, duck_full, job, order):
    """One file is read before a restart, the others after it, one at a time; in most cases the newest comes first."""
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    run = getattr(streams, job)
    _deliver([feed_files[order[0]]], source)
    run(spark, source, out, max_files_per_trigger=1)
    _deliver([feed_files[i] for i in order[1:]], source)
    result = run(spark, source, out, max_files_per_trigger=1)
    assert_same(result, duck_full, reference_sql(job))


def test_published_days_and_corrections_add_up(spark, scratch, feed_files, duck_full):
    """What a day first showed plus its corrections is what it shows now, and a replayed batch changes nothing."""
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _deliver(feed_files[1:], source)
    streams.stream_late_hit_corrections(spark, source, out)
    counts = jobs.user_days(out)
    first = {(r["user_id"], r["date"]): r["on_time_hits"] + r["late_hits"] for r in counts.published(spark).collect()}
    _deliver(feed_files[:1], source)
    streams.stream_late_hit_corrections(spark, source, out)
    for r in spark.read.parquet(f"{counts.root}/corrections").collect():
        key = r["user_id"], r["start"].date()
        first[key] = first.get(key, 0) + r["on_time_hits"] + r["late_hits"]
    now = counts.published(spark).collect()
    assert first == {(r["user_id"], r["date"]): r["on_time_hits"] + r["late_hits"] for r in now}
    batch = spark.read.parquet(str(feed_files[0]))
    counts.add(jobs._user_hits(batch), 1, batch.agg({"received_at": "max"}).first()[0])
    assert sorted(counts.published(spark).collect()) == sorted(now)


def test_quarantine_holds_rows_without_event_time(spark, scratch, feed_files, duck_full):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _deliver(feed_files, source)
    streams.web_events_stream_ingest(spark, source, out)
    quarantined = read_ingested(spark, IngestPaths(out).quarantine)
    assert_same(quarantined, duck_full, "SELECT * FROM web_events WHERE event_time IS NULL")


def test_late_hits_go_to_the_side_output(spark, scratch, feed_files, duck_full):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _deliver(feed_files, source)
    streams.stream_user_daily_hits(spark, source, out)
    late = spark.read.parquet(os.path.join(out, "late"))
    expected = duck_full.execute(
        "SELECT COUNT(*) FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL "
        "AND received_at >= CAST(CAST(event_time AS DATE) + 3 AS TIMESTAMP)"
    ).fetchone()[0]
    assert late.count() == expected


def test_ingestion_loses_nothing_when_files_arrive_in_any_order(spark, scratch, feed_files, duck_full):
    """The newest file comes first, then the others after a restart, one of them twice."""
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _deliver(feed_files[-1:], source)
    streams.web_events_stream_ingest(spark, source, out)
    _deliver(feed_files[:-1], source)
    shutil.copy(feed_files[0], os.path.join(source, "web_events-again.parquet"))
    result = streams.web_events_stream_ingest(spark, source, out, max_files_per_trigger=1)
    assert_same(result, duck_full, reference_sql("web_events_stream_ingest"))


@pytest.mark.parametrize("job", ["web_events_stream_ingest", "stream_user_daily_hits"])
def test_a_feed_may_be_a_folder_of_part_files(spark, scratch, feed_files, duck_full, job):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _deliver(feed_files, os.path.join(source, "web_events.parquet"))
    assert_same(getattr(streams, job)(spark, source, out), duck_full, reference_sql(job))
