"""A stop at any point leaves old or new partitions, and the next run goes on from there."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import tables
from tidemark.operators import publish
from tidemark.operators.upkeep import read_snapshot, write_period, write_snapshot, written_partitions
from tidemark.plans import devices, hosts, metrics, users

SMALL = "sf0.001"
DAY, BEFORE = dt.date(2023, 1, 15), dt.date(2023, 1, 14)


class Stopped(Exception):
    """Stands for the end of the process."""


@pytest.fixture
def stop_after(monkeypatch):
    """Let the given number of renames happen, then fail."""
    whole = publish._Files.move

    def install(count: int) -> None:
        left = iter(range(count))

        def move(self, source, target):
            if next(left, None) is None:
                raise Stopped
            whole(self, source, target)

        monkeypatch.setattr(publish._Files, "move", move)

    yield install, lambda: monkeypatch.setattr(publish._Files, "move", whole)


@pytest.mark.parametrize("whole", [False, True])
def test_each_partition_is_old_or_new_after_a_stop(spark, scratch, stop_after, whole):
    stop, go_on = stop_after
    frame = lambda value, days: spark.createDataFrame([(value, d) for d in days for _ in range(3)], "x int, date int").repartition(2)
    for moves in range(8):
        path = os.path.join(scratch, str(moves))
        write_snapshot(frame(1, [1, 2, 3]), path, "date")
        stop(moves)
        try:
            write_snapshot(frame(2, [2, 3, 4]), path, "date", whole=whole)
        except Stopped:
            pass
        go_on()
        seen = spark.read.schema("x int, date int").parquet(path).groupBy("date").agg(F.collect_list("x").alias("x")).collect()
        assert all(r["x"] in ([1] * 3, [2] * 3) for r in seen)
        now = {r["date"]: r["x"] for r in read_snapshot(spark, path, frame(1, []).schema).collect()}
        assert now == {2: 2, 3: 2, 4: 2} | ({} if whole else {1: 1})


def test_an_unfinished_write_stays_invisible(spark, scratch):
    rows = spark.createDataFrame([(1, 1)], "x int, date int")
    write_period(rows, scratch, "date", 1)
    with pytest.raises(Exception, match="made to fail"):
        write_period(rows.select("date", F.raise_error(F.lit("made to fail")).cast("int").alias("x")), scratch, "date", 1)
    rows.drop("date").write.parquet(f"{scratch}/date=2")
    os.remove(f"{scratch}/date=2/_SUCCESS")
    assert written_partitions(spark, scratch, "date") == ["1"]
    assert spark.read.parquet(f"{scratch}/date=1").count() == 1


@pytest.mark.parametrize("job", ["users", "hosts", "devices"])
def test_a_half_written_day_before_is_built_again(spark, scratch, job):
    """The folder of the day before has a few of its rows, but not the mark of a finished write."""
    step, whole = {
        "users": (users.users_cumulated_step, users.users_cumulated_snapshots),
        "hosts": (hosts.hosts_cumulated_step, hosts.host_snapshots),
        "devices": (devices.user_devices_cumulated_step, devices.device_snapshots),
    }[job]
    whole(spark, tables(SMALL), snapshot_dates=[BEFORE]).drop("date").limit(3).write.parquet(f"{scratch}/date={BEFORE}")
    os.remove(f"{scratch}/date={BEFORE}/_SUCCESS")
    assert spark_rows(step(spark, tables(SMALL), scratch)) == spark_rows(whole(spark, tables(SMALL), snapshot_dates=[DAY]))


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_a_month_survives_a_stop_while_it_is_replaced(spark, scratch, stop_after, moves):
    stop, go_on = stop_after
    day = dt.date(2023, 1, 5)
    metrics.user_metric_array_step(spark, tables(SMALL), scratch)
    stop(moves)
    with pytest.raises(Stopped):
        metrics.user_metric_array_step(spark, tables(SMALL), scratch, day=day)
    go_on()
    again = metrics.user_metric_array_step(spark, tables(SMALL), scratch, day=day)
    assert spark_rows(again) == spark_rows(metrics.user_arrays(spark, tables(SMALL), day))
