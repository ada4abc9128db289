"""The warehouse load with its key checks, and the repair of activity tables after late hits."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import tables
from tidemark.operators.upkeep import read_snapshot
from tidemark.plans import actors, devices, games, graph, hosts, metrics, users, warehouse

SMALL = "sf0.001"


def read(spark, root, name):
    return read_snapshot(spark, f"{root}/{name}", warehouse.TABLES[name].schema)


def test_every_table_is_published_as_its_own_job_builds_it(spark, scratch):
    report = warehouse.warehouse_load(spark, tables(SMALL), scratch).collect()
    assert [r["table_name"] for r in report] == list(warehouse.TABLES)
    assert all(r["published"] and r["repeated_keys"] == 0 for r in report)
    jobs = {
        "actors": actors.actors_cumulative_backfill, "actors_history_scd": actors.actors_scd_backfill, "fct_game_details": games.game_fact_load,
        "users_cumulated": users.users_cumulated_backfill, "user_devices_cumulated": devices.user_devices_cumulated_backfill,
        "hosts_cumulated": hosts.hosts_cumulated_backfill, "array_metrics": metrics.user_metric_array_backfill,
        "host_array_metrics": metrics.host_metric_arrays_backfill, "vertices": graph.graph_load,
    }
    counts = {r["table_name"]: r["rows"] for r in report}
    for name, job in jobs.items():
        expected = spark_rows(job(spark, tables(SMALL)))
        assert spark_rows(read(spark, scratch, name)) == expected and counts[name] == len(expected), name


def test_a_table_with_repeated_keys_keeps_its_version(spark, scratch, monkeypatch):
    """Games that get all their lines twice, with other points, for the test."""
    before = warehouse.warehouse_load(spark, tables(SMALL), scratch).collect()
    fact, rows = spark_rows(read(spark, scratch, "fct_game_details")), games.game_fact_rows
    monkeypatch.setattr(games, "game_fact_rows", lambda s, t: rows(s, t).union(rows(s, t).limit(7)))
    after = warehouse.warehouse_load(spark, tables(SMALL), scratch).collect()
    assert [tuple(r) for r in after if r["table_name"] != "fct_game_details"] == [tuple(r) for r in before if r["table_name"] != "fct_game_details"]
    assert [(r["repeated_keys"], r["published"]) for r in after if r["table_name"] == "fct_game_details"] == [(7, False)]
    assert spark_rows(read(spark, scratch, "fct_game_details")) == fact


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_repaired_tables_equal_a_full_backfill(spark, scratch, scale):
    hits, registered = (spark.read.parquet(f"{tables(scale)}/{n}.parquet") for n in ("web_events", "devices"))
    cutoff = dt.datetime(2023, 2, 1)
    early = {name: rows(None) for name, rows in warehouse.activity_tables(hits.where(F.col("received_at") < F.lit(cutoff)), registered).items()}
    full = {name: rows(None) for name, rows in warehouse.activity_tables(hits, registered).items()}
    found = {(r[0], r[1]): tuple(r)[2:] for r in warehouse.late_hits_repair(spark, tables(scale), scratch).collect()}
    expected: dict = {}
    for name in full:
        table = warehouse.TABLES[name]
        place = full[name].columns.index
        keyed = lambda rows: {tuple(r[place(k)] for k in table.key): r for r in (tuple(map(str, x)) for x in spark_sorted(rows))}
        old, new = keyed(early[name]), keyed(full[name])
        for key, row in new.items():
            counts = expected.setdefault((name, dt.date.fromisoformat(row[place(table.partition)])), [0, 0, 0])
            counts[0] += 1
            counts[1] += key not in old
            counts[2] += key in old and old[key] != row
        assert spark_rows(read(spark, scratch, name)) == spark_rows(full[name].select(*table.schema.fieldNames())), name
    assert found == {k: tuple(v) for k, v in expected.items() if v[1] + v[2]} and found
    files = sorted(glob.glob(os.path.join(scratch, "*", "*=*", "*.parquet")))
    assert warehouse.late_hits_repair(spark, tables(scale), scratch).count() == 0
    assert sorted(glob.glob(os.path.join(scratch, "*", "*=*", "*.parquet"))) == files


def spark_sorted(frame):
    """Rows with maps as sorted lists, so that their text can be compared."""
    return [[sorted(v.items(), key=str) if isinstance(v, dict) else v for v in r] for r in frame.collect()]
