"""The command line lists and runs jobs."""

from __future__ import annotations

from conftest import tables
from tidemark.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "users_cumulated_backfill:" in out and "player_pair_edges:" in out


def test_run_writes_a_table(spark, scratch, capsys):
    assert main(["run", "hosts_cumulated_backfill", tables("sf0.001"), "--out", scratch]) == 0
    assert "hosts_cumulated_backfill:" in capsys.readouterr().out
    assert spark.read.parquet(scratch).count() > 0
