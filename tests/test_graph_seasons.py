"""The graph kept up to date by season, on a few seasons of the feeds, with stops and late games."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import tables
from tidemark.operators import publish
from tidemark.plans import graph_seasons
from tidemark.plans.graph import EDGES, VERTICES, graph_tables


def make_feeds(spark, folder, games):
    """Feeds with only the given games, their lines, and a few lines of games in no schedule."""
    source = tables("odd")
    lines, teams = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("game_details", "teams"))
    every = spark.read.parquet(f"{source}/games.parquet").select("game_id").distinct()
    ids = games.select("game_id").distinct()
    games.write.parquet(f"{folder}/games.parquet")
    lines.join(ids, "game_id", "left_semi").union(lines.join(every, "game_id", "left_anti")).select(lines.columns).write.parquet(f"{folder}/game_details.parquet")
    teams.write.parquet(f"{folder}/teams.parquet")
    return folder


def graph_of(spark, root):
    layouts = {"vertices": VERTICES, "edges": EDGES}
    return [spark_rows(graph_seasons.stored(spark, root, name).select(*layout.fieldNames())) for name, layout in layouts.items()]


def full_graph(spark, feeds):
    return [spark_rows(table) for table in graph_tables(spark, feeds)]


def test_seasons_add_up_to_the_full_graph_despite_stops_and_late_games(spark, scratch, monkeypatch):
    games = spark.read.parquet(f"{tables('odd')}/games.parquet").where("season <= 2005")
    late = games.where("season = 2003").agg(F.max("game_id")).first()[0]
    feeds = make_feeds(spark, f"{scratch}/feeds", games.where(F.col("game_id") != late))
    root = f"{scratch}/graph"

    graph_seasons.graph_season_loop(spark, feeds, root, most=1)
    first = graph_of(spark, root)
    assert {r["season"] for r in graph_seasons.stored(spark, root, "counted").select("season").collect()} == {"2003"}

    publishing = publish.publish

    def stop_at_graph(session, path, staged):
        if path == root:
            raise KeyboardInterrupt
        return publishing(session, path, staged)

    with monkeypatch.context() as patched:
        # The new season is written in full, but not published.
        patched.setattr(publish, "publish", stop_at_graph)
        with pytest.raises(KeyboardInterrupt):
            graph_seasons.graph_season_loop(spark, feeds, root, most=1)
    assert glob.glob(f"{root}/_incoming/*/table=edges") and graph_of(spark, root) == first

    edges = spark_rows(graph_seasons.graph_season_loop(spark, feeds, root))
    assert graph_of(spark, root) == full_graph(spark, feeds) and edges == graph_of(spark, root)[1]

    files = sorted(glob.glob(f"{root}/table=*/*/*/*"))
    graph_seasons.graph_season_loop(spark, feeds, root)
    assert sorted(glob.glob(f"{root}/table=*/*/*/*")) == files

    complete = make_feeds(spark, f"{scratch}/complete", games)
    graph_seasons.graph_season_loop(spark, complete, root)
    assert graph_of(spark, root) == full_graph(spark, complete)
