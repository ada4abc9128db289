"""Property-graph jobs: games, players and teams as vertices, their relations as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.operators import graph as g
from tidemark.operators.publish import exists
from tidemark.operators.ranking import link_scores
from tidemark.operators.upkeep import assert_domains, assert_unique, read_snapshot, write_snapshot
from tidemark.plans.common import feed, out_path

VERTICES = StructType([StructField(c, StringType()) for c in ("identifier", "type", "properties")])
EDGES = StructType(
    [
        StructField(c, StringType())
        for c in ("subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type", "properties")
    ]
)
VERTEX_KEY = ["identifier", "type"]
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]


def game_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """A vertex per deduplicated game with its points and winning team."""
    return g.game_vertices(feed(spark, tables, "games"))


def player_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """A vertex per player with name, line count, total points and teams."""
    return g.player_vertices(feed(spark, tables, "game_details"))


def team_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """A vertex per deduplicated team with its labels and founding year."""
    return g.team_vertices(feed(spark, tables, "teams"))


def plays_in_edges(spark: SparkSession, tables: str) -> DataFrame:
    """A player-to-game edge per distinct line with position, points and team."""
    return g.plays_in_edges(feed(spark, tables, "game_details"))


def player_pair_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Teammate and opponent edges in both directions with games and points."""
    return g.player_pair_edges(feed(spark, tables, "game_details"))


def player_pair_edges_by_team(spark: SparkSession, tables: str) -> DataFrame:
    """Pair edges kept apart by both players' team abbreviations."""
    return g.player_pair_edges(feed(spark, tables, "game_details"), by_team=True)


def plays_on_edges(spark: SparkSession, tables: str) -> DataFrame:
    """A player-to-team edge per (player, team) with distinct games and points."""
    return g.plays_on_edges(feed(spark, tables, "game_details"))


def graph_tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The vertex and edge tables as DataFrames (not written)."""
    vertices = (
        game_vertices(spark, tables).unionByName(player_vertices(spark, tables)).unionByName(team_vertices(spark, tables))
    )
    edges = plays_in_edges(spark, tables).unionByName(player_pair_edges(spark, tables))
    return vertices, edges


def graph_load(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the vertex table (by type) and the edge table (by edge type) and check both.

    Below ``out_dir``: ``vertices/`` and ``edges/``; a rerun replaces both.
    Returns the written vertex table.
    """
    root = out_path(spark, out_dir, "graph")
    vertices, edges = graph_tables(spark, tables)
    # Three types each: a task writes at most three files, so no rebalance is needed.
    write_snapshot(vertices, f"{root}/vertices", "type", rebalance=False, whole=True)
    write_snapshot(edges, f"{root}/edges", "edge_type", rebalance=False, whole=True)
    v = read_snapshot(spark, f"{root}/vertices", VERTICES)
    e = read_snapshot(spark, f"{root}/edges", EDGES)
    assert_unique(v, VERTEX_KEY, "vertices")
    assert_unique(e, EDGE_KEY, "edges")
    assert_domains(v, {"type": g.VERTEX_TYPES}, ["type"], "vertices")
    assert_domains(
        e, {"edge_type": g.EDGE_TYPES, "subject_type": g.VERTEX_TYPES, "object_type": g.VERTEX_TYPES}, ["edge_type"], "edges"
    )
    return v


def player_out_edges(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """One hop from each player vertex to the players its edges point at.

    Reads the tables written by ``graph_load`` below ``out_dir`` (loading
    them first when absent); the vertex filter prunes to the player
    partition.
    """
    root = out_path(spark, out_dir, "graph")
    if not all(exists(spark, f"{root}/{name}/_SUCCESS") for name in ("vertices", "edges")):
        graph_load(spark, tables, root)
    v = read_snapshot(spark, f"{root}/vertices", VERTICES)
    e = read_snapshot(spark, f"{root}/edges", EDGES)
    return g.out_edges(v, e, "player", "player")


def player_head_to_head_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Rate players by the points they scored against opponents, more so against highly rated ones."""
    details = feed(spark, tables, "game_details")
    met = g.both_ways(g.pair_totals(details).where("edge_type = 'plays_against'"))
    points = F.coalesce(F.col("sp").cast("double"), F.lit(0.0))
    links = met.select(F.col("o").cast("string").alias("giver"), F.col("s").cast("string").alias("taker"), points.alias("weight"))
    players = details.select(F.col("player_id").cast("string").alias("id")).distinct()
    return link_scores(players, links).withColumnRenamed("id", "player_id")
