"""The property graph kept up to date season by season.

Games, pairs and players are counted once, when their season is added; stored totals
are added to, not computed again.  One folder holds the whole graph:

    table=vertices/kind=game/season=2003     one partition a season
    table=vertices/kind=player/season=all    replaced by each season
    table=edges/kind=plays_in/season=2003
    table=edges/kind=plays_against/season=all
    table=counted/kind=game/season=2003      games whose lines are in the graph

A season's partitions are written beside these and take their places together, so
a stop leaves the graph as it was before the season.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidemark.operators import graph as g
from tidemark.operators import publish
from tidemark.operators.upkeep import assert_unique, write_snapshot
from tidemark.plans.common import empty, feed, out_path, read_partition
from tidemark.plans.graph import EDGE_KEY, EDGES, VERTEX_KEY, VERTICES
from tidemark.session import new_run_dir
from tidemark.sources.tables import SCHEMAS

#: Stands for the season of lines whose game is in no schedule; sorts after all years.
UNLISTED = "unlisted"
ALL = "all"
LINE = ("game_id", "player_id", "player_name", "team_id", "team_abbreviation", "start_position", "pts")


def _layout(*fields: StructField) -> StructType:
    return StructType([*fields, StructField("kind", StringType()), StructField("season", StringType())])


def _longs(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


STORED = {
    "vertices": _layout(
        *VERTICES.fields, StructField("player_name", StringType()), *_longs("number_of_games", "total_points"), StructField("teams", ArrayType(LongType()))
    ),
    "edges": _layout(*EDGES.fields, *_longs("num_games", "sp", "op")),
    "counted": _layout(*_longs("game_id")),
}


def stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``vertices``, ``edges`` or ``counted`` of the graph below ``root``; empty before the first season."""
    folder = f"{root}/table={name}"
    return spark.read.schema(STORED[name]).parquet(folder) if publish.exists(spark, folder) else empty(spark, STORED[name])


def _placed(rows: DataFrame, kind: Column | str, season: str) -> DataFrame:
    return rows.withColumns({"kind": F.lit(kind) if isinstance(kind, str) else kind, "season": F.lit(season)})


def add_season(spark: SparkSession, root: str, season: str, games: DataFrame, lines: DataFrame, teams: DataFrame) -> None:
    """Add games and box-score lines, none of them counted before, to the graph below ``root``."""
    vertices, edges, counted = (stored(spark, root, name) for name in STORED)
    of_season = lambda table, kind: table.where((F.col("kind") == kind) & (F.col("season") == season))

    known = vertices.where("kind = 'player'").select(F.col("identifier").cast("long").alias("player_id"), "player_name", "number_of_games", "total_points", "teams")
    players = g.add_player_totals(known.unionByName(g.player_totals(lines)))
    player = g.to_vertices(players, F.col("player_id"), "player", g.player_properties(), "player_name", "number_of_games", "total_points", "teams")
    new_vertices = [
        of_season(vertices, "game"), _placed(g.game_vertices(games), "game", season),
        _placed(player, "player", ALL), _placed(g.team_vertices(teams), "team", ALL),
    ]

    # Each pair is stored in both directions; one of them holds its totals.
    pairs = edges.where(F.col("season") == ALL).select(
        F.col("subject_identifier").cast("long").alias("p1"), F.col("object_identifier").cast("long").alias("p2"),
        "edge_type", "num_games", F.col("sp").alias("pts1"), F.col("op").alias("pts2"),
    ).where("p1 < p2")
    met = g.pair_edges(g.add_pair_totals(pairs.unionByName(g.pair_totals(lines))), F.col("num_games"), F.col("sp"), F.col("op"))
    new_edges = [of_season(edges, "plays_in"), _placed(g.plays_in_edges(lines), "plays_in", season), _placed(met, F.col("edge_type"), ALL)]

    ids = games.select("game_id").union(lines.select("game_id")).distinct()
    new_counted = [of_season(counted, "game"), _placed(ids, "game", season)]

    staged = publish.incoming(root)

    def write(name: str, parts: list[DataFrame]) -> None:
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        rows.write.partitionBy("kind", "season").parquet(f"{staged}/table={name}")

    with ThreadPoolExecutor() as pool:  # the three do not wait for each other
        list(pool.map(write, STORED, (new_vertices, new_edges, new_counted)))
    publish.publish(spark, root, staged)


def graph_season_loop(spark: SparkSession, tables: str, out_dir: str | None = None, most: int | None = None) -> DataFrame:
    """Add every season's games that the stored graph lacks, oldest season first; returns its edges.

    The feeds are dealt out by season once, without the games counted before, so
    that a season reads its own lines only.  A rerun therefore changes nothing,
    and goes on with the first unfinished season after a stop; games that reach a
    finished season later are added to it.  Lines whose game is in no schedule come
    last.  All lines of a game must arrive together.  ``most`` stops after that many seasons.
    """
    root, dealt = out_path(spark, out_dir, "graph_seasons"), new_run_dir(spark, "games_by_season")
    publish.settle(spark, root)
    games, teams = feed(spark, tables, "games"), feed(spark, tables, "teams")
    counted = stored(spark, root, "counted")
    season = F.col("season").cast("string")
    new_games = games.join(counted.where(F.col("season") != UNLISTED), "game_id", "left_anti").withColumn("season", season)
    listed = games.select("game_id", season.alias("season")).distinct()
    lines = feed(spark, tables, "game_details").select(*LINE).join(counted, "game_id", "left_anti").join(listed, "game_id", "left")
    lines = lines.withColumn("season", F.coalesce("season", F.lit(UNLISTED)))
    fields = {f.name: f for f in SCHEMAS["game_details"]}
    layouts = {
        "games": (new_games, StructType([StructField("season", StringType()) if f.name == "season" else f for f in SCHEMAS["games"]])),
        "lines": (lines, StructType([*[fields[c] for c in LINE], StructField("season", StringType())])),
    }
    for name, (rows, _) in layouts.items():
        write_snapshot(rows, f"{dealt}/{name}", "season")
    seasons = sorted({part.split("=", 1)[1] for name in layouts for part in publish.partitions(spark, f"{dealt}/{name}")})
    for each in seasons[:most]:
        new = {name: read_partition(spark, f"{dealt}/{name}", "season", each, layout) for name, (_, layout) in layouts.items()}
        add_season(spark, root, each, new["games"], new["lines"], teams)
    edges = stored(spark, root, "edges").select(*EDGES.fieldNames())
    assert_unique(stored(spark, root, "vertices"), VERTEX_KEY, "vertices")
    assert_unique(edges, EDGE_KEY, "edges")
    return edges
