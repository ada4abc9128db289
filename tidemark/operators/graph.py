"""Property-graph tables: vertices (identifier, type, properties) and typed edges.

Properties are JSON object texts with every key present (NULL as ``null``).
Identifiers are written as text so that vertices of different types share
one column; a vertex is identified by (identifier, type).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import json_object
from tidemark.operators.facts import dedup_by_key

VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")


def to_vertices(df: DataFrame, identifier: Column, vertex_type: str, properties: Column, *extra: Column | str) -> DataFrame:
    return df.select(
        identifier.cast("string").alias("identifier"),
        F.lit(vertex_type).alias("type"),
        properties.alias("properties"),
        *extra,
    )


def to_edges(
    df: DataFrame,
    subject: Column,
    subject_type: str,
    obj: Column,
    object_type: str,
    edge_type: Column | str,
    properties: Column,
    *extra: Column,
) -> DataFrame:
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(
        subject.cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        obj.cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        et.alias("edge_type"),
        properties.alias("properties"),
        *extra,
    )


def game_vertices(games: DataFrame) -> DataFrame:
    """A vertex per game with its points and winning team (the visitor unless the home side won)."""
    g = dedup_by_key(games, ["game_id"])
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return to_vertices(
        g, F.col("game_id"), "game", json_object(pts_home="pts_home", pts_away="pts_away", winning_team=winner)
    )


def player_totals(details: DataFrame) -> DataFrame:
    """Per player over all lines: greatest name, line count, points, distinct teams."""
    return details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.sort_array(F.collect_set("team_id")).alias("teams"),
    )


def add_player_totals(totals: DataFrame) -> DataFrame:
    """One row per player from the totals of disjoint sets of lines."""
    return totals.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.sum("number_of_games").alias("number_of_games"),
        F.sum("total_points").alias("total_points"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("teams")))).alias("teams"),
    )


def player_properties() -> Column:
    return json_object(
        player_name="player_name", number_of_games="number_of_games", total_points="total_points", teams="teams"
    )


def player_vertices(details: DataFrame) -> DataFrame:
    """A vertex per player with the totals over all lines."""
    return to_vertices(player_totals(details), F.col("player_id"), "player", player_properties())


def team_vertices(teams: DataFrame) -> DataFrame:
    """A vertex per deduplicated team."""
    t = dedup_by_key(teams, ["team_id"])
    props = json_object(
        abbreviation="abbreviation", nickname="nickname", city="city", arena="arena", year_founded="yearfounded"
    )
    return to_vertices(t, F.col("team_id"), "team", props)


def plays_in_edges(details: DataFrame) -> DataFrame:
    """A player-to-game edge per deduplicated (player, game) line."""
    lines = dedup_by_key(details, ["player_id", "game_id"])
    props = json_object(
        start_position="start_position", pts="pts", team_id="team_id", team_abbreviation="team_abbreviation"
    )
    return to_edges(lines, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in", props)


def plays_on_edges(details: DataFrame) -> DataFrame:
    """A player-to-team edge per (player, team) with its distinct games and points.

    Deduplicating per (player, game) spreads even a very busy player over
    many shuffle partitions; the per-team count then combines map-side.
    """
    lines = dedup_by_key(details.select("player_id", "game_id", "team_id", "pts"), ["player_id", "game_id"])
    per_team = lines.groupBy("player_id", "team_id").agg(
        F.count(F.lit(1)).alias("num_games"), F.sum("pts").alias("total_points")
    )
    props = json_object(num_games="num_games", total_points="total_points")
    return to_edges(per_team, F.col("player_id"), "player", F.col("team_id"), "team", "plays_on", props)


def pair_totals(details: DataFrame, by_team: bool = False) -> DataFrame:
    """Per unordered pair of players who met (``p1 < p2``) and edge type: games, and each side's points.

    The narrow lines are shuffled once on game_id, deduplicated there
    per (game, player) and self-joined on the same partitioning with
    ``a.player < b.player``, so each unordered pair is produced once per
    game.  The aggregate combines map-side before its shuffle.
    A game's lines meet in one task; they are as many as its players.
    ``by_team`` keeps pairs apart by the two abbreviations (``t1``, ``t2``) as well.
    """
    narrow = details.select("game_id", "player_id", "team_abbreviation", "pts")
    lines = narrow.repartition(F.col("game_id")).distinct()
    a, b = lines.alias("a"), lines.alias("b")
    pairs = a.join(b, (F.col("a.game_id") == F.col("b.game_id")) & (F.col("a.player_id") < F.col("b.player_id")))
    same = (
        F.col("a.team_abbreviation").isNotNull()
        & F.col("b.team_abbreviation").isNotNull()
        & (F.col("a.team_abbreviation") == F.col("b.team_abbreviation"))
    )
    edge_type = F.when(same, F.lit("shares_team")).otherwise(F.lit("plays_against"))
    group = [
        F.col("a.player_id").alias("p1"),
        F.col("b.player_id").alias("p2"),
        edge_type.alias("edge_type"),
    ]
    if by_team:
        group += [F.col("a.team_abbreviation").alias("t1"), F.col("b.team_abbreviation").alias("t2")]
    return pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("a.pts").alias("pts1"),
        F.sum("b.pts").alias("pts2"),
    )


def add_pair_totals(totals: DataFrame) -> DataFrame:
    """One row per pair and edge type from the totals of disjoint sets of games."""
    return totals.groupBy("p1", "p2", "edge_type").agg(*[F.sum(c).alias(c) for c in ("num_games", "pts1", "pts2")])


def both_ways(totals: DataFrame, by_team: bool = False) -> DataFrame:
    """Each pair seen from both players: ``s`` and ``o`` with their points ``sp`` and ``op`` (no second join)."""

    def side(s: str, o: str) -> Column:
        fields = [
            F.col(f"p{s}").alias("s"),
            F.col(f"p{o}").alias("o"),
            F.col(f"pts{s}").alias("sp"),
            F.col(f"pts{o}").alias("op"),
        ]
        if by_team:
            fields += [F.col(f"t{s}").alias("st"), F.col(f"t{o}").alias("ot")]
        return F.struct(*fields)

    return totals.select("edge_type", "num_games", F.inline(F.array(side("1", "2"), side("2", "1"))))


def pair_edges(totals: DataFrame, *extra: Column, by_team: bool = False) -> DataFrame:
    """Edges in both directions from pair totals; ``extra`` are further columns over those of :func:`both_ways`."""
    props = json_object(num_games="num_games", subject_points="sp", object_points="op")
    return to_edges(
        both_ways(totals, by_team), F.col("s"), "player", F.col("o"), "player", F.col("edge_type"), props, *extra
    )


def player_pair_edges(details: DataFrame, by_team: bool = False) -> DataFrame:
    """Edges in both directions between players who met in a game.

    ``shares_team`` when both abbreviations are non-NULL and equal, else
    ``plays_against``.  Properties: ``num_games`` and each side's points.
    ``by_team`` keeps pairs apart by the two abbreviations as well.
    """
    extra = (
        [F.col("st").alias("subject_team_abbreviation"), F.col("ot").alias("object_team_abbreviation")]
        if by_team
        else []
    )
    return pair_edges(pair_totals(details, by_team), *extra, by_team=by_team)


def out_edges(vertices: DataFrame, edges: DataFrame, vertex_type: str, object_type: str) -> DataFrame:
    """Each vertex of ``vertex_type`` with its outgoing edges to ``object_type`` vertices.

    Matched on identifier and type, so a vertex of another type sharing the
    identifier never matches.
    """
    v = vertices.where(F.col("type") == vertex_type).select(
        "identifier", "type", F.col("properties").alias("vertex_properties")
    )
    e = edges.where((F.col("subject_type") == vertex_type) & (F.col("object_type") == object_type)).select(
        "subject_identifier", "subject_type", "object_identifier", "edge_type", F.col("properties").alias("edge_properties")
    )
    joined = v.join(
        e, (v.identifier == e.subject_identifier) & (v.type == e.subject_type), "inner"
    )
    return joined.select("identifier", "vertex_properties", "object_identifier", "edge_type", "edge_properties")
