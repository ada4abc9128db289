"""Fact modelling: key deduplication, derived flags and measures, grouped rates.

Deduplication is an aggregate, not a ``row_number`` window: Spark combines
it map-side, so a key with many copies is reduced before the shuffle and no
group is ever sorted whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import clock_minutes


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


#: Whole rows that one task compares, so that its memory stays the same as a table grows.
ROWS_PER_TASK = 250_000


def equal_rows_together(df: DataFrame, *order: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with equal rows in one task, and more tasks the more rows there are.

    Grouping by all columns, or ``distinct``, then needs no further shuffle.  With
    ``order`` each task gets a range of these columns: a table partitioned by the date
    of the first one can then be written as it lies.  Counts the rows first.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartitionByRange(tasks, *order) if order else df.repartition(tasks, *df.columns)


def dedup_by_key(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key.

    Without ``order_by`` rows sharing a key must be copies of each other
    (the feed's promise), and any survivor is the same row.  With
    ``order_by`` the survivor is the row that sorts first by those columns
    and then by the remaining ones, a total order, so the result never
    depends on how the data was partitioned.
    """
    ks = _keys(keys)
    if order_by is None:
        return df.distinct()  # hashes whole rows; keeping first values by key would sort them
    order = list(order_by)
    rest = [c for c in df.columns if c not in ks and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    kept = df.groupBy(*ks).agg(best)
    return kept.select(*ks, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


# Markers of a sat-out comment and the flag each sets: did not play, did not dress, not with team.
STATUS_MARKERS = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}


def status_flags(comment: Column | str, markers: Mapping[str, str] = STATUS_MARKERS) -> dict[str, Column]:
    """One boolean per marker: the comment contains it (case-sensitive); NULL gives false."""
    c = F.col(comment) if isinstance(comment, str) else comment
    return {name: F.coalesce(c.contains(marker), F.lit(False)) for name, marker in markers.items()}


# Box-score counts copied into the fact table, and their fact column names.
FACT_MEASURES = {
    "fgm": "m_fgm", "fga": "m_fga", "fg3m": "m_fg3m", "fg3a": "m_fg3a", "ftm": "m_ftm", "fta": "m_fta",
    "oreb": "m_oreb", "dreb": "m_dreb", "reb": "m_reb", "ast": "m_ast", "stl": "m_stl",
    "blk": "m_block", "to": "m_turnovers", "pf": "m_pf", "pts": "m_pts", "plus_minus": "m_plus_minus",
}


def game_fact(details: DataFrame, games: DataFrame) -> DataFrame:
    """The player-game fact table from box-score lines and game rows.

    Lines are deduplicated per (game_id, player_id), games per game_id, and
    joined inner on game_id, so lines of unknown games drop out.  The game
    side is small per line; adaptive execution broadcasts it when its
    measured size allows and sort-merge joins otherwise.
    """
    lines = dedup_by_key(details, ["game_id", "player_id"])
    g = dedup_by_key(games.select("game_id", "game_date_est", "season", "home_team_id"), ["game_id"])
    joined = lines.join(g, "game_id", "inner")
    flags = status_flags("comment")
    return joined.select(
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        flags["did_not_dress"].alias("dim_did_not_dress"),
        flags["did_not_play"].alias("dim_did_not_play"),
        flags["not_with_team"].alias("dim_not_with_team"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        clock_minutes("min").alias("m_minutes"),
        *[F.col(f"`{src}`").alias(dst) for src, dst in FACT_MEASURES.items()],
    )


def game_lines(details: DataFrame, games: DataFrame, *columns: str) -> DataFrame:
    """``game_id``, ``player_id``, ``season`` and the given columns of each distinct line of a known game.

    For reports that need few columns of the fact table: only these are read and shuffled.
    """
    lines = dedup_by_key(details.select("game_id", "player_id", *columns), ["game_id", "player_id"])
    return lines.join(dedup_by_key(games.select("game_id", "season"), ["game_id"]), "game_id")


def flag_rate(df: DataFrame, keys: str | Sequence[str], flag: str, prefix: str) -> DataFrame:
    """Rows, flagged rows and their share per group (``{prefix}_rows``, ``{prefix}_share``)."""
    ks = _keys(keys)
    counted = df.groupBy(*ks).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col(flag)).alias(f"{prefix}_rows")
    )
    return counted.select(
        *ks,
        "fact_rows",
        f"{prefix}_rows",
        (F.col(f"{prefix}_rows") / F.col("fact_rows")).cast("double").alias(f"{prefix}_share"),
    )


def season_records(games: DataFrame) -> DataFrame:
    """Wins and losses per team and season, home and away, from deduplicated results.

    Each game becomes two team rows with ``inline``; the count is a plain
    aggregate.  Games without a result are skipped.
    """
    g = dedup_by_key(games, ["game_id"]).where(F.col("home_team_wins").isNotNull())
    home_won = F.col("home_team_wins") == 1
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), home_won.alias("won"), F.lit(True).alias("home")),
        F.struct(F.col("visitor_team_id").alias("team_id"), (~home_won).alias("won"), F.lit(False).alias("home")),
    )
    rows = g.select("season", F.inline(sides))
    agg = rows.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("won").alias("wins"),
        F.count_if(F.col("won") & F.col("home")).alias("home_wins"),
    )
    return agg.select(
        "team_id",
        "season",
        "games",
        "wins",
        (F.col("games") - F.col("wins")).alias("losses"),
        "home_wins",
        (F.col("wins") / F.col("games")).cast("double").alias("win_pct"),
    )


def team_spells(details: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Type-2 history of each player's team: one row per unbroken run of games for a team.

    Players who sat out count; lines of unknown games do not.  Seasons and gaps do
    not end a spell, and a return to a former team starts a new one.
    """
    lines = dedup_by_key(details.select("game_id", "player_id", "team_id"), ["game_id", "player_id"])
    played = lines.join(games.select("game_id", "game_date_est").distinct(), "game_id")
    in_order = Window.partitionBy("player_id").orderBy("game_date_est", "game_id")
    moved = F.coalesce(F.lag("team_id").over(in_order) != F.col("team_id"), F.lit(True))
    numbered = played.withColumn("_moved", moved).withColumn("spell", F.count_if("_moved").over(in_order).cast("int"))
    spells = numbered.groupBy("player_id", "spell", "team_id").agg(
        F.min("game_date_est").alias("start_date"), F.max("game_date_est").alias("end_date"), F.count(F.lit(1)).alias("games")
    )
    is_last = F.lead("spell").over(Window.partitionBy("player_id").orderBy("spell")).isNull()
    names = teams.select("team_id", F.col("abbreviation").alias("team_abbreviation")).distinct()
    return spells.withColumn("is_current", is_last).join(names, "team_id", "left").select(
        "player_id", "spell", "team_id", "team_abbreviation", "start_date", "end_date", "games", "is_current"
    )


def score_sides(games: DataFrame) -> DataFrame:
    """Both sides of each game with their final points."""
    g = dedup_by_key(games.select("game_id", "home_team_id", "visitor_team_id", "pts_home", "pts_away"), ["game_id"])
    side = lambda team, points: F.struct(F.col(team).alias("team_id"), F.col(points).alias("game_points"))
    return g.select("game_id", F.inline(F.array(side("home_team_id", "pts_home"), side("visitor_team_id", "pts_away"))))


def reconcile_points(details: DataFrame, games: DataFrame) -> DataFrame:
    """Compare the points of each team's box-score lines with its final score in the game.

    ``status`` names the first thing that is wrong: the game or the team in it is
    unknown, there is no score, there are no lines, or the points differ.
    """
    lines = dedup_by_key(details.select("game_id", "player_id", "team_id", "pts"), ["game_id", "player_id"])
    summed = lines.groupBy("game_id", "team_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("pts").alias("line_points"))
    sides = score_sides(games).withColumn("_side", F.lit(True))
    known = games.select("game_id").distinct().withColumn("_known", F.lit(True))
    both = summed.join(sides, ["game_id", "team_id"], "full").join(known, "game_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    both = both.withColumns({"lines": zero("lines"), "line_points": zero("line_points")})
    status = (
        F.when(F.col("_known").isNull(), "unknown_game").when(F.col("_side").isNull(), "unknown_team")
        .when(F.col("game_points").isNull(), "no_score").when(F.col("lines") == 0, "no_lines")
        .when(F.col("line_points") != F.col("game_points"), "points_differ").otherwise("match")
    )
    return both.select("game_id", "team_id", "lines", "line_points", "game_points", status.alias("status"))


def absence_impact(details: DataFrame, games: DataFrame) -> DataFrame:
    """A team's results with a player on the floor and with the same player sitting out, per season.

    A player without points in the line (NULL) sat out.  Games without a score, and
    lines of a team that did not play in their game, do not count.
    """
    lines = dedup_by_key(details.select("game_id", "player_id", "team_id", "pts"), ["game_id", "player_id"])
    g = dedup_by_key(games.select("game_id", "season", "home_team_id", "visitor_team_id", "pts_home", "pts_away"), ["game_id"])
    lead = F.col("pts_home") - F.col("pts_away")
    side = lambda team, margin: F.struct(F.col(team).alias("team_id"), margin.alias("margin"))
    sides = g.where(lead.isNotNull()).select("game_id", "season", F.inline(F.array(side("home_team_id", lead), side("visitor_team_id", -lead))))
    played, won = F.col("pts").isNotNull(), (F.col("margin") > 0).cast("int")
    kinds = {"played": played, "out": ~played}
    compared = lines.join(sides, ["game_id", "team_id"]).groupBy("player_id", "team_id", "season").agg(
        *[F.count_if(kind).alias(f"games_{name}") for name, kind in kinds.items()],
        *[F.avg(F.when(kind, won)).alias(f"win_rate_{name}") for name, kind in kinds.items()],
        *[F.avg(F.when(kind, F.col("margin"))).alias(f"margin_{name}") for name, kind in kinds.items()],
    )
    return compared.withColumn("margin_change", F.col("margin_played") - F.col("margin_out"))
