"""Basketball box-score jobs: the player-game fact table and its reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.clock import clock_minutes
from tidemark.operators import dimensions as dim
from tidemark.operators import facts
from tidemark.operators.upkeep import assert_unique, key_violations, read_snapshot, write_period, write_snapshot
from tidemark.plans.common import feed, out_path

GAME_FACT = StructType(
    [
        StructField("dim_game_date", DateType()),
        StructField("dim_season", IntegerType()),
        StructField("dim_team_id", LongType()),
        StructField("dim_player_id", LongType()),
        StructField("dim_player_name", StringType()),
        StructField("dim_start_position", StringType()),
        StructField("dim_did_not_dress", BooleanType()),
        StructField("dim_did_not_play", BooleanType()),
        StructField("dim_not_with_team", BooleanType()),
        StructField("dim_is_playing_at_home", BooleanType()),
        StructField("m_minutes", DoubleType()),
        *[StructField(name, IntegerType()) for name in facts.FACT_MEASURES.values()],
    ]
)
FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]


def _details(spark: SparkSession, tables: str) -> DataFrame:
    return feed(spark, tables, "game_details")


def _games(spark: SparkSession, tables: str) -> DataFrame:
    return feed(spark, tables, "games")


def game_fact_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The fact rows as a DataFrame (not written)."""
    return facts.game_fact(_details(spark, tables), _games(spark, tables))


def game_fact_load(
    spark: SparkSession, tables: str, out_dir: str | None = None, seasons: list[int] | None = None
) -> DataFrame:
    """Write the player-game fact table partitioned by season and check its key.

    ``seasons`` reloads only those seasons; their partitions are replaced
    and the others kept.  Returns the written table.
    """
    path = out_path(spark, out_dir, "game_fact")
    rows = game_fact_rows(spark, tables)
    if seasons is None:
        write_snapshot(rows, path, "dim_season", whole=True)
    for season in seasons or []:
        write_period(rows.where(F.col("dim_season") == season), path, "dim_season", season)
    written = read_snapshot(spark, path, GAME_FACT)
    assert_unique(written, FACT_KEY, "game fact")
    return written


def game_details_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One box-score line per (game, team, player), columns unchanged."""
    return facts.dedup_by_key(_details(spark, tables), ["game_id", "team_id", "player_id"])


def player_status_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Did-not-play, did-not-dress and not-with-team flags per distinct line."""
    lines = facts.dedup_by_key(_details(spark, tables).select("game_id", "player_id", "comment"), ["game_id", "player_id"])
    flags = facts.status_flags("comment")
    return lines.select(
        "game_id",
        "player_id",
        "comment",
        flags["did_not_play"].alias("did_not_play"),
        flags["did_not_dress"].alias("did_not_dress"),
        flags["not_with_team"].alias("not_with_team"),
    )


def player_clock_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """The minutes text of each distinct line as fractional minutes."""
    lines = facts.dedup_by_key(_details(spark, tables).select("game_id", "player_id", "min"), ["game_id", "player_id"])
    return lines.select("game_id", "player_id", "min", clock_minutes("min").alias("minutes"))


def player_not_with_team_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per player, the share of fact rows not with the team, highest first."""
    lines = facts.game_lines(_details(spark, tables), _games(spark, tables), "comment")
    flagged = lines.select(F.col("player_id").alias("dim_player_id"), facts.status_flags("comment")["not_with_team"].alias("dim_not_with_team"))
    rate = facts.flag_rate(flagged, "dim_player_id", "dim_not_with_team", "nwt")
    return rate.orderBy(F.col("nwt_share").desc(), F.col("dim_player_id"))


def player_season_over_season(spark: SparkSession, tables: str) -> DataFrame:
    """Each player's points per game in a season next to the previous season's."""
    lines = facts.game_lines(_details(spark, tables), _games(spark, tables), "pts")
    per = lines.groupBy(F.col("player_id").alias("dim_player_id"), F.col("season").alias("dim_season")).agg(
        F.count("pts").alias("games_played"), F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("points")
    )
    ppg = F.when(F.col("games_played") > 0, F.col("points") / F.col("games_played")).cast("double")
    return dim.period_over_period(
        per, "dim_player_id", "dim_season", {"ppg": ppg}, carry=["games_played", "points"]
    )


def team_season_records(spark: SparkSession, tables: str) -> DataFrame:
    """Wins and losses per team and season, home and away."""
    return facts.season_records(_games(spark, tables))


def game_details_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Box-score keys (game, team, player) occurring more than once or with a NULL part."""
    return key_violations(_details(spark, tables), ["game_id", "team_id", "player_id"], "lines")


def games_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Game ids occurring more than once in the games feed."""
    return key_violations(_games(spark, tables), ["game_id"], "rows")


def player_team_history(spark: SparkSession, tables: str) -> DataFrame:
    """One row per player and spell with a team, in order."""
    return facts.team_spells(_details(spark, tables), _games(spark, tables), feed(spark, tables, "teams"))


def player_absence_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Who is missed: each team's results with and without a player, season by season."""
    return facts.absence_impact(_details(spark, tables), _games(spark, tables))


def box_score_reconciliation(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Check box-score points against final scores, per game and team.

    Writes the report to ``report/`` below ``out_dir``, and the lines that fit no
    game, or no side of their game, to ``quarantine/``; a rerun replaces both.
    """
    root = out_path(spark, out_dir, "box_score_reconciliation")
    report = facts.reconcile_points(_details(spark, tables), _games(spark, tables))
    report.write.mode("overwrite").parquet(f"{root}/report")
    written = spark.read.schema(report.schema).parquet(f"{root}/report")
    astray = written.where(F.col("status").isin("unknown_game", "unknown_team")).select("game_id", "team_id", "status")
    lines = facts.dedup_by_key(_details(spark, tables), ["game_id", "player_id"])
    lines.join(astray, ["game_id", "team_id"]).write.mode("overwrite").parquet(f"{root}/quarantine")
    return written
