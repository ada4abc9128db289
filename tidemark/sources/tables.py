"""Declared schemas of the six raw feeds and a batch reader for them.

Reading with a declared schema means no footer sampling or inference on a
large table, and a feed whose files drift from the declared types fails loudly at
the scan instead of producing silently different types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, F, D = StringType(), IntegerType(), LongType(), FloatType(), DateType()
TS = TimestampNTZType()
ID = DecimalType(38, 0)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


_BOX_SCORE_COUNTS = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
    "ast", "stl", "blk", "to", "pf", "pts", "plus_minus",
]

# Column names and types of each feed, as delivered.
SCHEMAS: dict[str, StructType] = {
    "actor_films": _schema(
        ("actor", S), ("actorid", S), ("film", S), ("year", I), ("votes", I), ("rating", F), ("filmid", S)
    ),
    "teams": _schema(
        ("team_id", L), ("abbreviation", S), ("nickname", S), ("city", S), ("arena", S), ("yearfounded", I)
    ),
    "games": _schema(
        ("game_date_est", D), ("game_id", L), ("game_status_text", S), ("home_team_id", L),
        ("visitor_team_id", L), ("season", I), ("pts_home", I), ("pts_away", I), ("home_team_wins", I),
    ),
    "game_details": _schema(
        ("game_id", L), ("team_id", L), ("team_abbreviation", S), ("team_city", S), ("player_id", L),
        ("player_name", S), ("nickname", S), ("start_position", S), ("comment", S), ("min", S),
        *[(c, I) for c in _BOX_SCORE_COUNTS],
    ),
    "web_events": _schema(
        ("url", S), ("referrer", S), ("user_id", ID), ("device_id", ID), ("host", S),
        ("event_time", TS), ("received_at", TS),
    ),
    "devices": _schema(
        ("device_id", ID), ("browser_type", S), ("browser_version_major", I), ("os_type", S), ("device_type", S)
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of feed ``name`` below the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
