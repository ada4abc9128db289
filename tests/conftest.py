"""Shared fixtures: one local Spark session, the feed folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tidemark.session import build_session, checkpoint_root

FEEDS = ["actor_films", "teams", "games", "game_details", "web_events", "devices"]


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd feed folders."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, **{"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    try:
        checkpoint_root(session)
    except RuntimeError:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(tables(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck("sf0.01")
