"""Return forecasts against what users did, and traffic alerts on counts made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from conftest import tables
from tidemark.operators.alerts import unusual_days
from tidemark.operators.returning import return_probability

WEEK = dt.date(2023, 2, 22)


def forecast(hits):
    return {int(r[0]): r[1] for r in return_probability(hits, "user_id", "event_time", WEEK).collect()}


def test_forecasts_tell_who_returns(spark):
    hits = spark.read.parquet(f"{tables('sf0.1')}/web_events.parquet")
    rated = forecast(hits)
    in_week = (F.col("event_time") >= F.lit(WEEK)) & (F.col("event_time") < F.lit(WEEK + dt.timedelta(days=7)))
    back = {int(r[0]) for r in hits.where(in_week & F.col("user_id").isNotNull()).select("user_id").distinct().collect()}
    chance, returned = np.array(list(rated.values())), np.array([user in back for user in rated])
    assert ((chance >= 0) & (chance <= 1)).all()
    others = np.sort(chance[~returned])
    below = np.searchsorted(others, chance[returned], "left") + np.searchsorted(others, chance[returned], "right")
    assert below.mean() / 2 / len(others) > 0.7
    assert ((chance - returned) ** 2).mean() < 0.95 * returned.mean() * (1 - returned.mean())


def test_later_hits_change_no_forecast(spark):
    hits = spark.read.parquet(f"{tables('sf0.01')}/web_events.parquet")
    whole, past = forecast(hits), forecast(hits.where(F.col("event_time") < F.lit(WEEK)).repartition(5))
    assert whole.keys() == past.keys() and max(abs(whole[u] - past[u]) for u in whole) < 1e-3


def test_users_without_examples_get_an_even_chance(spark):
    hits = spark.createDataFrame([(1, dt.datetime(2023, 2, 21)), (None, dt.datetime(2023, 1, 1)), (2, None)], "user_id int, event_time timestamp_ntz")
    assert forecast(hits) == {1: 0.5}
    assert forecast(hits.where("user_id = 5")) == {}


def test_floods_and_outages_are_flagged(spark):
    first, end = dt.date(2023, 1, 1), dt.date(2023, 1, 10)
    counts = [("a", first + dt.timedelta(days=i), n) for i, n in enumerate([10, 12, 10, 12, 100, 11, 10]) if n]
    daily = spark.createDataFrame([*counts, ("new", end, 5)], "host string, date date, hits bigint")
    found = {r["date"].day: tuple(r)[2:] for r in unusual_days(daily, "host", "hits", end, history=4).collect()}
    assert found[5] == (100, 11.0, 1.0, "high") and found[6] == (11, 12.0, 1.0, None)
    assert found[8] == (0, 11.5, 1.0, "low") and sorted(found) == [5, 6, 7, 8, 9, 10]
