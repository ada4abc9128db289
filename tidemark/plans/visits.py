"""Visits to the site and the ways users take through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import visits
from tidemark.plans.common import feed


def _hits(spark: SparkSession, tables: str) -> DataFrame:
    """The hits of known users, each delivery once."""
    return feed(spark, tables, "web_events").where("user_id IS NOT NULL AND event_time IS NOT NULL").distinct()


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's visits: a pause of more than 30 minutes starts a new one."""
    return visits.sessions(_hits(spark, tables), "user_id", "event_time", "url")


def user_journeys(spark: SparkSession, tables: str) -> DataFrame:
    """Steps from one section of the site to the next within visits, with entries and exits."""
    return visits.steps(_hits(spark, tables), "user_id", "event_time", "url")
