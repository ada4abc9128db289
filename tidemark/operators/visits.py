"""Visits: hits of one entity that follow each other without a long pause.

Hits are first reduced to half-hour slots, in which no pause can end a visit.
Only slots, a bounded number for each entity, are then put in order, so an
entity with a large share of all hits is never sorted as one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE = "INTERVAL 30 MINUTES"
SLOT = ["_day", "_half_hour"]


def _slots(hits: DataFrame, key: str, time: str, place: str) -> DataFrame:
    """One row per entity and half hour: hits, first and last hit, and whether a visit starts there."""
    hit = F.struct(F.col(time).alias("time"), F.col(place).alias("place"))
    slots = hits.groupBy(key, *_slot(time)).agg(F.min(hit).alias("first"), F.max(hit).alias("last"), F.count(F.lit(1)).alias("hits"))
    before = F.lag("last").over(Window.partitionBy(key).orderBy(*SLOT))
    slots = slots.withColumn("before", before)
    return slots.withColumn("starts", F.col("before").isNull() | (F.col("first.time") - F.col("before.time") > F.expr(PAUSE)))


def _slot(time: str) -> list[Column]:
    half = F.hour(time) * 2 + (F.minute(time) >= 30).cast("int")
    return [F.to_date(time).alias(SLOT[0]), half.alias(SLOT[1])]


def sessions(hits: DataFrame, key: str, time: str, url: str) -> DataFrame:
    """One row per visit: its start and end, its hits, and the first and last url.

    A visit ends with a pause of more than 30 minutes.  Hits of the same time are
    ordered by url.  ``key`` and ``time`` must not be NULL.
    """
    so_far = Window.partitionBy(key).orderBy(*SLOT).rowsBetween(Window.unboundedPreceding, 0)
    numbered = _slots(hits, key, time, url).withColumn("_visit", F.count_if("starts").over(so_far))
    visits = numbered.groupBy(key, "_visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"))
    return visits.select(
        key, F.col("first.time").alias("session_start"), F.col("last.time").alias("session_end"), "hits",
        F.col("first.place").alias("entry_url"), F.col("last.place").alias("exit_url"),
    )


def section(url: str) -> Column:
    """The first path part of a relative url, without query and fragment; '' if there is none."""
    path = F.regexp_extract(url, r"^[^?#]*", 0)
    return F.coalesce(F.get(F.split(path, "/"), F.lit(1)), F.lit(""))


def steps(hits: DataFrame, key: str, time: str, url: str) -> DataFrame:
    """How often, and by how many entities, one section followed another within a visit.

    A visit enters from NULL and leaves to NULL.  Steps within a half-hour slot and
    steps between slots are found apart and counted per entity before they are added up.
    """
    in_slot = Window.partitionBy(key, *SLOT).orderBy(time, url)
    inner = hits.select(key, time, url, *_slot(time)).withColumn("_previous", F.lag(url).over(in_slot)).where("_previous IS NOT NULL")
    inner = inner.select(key, section("_previous").alias("from_section"), section(url).alias("to_section"))
    slots = _slots(hits, key, time, url)
    is_last = F.lead("hits").over(Window.partitionBy(key).orderBy(*SLOT)).isNull()
    slots = slots.select(key, "starts", is_last.alias("is_last"), section("before.place").alias("left"), section("first.place").alias("entered"), section("last.place").alias("last"), F.col("before").isNotNull().alias("follows"))
    nowhere = F.lit(None).cast("string")
    step = lambda when, origin, target: F.when(when, F.struct(origin.alias("from_section"), target.alias("to_section")))
    moves = F.array(
        step(~F.col("starts"), F.col("left"), F.col("entered")),
        step(F.col("starts"), nowhere, F.col("entered")),
        step(F.col("starts") & F.col("follows"), F.col("left"), nowhere),
        step(F.col("is_last"), F.col("last"), nowhere),
    )
    between = slots.select(key, F.inline(F.array_compact(moves)))
    per_entity = inner.unionByName(between).groupBy("from_section", "to_section", key).agg(F.count(F.lit(1)).alias("steps"))
    return per_entity.groupBy("from_section", "to_section").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("users"))
