"""Actor dimension jobs over the film-credit feed.

``actors`` is the cumulative yearly dimension (films so far, career quality
class, active flag) and ``actors_history_scd`` its type-2 history of quality
class and active flag.  The history can be built in one pass as of a year,
advanced one year at a time, or maintained by a resumable yearly loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tidemark.operators import dimensions as dim
from tidemark.operators.upkeep import (
    assert_domains,
    assert_unique,
    key_violations,
    mark_partition,
    read_snapshot,
    write_period, write_snapshot,
    written_partitions,
)
from tidemark.plans.common import feed, out_path, read_partition

# Years of the actor dimension load.
FIRST_YEAR = 1970
LAST_YEAR = 2021
# The as-of year of the one-pass history and the year the increment advances to.
HISTORY_YEAR = 2020
INCREMENT_YEAR = 2021
# The year looked up in the history.
LOOKUP_YEAR = 2010

FILM_FIELDS = ("film", "votes", "rating", "filmid")
TRACKED = ("quality_class", "is_active")
CARRIED = {"actor_name": "actor"}

FILM = StructType(
    [
        StructField("film", StringType()),
        StructField("votes", IntegerType()),
        StructField("rating", FloatType()),
        StructField("filmid", StringType()),
    ]
)
ACTORS = StructType(
    [
        StructField("actor", StringType()),
        StructField("actorid", StringType()),
        StructField("films", ArrayType(FILM)),
        StructField("year", IntegerType()),
        StructField("quality_class", StringType()),
        StructField("is_active", BooleanType()),
    ]
)
ACTORS_HISTORY = StructType(
    [
        StructField("actorid", StringType()),
        StructField("actor_name", StringType()),
        StructField("quality_class", StringType()),
        StructField("is_active", BooleanType()),
        StructField("start_date", IntegerType()),
        StructField("end_date", IntegerType()),
        StructField("current_year", IntegerType()),
    ]
)


def _credits(spark: SparkSession, tables: str) -> DataFrame:
    return feed(spark, tables, "actor_films")


def _states(spark: SparkSession, tables: str, start: int = FIRST_YEAR, end: int = LAST_YEAR) -> DataFrame:
    return dim.period_states(_credits(spark, tables), "actorid", "year", FILM_FIELDS, "rating", start, end, name="actor")


def actors_dimension(spark: SparkSession, tables: str, start: int = FIRST_YEAR, end: int = LAST_YEAR) -> DataFrame:
    """The ``actors`` rows for ``[start, end]`` as a DataFrame (not written)."""
    return dim.cumulative_dimension(
        _credits(spark, tables), "actorid", "actor", "year", FILM_FIELDS, "rating", start, end
    )


def check_actors(df: DataFrame) -> None:
    assert_unique(df, ["actorid", "year"], "actors")
    assert_domains(df, {"quality_class": dim.QUALITY_CLASSES}, ["quality_class", "is_active"], "actors")


def actors_cumulative_backfill(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    start: int = FIRST_YEAR,
    end: int = LAST_YEAR,
    years: list[int] | None = None,
) -> DataFrame:
    """Build and write the cumulative actor dimension, one partition per year.

    ``years`` rewrites only those partitions (the whole history is still
    read, since every year accumulates all earlier credits).  The written
    table is checked for a unique (actorid, year) and valid classes.
    """
    path = out_path(spark, out_dir, "actors")
    df = actors_dimension(spark, tables, start, end)
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    write_snapshot(df, path, "year")
    written = read_snapshot(spark, path, ACTORS)
    check_actors(written)
    return written


def actor_year_spine(spark: SparkSession, tables: str) -> DataFrame:
    """One row per actor and year from its first credit year (at least 1970) through 2021."""
    return _states(spark, tables).select(
        "actorid", "year", F.col("first_period").alias("first_year")
    )


def actor_cumulative_films(spark: SparkSession, tables: str) -> DataFrame:
    """Per actor and year, every film credited up to that year."""
    return _states(spark, tables).select(
        "actorid", "year", F.col("items").alias("films"), F.size("items").alias("n_films")
    )


def actor_quality_class(spark: SparkSession, tables: str) -> DataFrame:
    """Per actor and year, the career mean rating so far and its class."""
    s = _states(spark, tables)
    return s.select(
        "actorid",
        "year",
        F.when(F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count")).alias("mean_rating"),
        dim.classify_mean(F.col("rating_sum"), F.col("rating_count")).alias("quality_class"),
    )


def actor_is_active(spark: SparkSession, tables: str) -> DataFrame:
    """Per actor and year, whether it has a credit in exactly that year."""
    return _states(spark, tables).select(
        "actorid", "year", "is_active", F.col("items_in_period").alias("credits_in_year")
    )


def actor_change_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Where an actor's class or active flag changes, and the numbered streaks."""
    streaks = dim.change_streaks(actors_dimension(spark, tables), "actorid", "year", TRACKED)
    return streaks.select(
        "actorid",
        "year",
        "quality_class",
        "is_active",
        "prev_quality_class",
        "prev_is_active",
        "changed",
        "streak_id",
    )


def actors_history(spark: SparkSession, tables: str, as_of: int) -> DataFrame:
    """The type-2 history as of ``as_of`` in one pass (not written)."""
    return dim.scd2_backfill(actors_dimension(spark, tables, FIRST_YEAR, as_of), "actorid", "year", TRACKED, CARRIED, as_of)


def check_history(df: DataFrame) -> None:
    assert_unique(df, ["actorid", "start_date"], "actors_history_scd")


def actors_scd_backfill(
    spark: SparkSession, tables: str, out_dir: str | None = None, as_of: int = HISTORY_YEAR
) -> DataFrame:
    """Build the history as of ``as_of`` and write it as that year's partition."""
    path = out_path(spark, out_dir, "actors_history_scd")
    write_snapshot(actors_history(spark, tables, as_of), path, "current_year")
    written = read_partition(spark, path, "current_year", as_of, ACTORS_HISTORY)
    check_history(written)
    return written


def _advance(spark: SparkSession, history_path: str, actors_path: str, year: int) -> DataFrame:
    prev = read_partition(spark, history_path, "current_year", year - 1, ACTORS_HISTORY)
    snap = read_partition(spark, actors_path, "year", year, ACTORS)
    nxt = dim.scd2_increment(prev, snap, "actorid", "year", TRACKED, CARRIED, year, dense=True)
    write_period(nxt, history_path, "current_year", year)
    return read_partition(spark, history_path, "current_year", year, ACTORS_HISTORY)


def _ensure_actors(spark: SparkSession, tables: str, actors_path: str, years: list[int]) -> None:
    """Write the dimension partitions of ``years`` that the table at ``actors_path`` lacks."""
    have = {int(v) for v in written_partitions(spark, actors_path, "year")}
    missing = [y for y in years if y not in have]
    if missing:
        df = actors_dimension(spark, tables, FIRST_YEAR, max(years)).where(F.col("year").isin(missing))
        write_snapshot(df, actors_path, "year")


def actors_scd_increment(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    year: int = INCREMENT_YEAR,
) -> DataFrame:
    """Advance the history from ``year - 1`` to ``year`` with that year's snapshot only.

    Below ``out_dir``: ``actors/`` (the dimension by year) and
    ``actors_history_scd/`` (the history by as-of year).  Missing inputs are
    built first: the dimension partition of ``year`` and the one-pass history
    as of ``year - 1``.  The result is written as the ``year`` partition; a
    rerun replaces it.
    """
    root = out_path(spark, out_dir, "actors_scd")
    actors_path, history_path = f"{root}/actors", f"{root}/actors_history_scd"
    _ensure_actors(spark, tables, actors_path, [year])
    if str(year - 1) not in written_partitions(spark, history_path, "current_year"):
        write_snapshot(actors_history(spark, tables, year - 1), history_path, "current_year")
    result = _advance(spark, history_path, actors_path, year)
    check_history(result)
    return result


def actors_scd_yearly_loop(
    spark: SparkSession,
    tables: str,
    out_dir: str | None = None,
    start: int = FIRST_YEAR,
    end: int = LAST_YEAR,
    max_years: int | None = None,
) -> DataFrame:
    """Maintain the history one increment per year from ``start`` to ``end``, resumably.

    The first year's history is its snapshot rows as one-year streaks.  Each
    later year reads the previous year's written history and that year's
    dimension partition and writes its own history partition, so the plan of
    a year never reaches back further.  Each finished year is recorded under
    ``actors_history_scd/_loop_log`` (also a year whose history is empty and
    so has no partition); on restart recorded years are skipped and never
    recomputed.  ``max_years`` stops after
    that many increments.
    """
    root = out_path(spark, out_dir, "actors_scd_loop")
    actors_path, history_path = f"{root}/actors", f"{root}/actors_history_scd"
    years = list(range(start, end + 1))
    _ensure_actors(spark, tables, actors_path, years)
    log = f"{history_path}/_loop_log"
    done = {int(v) for v in written_partitions(spark, log, "current_year")}
    todo = list(years)
    while todo and todo[0] in done:
        todo.pop(0)
    for n, year in enumerate(todo):
        if max_years is not None and n >= max_years:
            break
        if year == start:
            snap = read_partition(spark, actors_path, "year", year, ACTORS)
            first = dim.scd2_backfill(snap, "actorid", "year", TRACKED, CARRIED, year)
            write_period(first, history_path, "current_year", year)
        else:
            _advance(spark, history_path, actors_path, year)
        mark_partition(spark, log, "current_year", str(year))
    return read_partition(spark, history_path, "current_year", end, ACTORS_HISTORY)


def actor_class_as_of(spark: SparkSession, tables: str, year: int = LOOKUP_YEAR, as_of: int = LAST_YEAR) -> DataFrame:
    """Each actor's class and active flag in ``year``, looked up in the history as of ``as_of``."""
    return dim.as_of_lookup(actors_history(spark, tables, as_of), year).select(
        "actorid", "actor_name", "quality_class", "is_active", "start_date", "end_date"
    )


def actor_class_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Actors moving between quality classes from one year to the next, per pair of classes."""
    return dim.class_transitions(actors_dimension(spark, tables), "actorid", "year", "quality_class")


def actor_year_over_year(spark: SparkSession, tables: str) -> DataFrame:
    """Each actor's credits and mean rating in a year next to the previous year's."""
    s = _states(spark, tables)
    mean = F.when(F.col("period_rating_count") > 0, F.col("period_rating_sum") / F.col("period_rating_count"))
    pop = dim.period_over_period(
        s, "actorid", "year", {"films_in_year": F.col("items_in_period"), "mean_rating_in_year": mean}
    )
    return pop.select(
        "actorid",
        "year",
        "films_in_year",
        "prev_films_in_year",
        "mean_rating_in_year",
        F.col("prev_mean_rating_in_year").alias("prev_mean_rating"),
        F.col("mean_rating_in_year_change").alias("rating_change"),
    )


def actor_films_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Credits whose (actorid, filmid) repeats or has a NULL actor id."""
    return key_violations(_credits(spark, tables), ["actorid", "filmid"], "credits")


def film_cast_at_release(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each film's cast were stars, good, average, bad or newcomers before its year.

    Only earlier years decide an actor's class, so neither the film itself nor
    another one of its year affects how its cast is described.
    """
    credits = _credits(spark, tables)
    known = dim.class_before(credits, "actorid", "year", "rating", FIRST_YEAR)
    in_range = F.col("actorid").isNotNull() & F.col("year").between(FIRST_YEAR, LAST_YEAR)
    cast = credits.where(in_range).select("actorid", "filmid", "year", "film", "rating").distinct()
    columns = {"star": "stars", "good": "good", "average": "average", "bad": "bad"}
    return cast.join(known, ["actorid", "year"]).groupBy("filmid", "year").agg(
        F.max("film").alias("film"),
        F.count(F.lit(1)).alias("cast_size"),
        *[F.count_if(F.col("class_before") == name).alias(column) for name, column in columns.items()],
        F.count_if(F.col("class_before").isNull()).alias("newcomers"),
        F.avg(F.col("rating").cast("double")).alias("rating"),
    )
