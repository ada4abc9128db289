"""Shared pieces of the named jobs: feed access, output folders, partition reads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.publish import DONE, exists, settle
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table


def feed(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The raw feed ``name`` from the folder ``tables``."""
    return read_table(spark, tables, name)


def out_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a fresh folder for this run."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, name)


def partition_value(value) -> str:
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def read_partition(
    spark: SparkSession, path: str, column: str, value, schema: StructType
) -> DataFrame:
    """Read exactly one partition ``column=value`` of a table written by ``write_snapshot``.

    Reading the partition folder itself (not the table with a filter) keeps
    the job's input disjoint from the table it writes, and touches no other
    partition.  A partition that was never written, or not to its end, reads
    as empty: Spark writes no folder for an empty snapshot.
    """
    folder = f"{path}/{column}={partition_value(value)}"
    settle(spark, path)
    if not exists(spark, f"{folder}/{DONE}"):
        return empty(spark, schema)
    data_schema = StructType([f for f in schema.fields if f.name != column])
    part_type = next(f.dataType for f in schema.fields if f.name == column)
    df = spark.read.schema(data_schema).parquet(folder)
    return df.withColumn(column, F.lit(partition_value(value)).cast(part_type)).select(
        *[f.name for f in schema.fields]
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def run_daily_loop(
    spark: SparkSession,
    path: str,
    start: dt.date,
    end: dt.date,
    step: Callable[[dt.date, DataFrame], DataFrame],
    schema: StructType,
    max_days: int | None = None,
) -> None:
    """Advance the snapshot table at ``path`` one day at a time, resuming after a stop.

    ``step(day, yesterday)`` returns the day's snapshot from the previous
    day's written partition (empty before ``start``).  Each day is written
    before the next starts, so a day's plan never reaches back past
    yesterday.  A finished day is recorded under ``path/_loop_log`` (a
    folder Spark's readers skip), also when its snapshot is empty and so has
    no partition; on restart the loop continues after the last recorded day
    and never recomputes a finished one.  ``max_days`` stops after that many
    days.
    """
    from tidemark.operators.upkeep import mark_partition, write_period, written_partitions

    log = f"{path}/_loop_log"
    finished = set(written_partitions(spark, log, "date"))
    todo = days(start, end)
    while todo and todo[0].isoformat() in finished:
        todo.pop(0)
    for n, day in enumerate(todo):
        if max_days is not None and n >= max_days:
            break
        prev = empty(spark, schema) if day == start else read_partition(
            spark, path, "date", day - dt.timedelta(days=1), schema
        )
        write_period(step(day, prev), path, "date", day)
        mark_partition(spark, log, "date", day.isoformat())
