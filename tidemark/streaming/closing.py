"""Counts per period that are published once the period closes, and corrected when hits come after that.

A hit is *on time* for its period (a user's day, a host's hour) when it was
received before the period's deadline, else *late*; when its file is read plays no
part.  A period *closes* when the feed has got past its deadline.  Files may come in
any order, so hits of both kinds can still turn up for a closed period: its published
counts are then replaced by the right ones.

Everything is kept in tables rather than in the state store.  Each micro-batch adds
one count per key and period to ``counts``, partitioned by day and batch, so a replayed
batch replaces its own counts; what is published for a day is the sum of them.  A batch
reads only the days that it touches or closes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from tidemark.operators import publish
from tidemark.operators.upkeep import mark_partition, read_snapshot, write_period, write_snapshot, written_partitions


@dataclass(frozen=True)
class PeriodCounts:
    """The counts kept below ``root``.

    ``keys`` name what is counted; periods are ``length`` long, and a hit is on time
    within ``grace`` of their start.  Hits may be read up to ``disorder`` later than
    others received at the same time before that leads to a correction.

    Tables: ``counts`` (by day and batch), ``published`` (by day: closed periods with
    ``on_time_hits`` and ``late_hits``), ``corrections`` (by batch: what was added to
    periods after they had closed) and ``clock`` (how far each batch had got).
    """

    root: str
    keys: Sequence[StructField]
    length: dt.timedelta
    grace: dt.timedelta
    disorder: dt.timedelta

    @property
    def names(self) -> list[str]:
        return [k.name for k in self.keys]

    @property
    def schema(self) -> StructType:
        counts = [StructField("on_time_hits", LongType()), StructField("late_hits", LongType())]
        return StructType([*self.keys, StructField("start", TimestampNTZType()), *counts, StructField("date", DateType())])

    def on_time(self):
        """Whether a hit with ``start`` and ``received_at`` is on time."""
        return F.col("received_at") < F.col("start") + F.lit(self.grace)

    def add(self, hits: DataFrame, batch: int, latest: dt.datetime | None) -> list[dt.date]:
        """Count the hits of one batch, and publish what closes or changes; returns the days published anew.

        ``hits`` has the keys, the ``start`` of its period, and ``received_at``.
        ``latest`` is when the newest row of the batch was received.
        """
        spark, table = hits.sparkSession, f"{self.root}/counts"
        counts = hits.groupBy(*self.names, "start").agg(
            F.count_if(self.on_time()).alias("on_time_hits"), F.count_if(~self.on_time()).alias("late_hits")
        )
        counts = counts.withColumn("date", F.to_date("start")).withColumn("batch", F.lit(batch)).hint("rebalance", "date")
        staged = publish.incoming(table)
        counts.write.partitionBy("date", "batch").parquet(staged)
        touched = {dt.date.fromisoformat(p.split("/")[0].removeprefix("date=")) for p in publish.publish(spark, table, staged)}
        before, now = self._clock(spark, batch, latest)
        if now is None:
            return []
        known = {dt.date.fromisoformat(name.removeprefix("date=")) for name in publish.partitions(spark, table)}
        days = sorted(d for d in known if self._closes(d, before, now) or (d in touched and dt.datetime.combine(d, dt.time()) <= now))
        if not days:
            return []
        if before is not None and min(touched, default=dt.date.max) <= before.date():
            self._log_corrections(spark, sorted(touched), batch, before)
        closed = self._read(spark, days).where((F.col("batch") <= batch) & (F.col("start") <= F.lit(now)))
        write_snapshot(self._totals(closed), f"{self.root}/published", "date")
        return days

    def _clock(self, spark: SparkSession, batch: int, latest: dt.datetime | None) -> tuple[dt.datetime | None, dt.datetime | None]:
        """Up to which start periods were closed before this batch, and are with it."""
        log, epoch = f"{self.root}/clock", dt.datetime(1970, 1, 1)
        if latest is not None:
            mark_partition(spark, log, "batch", f"{batch}-{(latest - epoch) // dt.timedelta(microseconds=1)}")
        seen = [tuple(map(int, v.split("-", 1))) for v in written_partitions(spark, log, "batch")]

        def closed(received: list[int]) -> dt.datetime | None:
            return epoch + dt.timedelta(microseconds=max(received)) - self.grace - self.disorder if received else None

        return closed([r for b, r in seen if b < batch]), closed([r for b, r in seen if b <= batch])

    def _closes(self, day: dt.date, before: dt.datetime | None, now: dt.datetime) -> bool:
        """Whether a period of the day has closed since ``before``."""
        first = dt.datetime.combine(day, dt.time())
        starts = (first + i * self.length for i in range(dt.timedelta(days=1) // self.length))
        return any(s <= now and (before is None or s > before) for s in starts)

    def _totals(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.names, "start", "date").agg(*[F.sum(c).alias(c) for c in ("on_time_hits", "late_hits")])

    def _read(self, spark: SparkSession, days: Sequence[dt.date]) -> DataFrame:
        table = f"{self.root}/counts"
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        return spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/date={d}" for d in days])

    def _log_corrections(self, spark: SparkSession, days: Sequence[dt.date], batch: int, before: dt.datetime) -> None:
        added = self._read(spark, days).where((F.col("batch") == batch) & (F.col("start") <= F.lit(before)))
        write_period(added, f"{self.root}/corrections", "batch", batch)

    def published(self, spark: SparkSession, days: Sequence[dt.date] | None = None) -> DataFrame:
        """The published counts, of the given days or all."""
        table = f"{self.root}/published"
        if not written_partitions(spark, table, "date"):
            return spark.createDataFrame([], self.schema)
        rows = read_snapshot(spark, table, self.schema)
        return rows if days is None else rows.where(F.col("date").isin(*days))

    def so_far(self, spark: SparkSession) -> DataFrame:
        """The counts of all periods, those that are still open too."""
        days = [dt.date.fromisoformat(n.removeprefix("date=")) for n in publish.partitions(spark, f"{self.root}/counts")]
        if not days:
            return spark.createDataFrame([], self.schema)
        return self._totals(self._read(spark, days))
