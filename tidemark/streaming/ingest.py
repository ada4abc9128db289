"""Streaming ingestion of the hit feed: clean table, quarantine, cross-batch dedup."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.facts import equal_rows_together
from tidemark.operators.upkeep import write_period, written_partitions
from tidemark.sources.streams import read_table_stream
from tidemark.sources.tables import SCHEMAS


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingestion run keeps its tables and checkpoints."""

    root: str

    @property
    def ingested(self) -> str:
        return f"{self.root}/ingested"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def ingest_web_events(
    spark: SparkSession,
    source: str,
    paths: IngestPaths,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the ingestion until the files present in ``source`` are consumed.

    Distinct rows with an event time go to the ingested table, the others
    unchanged to the quarantine table.  Files may arrive in any order, and hits
    however late: each batch is compared with the rows already ingested for its
    arrival days, as copies of a hit share ``received_at``.  Both tables are
    partitioned by batch, so a batch replayed after a stop replaces its own
    rows: nothing is lost, nothing doubled.
    """
    raw = read_table_stream(spark, source, "web_events", file_glob, max_files_per_trigger)
    cols = [f.name for f in SCHEMAS["web_events"].fields]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_period(batch.where(F.col("event_time").isNull()), paths.quarantine, "batch", batch_id)
        fresh = equal_rows_together(batch.where(F.col("event_time").isNotNull())).distinct()
        earlier = [b for b in written_partitions(session, paths.ingested, "batch") if int(b) < batch_id]
        if earlier:
            arrived = fresh.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
            known = session.read.schema(SCHEMAS["web_events"]).parquet(*[f"{paths.ingested}/batch={b}" for b in earlier])
            known = known.where(F.col("received_at").between(F.lit(arrived["first"]), F.lit(arrived["last"])))
            known = known.select(*[F.col(c).alias(f"_{c}") for c in cols])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols]
            fresh = fresh.join(known, reduce(and_, same), "left_anti")
        write_period(fresh, paths.ingested, "batch", batch_id)

    (
        raw.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", paths.checkpoint("ingested"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The rows ingested so far; none before the first batch."""
    if not written_partitions(spark, path, "batch"):
        return spark.createDataFrame([], SCHEMAS["web_events"])
    return spark.read.schema(SCHEMAS["web_events"]).parquet(path).select(*SCHEMAS["web_events"].fieldNames())
