"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read again, so that a lost executor costs no recomputation."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(edges: DataFrame, most: int = 40) -> DataFrame:
    """``id`` and ``root`` (the smallest id reachable) of every id in ``edges`` (``id``, ``root``).

    Alternates between linking larger neighbours and all smaller neighbours to the
    smallest one, until every component is a star.  Ids that occur in no edge, or
    only in an edge to themselves, are not returned.
    """
    edges = edges.where("id != root").select(F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")).distinct()
    edges = stored(edges, "links")
    totals = (F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(20,0)")))
    before = edges.agg(*totals).first()
    for _ in range(most):
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.min("root").alias("low")).select(F.col("id").alias("node"), F.least("id", "low").alias("low"))
        large = both.where("root > id").join(lowest, F.col("id") == F.col("node")).select(F.col("root").alias("id"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("id").agg(F.min("root").alias("low"))
        small = large.join(lowest.withColumnRenamed("id", "node"), F.col("id") == F.col("node")).where("root != low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = stored(small.union(lowest.select("id", F.col("low").alias("root"))).distinct(), "links")
        after = edges.agg(*totals).first()  # equal where nothing changed
        if after == before:
            return edges
        before = after
    raise RuntimeError(f"components did not settle in {most} rounds")
