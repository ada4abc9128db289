"""Scores of the vertices of a weighted graph, where links from highly scored vertices count more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import stored


def link_scores(
    vertices: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, most: int = 500
) -> DataFrame:
    """``id`` and ``score`` of each vertex; scores are positive and add up to 1.

    Each vertex of ``vertices`` (``id``) passes ``damping`` of its score on along
    ``links`` (``giver``, ``taker``, ``weight``), split by weight, and equally to all
    vertices where it has no weight to give.  Every vertex also gets an equal part of
    the rest.  Steps repeat until no score can be off by more than the share
    ``tolerance``; each step is one join and one aggregation over the links.
    """
    links = links.where("weight > 0")
    given = links.groupBy("giver").agg(F.sum("weight").alias("total"))
    shares = stored(links.join(given, "giver").select("giver", "taker", (F.col("weight") / F.col("total")).alias("share")), "shares")
    ids = vertices.select("id").distinct()
    ids = stored(ids.join(given.select(F.col("giver").alias("id"), F.lit(True).alias("gives")), "id", "left"), "vertices")
    n = ids.count()
    scores = ids.select("id", "gives", F.lit(1.0 / max(n, 1)).alias("score"))
    if n == 0:
        return scores.select("id", "score")
    for _ in range(most):
        idle = scores.where("gives IS NULL").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        base = (1 - damping + damping * idle) / n
        moved = shares.join(scores.select(F.col("id").alias("giver"), "score"), "giver")
        received = moved.groupBy(F.col("taker").alias("id")).agg(F.sum(F.col("score") * F.col("share")).alias("received"))
        new = F.lit(base) + damping * F.coalesce("received", F.lit(0.0))
        stepped = scores.join(received, "id", "left").select("id", "gives", new.alias("score"), (F.abs(new - F.col("score")) / new).alias("change"))
        stepped = stored(stepped, "scores")
        worst = stepped.agg(F.max("change").alias("change"), F.max("score").alias("score")).first()
        scores = stepped.drop("change")
        # Changes shrink at least by the share that the equal part has in the largest score.
        if worst["change"] * n * worst["score"] / (1 - damping) <= tolerance:
            return scores.select("id", "score")
    raise RuntimeError(f"scores did not settle in {most} steps")
