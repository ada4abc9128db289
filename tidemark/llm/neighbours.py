"""Nearest neighbours by largest inner product, found through a few random projections.

One more coordinate turns the inner product into a distance.  Gaussian projections
of a distance follow a chi-square law, so a kd-tree over the projections can be
searched outwards until a nearer neighbour is very unlikely to be left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.vectors import matrix, usable
from tidemark.operators.components import stored

PROJECTIONS = 8
LEAF = 256


def chi_square(x: np.ndarray) -> np.ndarray:
    """Share of a chi-square law with ``PROJECTIONS`` (an even number of) degrees of freedom below ``x``."""
    half, term, total = x / 2, np.ones_like(x), np.zeros_like(x)
    for i in range(PROJECTIONS // 2):
        total += term
        term = term * half / (i + 1)
    return 1 - np.exp(-half) * total


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """The rows of ``points`` in the leaves of a kd-tree: halves along the widest side."""
    waiting, done = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        side = np.ptp(points[rows], axis=0).argmax()
        order = np.argpartition(points[rows, side], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def search(ids: np.ndarray, rows: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int, longest: float, sure: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the ``k`` best rows found for each query, itself left out.

    Leaves are visited from the nearest projected box outwards.  A query stops once
    a row as near as its ``k``-th best would with probability ``sure`` have been met.
    """
    norms = (rows * rows).sum(1)
    turn = np.random.default_rng(5).normal(size=(rows.shape[1] + 1, PROJECTIONS))
    points = np.column_stack([rows, np.sqrt(np.maximum(longest - norms, 0))]) @ turn
    wanted = queries @ turn[:-1]
    parts = leaves(points)
    low, high = np.array([points[p].min(0) for p in parts]), np.array([points[p].max(0) for p in parts])
    away = np.stack([(np.maximum(np.maximum(a - wanted, wanted - b), 0) ** 2).sum(1) for a, b in zip(low, high)], axis=1)
    order = np.argsort(away, axis=1)
    best = np.full((len(queries), k), -np.inf)
    own, active, found = (queries * queries).sum(1), np.arange(len(queries)), []
    for turn_at in range(len(parts)):
        leaf = order[active, turn_at]
        # Squared distance of the k-th best so far; infinite until there are k.
        distance = np.maximum(own[active] + longest - 2 * best[active].min(1), 1e-12)
        going = chi_square(away[active, leaf] / distance) < sure
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for number in np.unique(leaf):
            at, part = active[leaf == number], parts[number]
            scores = queries[at] @ rows[part].T
            scores[ids[part] == asked[at, None]] = -np.inf
            hit = (scores >= best[at].min(1)[:, None] - 1e-9) & (scores > -np.inf)
            q, r = np.nonzero(hit)
            found.append(np.stack([at[q], part[r]]))
            best[at] = -np.partition(-np.hstack([best[at], scores]), k - 1, axis=1)[:, :k]
    q, r = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    keep = np.concatenate([(queries[q[i : i + 65536]] * rows[r[i : i + 65536]]).sum(1) for i in range(0, len(q), 65536)]) if len(q) else np.empty(0)
    ranked = np.lexsort((ids[r], -keep, q))
    q, r, keep = q[ranked], r[ranked], keep[ranked]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], r[place < k], keep[place < k]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, sure: float = 0.99, vec_id: str = "vec_id", vector: str = "embedding", block: int = 16_384, asked: int = 8192
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query, except the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller id; all rows, if there are fewer than ``k``.  Null ids and vectors that
    are null, zero, or hold null or non-finite numbers take no part; a query meets
    only vectors of its own length.  Every row is indexed, in blocks of about
    ``block`` rows; every block answers all queries, ``asked`` at a time.
    """
    def narrow(frame: DataFrame) -> DataFrame:
        rows = frame.select(frame[vec_id].cast("long").alias("id"), frame[vector].alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("width", F.size("vector"))

    rows, wanted = stored(narrow(vectors), "vectors"), stored(narrow(queries), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda t, v: t + v.cast("double") * v)
    size = rows.agg(F.count("*").alias("n"), F.max(square).alias("longest")).first()
    blocks, turns = size["n"] // block + 1, wanted.count() // asked + 1
    longest = (size["longest"] or 0.0) * (1 + 1e-12)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    share = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    indexed = rows.withColumn("block", share(blocks, 1)).withColumn("turn", spread(turns))
    sent = wanted.withColumn("turn", share(turns, 2)).withColumn("block", spread(blocks))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        ids, asking = left["id"].to_numpy(), right["id"].to_numpy()
        q, r, score = search(ids, matrix(left["vector"].combine_chunks()), asking, matrix(right["vector"].combine_chunks()), k, longest, sure)
        return pa.table([pa.array(asking[q]), pa.array(ids[r]), pa.array(score)], names)

    keys = ["width", "block", "turn"]
    met = indexed.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score double")
    ranked = met.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
