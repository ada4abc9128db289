"""Embedding near-duplicates by spherical-cap filters.

Filter directions are the combinations of two small random codebooks, one for
each half of a rotated vector.  So every vector can list all directions within
its cap from a few sums of two products.  Vectors that are close share such a
direction almost surely; they meet there and are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import in_blocks, local_roots, map_groups, pairs
from tidemark.operators.components import components, stored


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit(vectors: pa.Array) -> np.ndarray:
    """The same with length one."""
    rows = matrix(vectors)
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def usable(vector):
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


class Caps:
    """Filter directions for vectors of ``width`` numbers.

    ``codes`` words in each codebook give ``codes`` squared directions; the cap is
    as wide as it takes for a vector to lie in about ``each`` of them.
    """

    def __init__(self, width: int, codes: int, each: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.codes, self.turn = codes, np.linalg.qr(rng.normal(size=(width, width)))[0]
        self.half = width // 2
        books = [rng.normal(size=(codes, w)) for w in (self.half, width - self.half)]
        self.books = [b / np.maximum(np.linalg.norm(b, axis=1), 1e-12)[:, None] for b in books]
        self.least = NormalDist(0, sqrt(2 / width)).inv_cdf(1 - min(0.5, each / codes**2))

    def list(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, direction) of all directions within each row's cap; at least its nearest."""
        turned = rows @ self.turn
        first, second = turned[:, : self.half] @ self.books[0].T, turned[:, self.half :] @ self.books[1].T
        order = np.argsort(-second, axis=1)
        second = np.take_along_axis(second, order, axis=1)
        least = np.minimum(self.least, first.max(1) + second[:, 0])
        row, code = np.nonzero(first + second[:, :1] >= least[:, None])
        lengths = (second[row] + first[row, code][:, None] >= least[row][:, None]).sum(1)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        row, code = np.repeat(row, lengths), np.repeat(code, lengths)
        return row, code * self.codes + order[row, place]


def near_duplicates(
    vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", each: float = 40.0, meeting: float = 8.0
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept`` (it is
    the component's smallest).  Rows without label, and vectors that are null, of
    zero length or hold null or non-finite numbers, link with nothing.  Equal
    vectors are compared once and counted as often as they occur.  ``each`` is the
    number of filter directions a vector meets others in, ``meeting`` about how
    many vectors meet in one.
    """
    rows = vectors.select(vectors[vec_id].cast("long").alias("vec_id"), vectors[vector].cast("array<double>").alias("vector"), vectors[label].alias("label"))
    good = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    copy = F.when(good, F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64("vector", "label").alias("b")))
    rows = rows.withColumn("copy", copy)
    of_copies = rows.where("copy IS NOT NULL").groupBy("copy").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"),
        F.first("vector").cast("array<float>" if dict(vectors.dtypes)[vector] == "array<float>" else "array<double>").alias("vector"),
        F.first("label").alias("label"), F.first(F.size("vector")).alias("width"),
    )
    apart = stored(of_copies, "vectors")
    sizes = apart.groupBy("width", "label").count().groupBy("width").agg(F.max("count").alias("n")).collect()
    caps = {r["width"]: Caps(r["width"], max(8, ceil(sqrt(r["n"] * each / meeting))), each) for r in sizes}
    kind = apart.schema["vector"].dataType.simpleString()

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                for at in range(0, own.num_rows, 512):
                    part = own.slice(at, 512)
                    row, direction = caps[width].list(unit(part.column("vector")))
                    part = part.take(pa.array(row))
                    yield pa.record_batch([part.column(c) for c in ("id", "label", "width", "vector")] + [pa.array(direction), pa.array(np.ones(len(row), np.int64))], ["id", "label", "width", "vector", "direction", "size"])

    labels = apart.schema["label"].dataType.simpleString()
    met = apart.mapInArrow(filters, f"id long, label {labels}, width int, vector {kind}, direction long, size long")
    met = in_blocks(met.withColumn("place", F.xxhash64("label", "width", "direction")), "place", "id", "size", 4000)

    def link(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, vectors = table["id"].to_numpy(), unit(table["vector"].combine_chunks())
        found = [np.empty((2, 0), np.int64)]
        for left, right in pairs(starts):
            for at in range(0, len(left), 1 << 15):
                a, b = left[at : at + (1 << 15)], right[at : at + (1 << 15)]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least
                found.append(np.stack([a[near], b[near]]))
        left, right = np.concatenate(found, axis=1)
        root = local_roots(len(ids), left, right)
        moved = root != np.arange(len(ids))
        yield pa.record_batch([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["id", "root"])

    edges = map_groups(met.select("place", "blocks", "id", "vector"), ["place", "blocks"], link, "id long, root long")
    roots = components(edges)
    members = roots.union(roots.select("root", "root").distinct()).toDF("member", "root")
    grouped = apart.join(members, F.col("id") == F.col("member")).withColumn("size", F.lit(1))
    grouped = in_blocks(grouped, "root", "id", "size", 3000).select("root", "blocks", "block", "id", "copies", "vector", (F.col("blocks.a") == F.col("blocks.b")).alias("inner"))

    def count(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, copies, block, inner = (table[c].to_numpy() for c in ("id", "copies", "block", "inner"))
        vectors, total = unit(table["vector"].combine_chunks()), np.zeros(len(ids), np.int64)
        for a, b in zip(starts[:-1], starts[1:]):
            near = vectors[a:b] @ vectors[a:b].T >= least
            np.fill_diagonal(near, False)
            if not inner[a]:  # for two blocks, even if one is empty: their inner pairs are counted elsewhere
                near &= block[a:b, None] != block[a:b]
            total[a:b] = near @ copies[a:b]
        yield pa.record_batch([pa.array(ids), pa.array(total)], ["id", "links"])

    links = map_groups(grouped, ["root", "blocks"], count, "id long, links long", 2000).groupBy("id").agg(F.sum("links").alias("links"))
    known = apart.select("copy", "id", "copies").join(links, "id", "left").join(members.withColumnRenamed("member", "id"), "id", "left")
    component = F.coalesce("root", "id", "vec_id")
    return rows.select("vec_id", "copy").join(known, "copy", "left").select(
        "vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
