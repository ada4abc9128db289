"""N-gram Jaccard join with Bayesian pruning of candidates.

Texts that share a band of MinHash values are candidates.  Their remaining values
are compared a few at a time, and a pair is dropped once the values seen so far
make it too unlikely that the texts are similar enough.  What is left joins
texts into small groups, and inside these all pairs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import in_blocks, local_roots, map_groups, pairs
from tidemark.llm.words import SPACED, Words, slices
from tidemark.operators.components import components, stored

BANDS, DEPTH = 24, 4
HASHES = BANDS * DEPTH
STEP = 16
_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` words in a row, and where each text's begin.

    Words are lower-cased.  A text of fewer words is one shingle, an empty one has none.
    """
    words = Words(pc.utf8_lower(texts), SPACED)
    hashes, row = words.hashes(), words.row_of_word()
    found, at = words.runs(hashes, size)
    rows = row[at]
    counts = words.counts()
    for short in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[words.rows[short] : words.rows[short + 1]]
        whole = (own * _FACTORS[: len(own)]).sum(dtype=np.uint64)
        found, rows = np.append(found, whole), np.append(rows, short)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    found, rows = found[new], rows[new]
    return found, np.searchsorted(rows, np.arange(len(texts) + 1))


def minhashes(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values (32 bits each) for every text with shingles."""
    out = np.empty((len(starts), HASHES), dtype=np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat((found * factor) >> np.uint64(32), starts)
    return out


@lru_cache(maxsize=8)
def fewest_matches(least: float, tolerance: float) -> tuple[int, ...]:
    """For each number of compared values (a multiple of ``STEP``), the fewest equal ones that keep a pair.

    The similarity is taken as uniform before anything is compared.  With fewer
    equal values, the chance that it is ``least`` or more is below ``tolerance``.
    Values are compared by one byte, so unequal ones agree once in 256 times.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    match = grid + (1 - grid) / 256
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            likely = m * np.log(match) + (n - m) * np.log1p(-match)
            likely = np.exp(likely - likely.max())
            if likely[grid >= least].sum() >= tolerance * likely.sum():
                out.append(m)
                break
    return tuple(out)


def sketch(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """Per text: ``doc_id``, a fingerprint ``a``, ``b`` of its set of shingles, their number and its MinHash values."""
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found, starts = shingles(part.column("text"), size)
            counts = np.diff(starts)
            full = np.flatnonzero(counts)
            signed = minhashes(found, starts[full]) if len(full) else np.empty((0, HASHES), np.uint32)
            prints = [np.add.reduceat(found * f ^ (found >> np.uint64(29)), starts[full]).view(np.int64) if len(full) else np.empty(0, np.int64) for f in _FACTORS[:2]]
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(full)), *map(pa.array, prints), pa.array(counts[full]), pa.array([s.tobytes() for s in signed], pa.binary())],
                ["doc_id", "a", "b", "shingles", "signature"],
            )

    return rows.mapInArrow(run, "doc_id long, a long, b long, shingles long, signature binary")


def join(docs: DataFrame, least: float = 0.8, size: int = 5, tolerance: float = 1e-4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link texts whose sets of ``size``-word shingles have a Jaccard similarity of at least ``least``.

    Returns one row per id: ``doc_id``, ``n_links`` (other documents linked
    directly), ``class_id`` (smallest id reachable by links) and ``kept`` (it is the
    class's smallest).  Texts with equal sets are compared once and counted as often
    as they occur.  Null and empty texts link with nothing.  Rows with a null id are
    left out; of rows with the same id any may speak for it.
    """
    ids = docs.where(docs[doc_id].isNotNull()).select(docs[doc_id].cast("long").alias("doc_id")).distinct()
    sketches = stored(sketch(docs.where(docs[doc_id].isNotNull()), size, doc_id, text), "sketches")
    apart = sketches.groupBy("a", "b").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.max("shingles").alias("size"))
    apart = stored(apart, "distinct_texts")
    alone = sketches.join(apart.select("id", F.col("a").alias("x"), F.col("b").alias("y")), (F.col("doc_id") == F.col("id")) & (F.col("a") == F.col("x")) & (F.col("b") == F.col("y")))

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):  # each text becomes BANDS rows
                batch = whole.slice(first, 1000)
                signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, BANDS, DEPTH).astype(np.uint64)
                keys = (signed * _FACTORS[:DEPTH]).sum(2, dtype=np.uint64) * _FACTORS[4] + np.arange(BANDS, dtype=np.uint64)
                small = pa.array([s.tobytes() for s in (signed.reshape(len(signed), -1) & np.uint64(255)).astype(np.uint8)], pa.binary())
                at = pa.array(np.repeat(np.arange(len(signed)), BANDS))
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), batch.column("id").take(at), small.take(at), pa.array(np.ones(len(at), np.int64))], ["band", "id", "bytes", "size"])

    keyed = alone.select("id", "signature").mapInArrow(bands, "band long, id long, bytes binary, size long")
    met = in_blocks(keyed, "band", "id", "size", 8000).select("band", "blocks", "id", "bytes")
    enough = fewest_matches(least, tolerance)

    def prune(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = table["id"].to_numpy()
        signed = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, HASHES)
        root = np.arange(len(ids))
        for left, right in pairs(starts):
            apart = root[left] != root[right]  # already joined through others
            left, right = left[apart], right[apart]
            equal = np.zeros(len(left), np.int64)
            for step, fewest in enumerate(enough):
                part = slice(step * STEP, (step + 1) * STEP)
                equal += (signed[left, part] == signed[right, part]).sum(1)
                going = equal >= fewest
                left, right, equal = left[going], right[going], equal[going]
            if len(left):
                root = local_roots(len(ids), np.concatenate([left, np.arange(len(ids))]), np.concatenate([right, root]))
        moved = root != np.arange(len(ids))
        yield pa.record_batch([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["id", "root"])

    likely = components(map_groups(met, ["band", "blocks"], prune, "id long, root long"))
    members = likely.union(likely.select("root", "root").distinct()).toDF("member", "group")
    grouped = apart.join(members, F.col("id") == F.col("member"))
    # A short text weighs no less than 200 shingles: the pairs of a group must fit a task too.
    weighed = in_blocks(grouped.withColumn("size", F.greatest("size", F.lit(200))), "group", "id", "size", 600_000)
    weighed = weighed.select("group", "blocks", "block", "id", "copies", (F.col("blocks.a") == F.col("blocks.b")).alias("inner"))
    texts = docs.select(docs[doc_id].cast("long").alias("__id"), docs[text].alias("text"))
    full = weighed.join(texts, F.col("id") == F.col("__id")).drop("__id")

    def verify(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, copies, block, inner = (table[c].to_numpy() for c in ("id", "copies", "block", "inner"))
        total, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in zip(starts[:-1], starts[1:]):
            near = _similar(table["text"].slice(a, b - a).combine_chunks(), size, least)
            np.fill_diagonal(near, False)
            if not inner[a]:  # for two blocks, even if one is empty: their inner pairs are counted elsewhere
                near &= block[a:b, None] != block[a:b]
            total[a:b] = near @ copies[a:b]
            root[a:b] = a + local_roots(b - a, *np.nonzero(near))
        yield pa.record_batch([pa.array(ids), pa.array(total), pa.array(ids[root])], ["id", "links", "root"])

    exact = stored(map_groups(full, ["group", "blocks"], verify, "id long, links long, root long", 500), "similar")
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(exact.select("id", "root"))
    known = apart.join(links, "id", "left").join(roots, "id", "left").select("a", "b", "id", "copies", "links", "root")
    of_texts = sketches.select("doc_id", "a", "b").join(known, ["a", "b"]).select(
        "doc_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("class"),
    ).groupBy("doc_id").agg(F.max("links").alias("links"), F.min("class").alias("class"))
    found = ids.join(of_texts, "doc_id", "left")
    return found.select(
        "doc_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class", "doc_id").alias("class_id"),
        (F.col("doc_id") == F.coalesce("class", "doc_id")).alias("kept"),
    )


def _similar(texts: pa.Array, size: int, least: float) -> np.ndarray:
    """Which pairs of texts have a Jaccard similarity of at least ``least``, exactly."""
    found, starts = shingles(texts, size)
    counts = np.diff(starts)
    row = np.repeat(np.arange(len(texts)), counts)
    values, place = np.unique(found, return_inverse=True)
    shared = np.zeros((len(texts), len(texts)), dtype=np.float32)
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    for first in range(0, len(values), 4096):
        a, b = np.searchsorted(place, [first, first + 4096])
        has = np.zeros((len(texts), min(4096, len(values) - first)), dtype=np.float32)
        has[row[a:b], place[a:b] - first] = 1
        shared += has @ has.T
    shared = shared.astype(np.float64)
    union = counts[:, None] + counts - shared
    return shared >= least * np.maximum(union, 1) - 1e-9
