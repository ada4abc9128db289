"""Toxicity scores: FTRL-proximal logistic regression over hashed words, word pairs and skip-grams.

The per-coordinate learning rates suit rare, telling words; the L1 penalty leaves
only a few weights, which every scoring task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.folds import training_labels
from tidemark.llm.words import ALPHANUMERIC, Words, mix, slices

PAIR, SKIP = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xCA5A826395121157)
SKETCH_BITS = np.uint64(40)


@dataclass(frozen=True)
class Model:
    """Sorted feature hashes, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Ftrl:
    """Settings of the fit.

    ``rows_per_class`` bounds the labelled documents that it reads, chosen by a
    hash of their ids; classes are weighted back to their shares among all
    labels.  A feature needs ``min_docs`` of these documents.
    """

    rows_per_class: int = 6000
    min_docs: int = 4
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, adjacent pairs and pairs with one word between, with their rows."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    single, row = words.hashes(), words.row_of_word()
    hashes, rows = [single], [row]
    for gap, factor in ((1, PAIR), (2, SKIP)):
        same = row[gap:] == row[:-gap]
        hashes.append(mix(single[:-gap] * factor + single[gap:])[same])
        rows.append(row[gap:][same])
    return np.concatenate(hashes), np.concatenate(rows)


def _train(texts: list[pa.Array], labels: np.ndarray, weights: np.ndarray, bias: float, conf: Ftrl) -> Model:
    """Fit on documents that one task holds: count features first, then keep only the frequent."""
    def by_document() -> Iterator[np.ndarray]:
        for part in texts:
            hashes, rows = features(part)
            order = np.argsort(rows, kind="stable")
            hashes, cuts = hashes[order], np.searchsorted(rows[order], np.arange(1, len(part)))
            yield from map(np.unique, np.split(hashes, cuts))

    seen = np.zeros(1 << 24, dtype=np.uint16)
    for own in by_document():
        slots = np.unique(own >> SKETCH_BITS)
        seen[slots] += seen[slots] < 60_000
    docs = [own[seen[own >> SKETCH_BITS] >= conf.min_docs] for own in by_document()]
    known = np.empty(0, np.uint64)
    for first in range(0, len(docs), 500):  # in parts: sorting all at once takes several times their memory
        known = np.union1d(known, np.concatenate(docs[first : first + 500]))
    for i, own in enumerate(docs):
        docs[i] = np.searchsorted(known, own).astype(np.int32)
    z, n = np.zeros(len(known)), np.zeros(len(known))
    bias_n = 1.0

    def weight(z, n):
        return np.where(np.abs(z) > conf.l1, (np.sign(z) * conf.l1 - z) / ((conf.beta + np.sqrt(n)) / conf.alpha + conf.l2), 0.0)

    for epoch in range(conf.epochs):
        for i in np.random.default_rng(epoch).permutation(len(docs)):
            at = docs[i]
            w = weight(z[at], n[at])
            slope = weights[i] * (1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[i])
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / conf.alpha * w
            n[at] = grown
            bias_n += slope * slope
            bias -= 0.1 * slope / np.sqrt(bias_n)
    w = weight(z, n)
    return Model(known[w != 0], w[w != 0], float(bias))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", conf: Ftrl = Ftrl(), doc_id: str = "doc_id", text: str = "text") -> Model:
    """Learn from the documents in ``labels`` that are not held out.

    Without labelled documents the model knows only its bias, a low score.
    """
    known = training_labels(labels, label)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = [known.where(F.col("label") == k).orderBy(*order).limit(conf.rows_per_class) for k in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]).withColumnRenamed("doc_id", "__labelled"))  # at most 2 * rows_per_class small rows
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    rows = rows.join(sample, F.col("doc_id") == F.col("__labelled")).select("doc_id", "text", "label")
    share = {k: max(1.0, counts.get(k, 0) / conf.rows_per_class) for k in (0, 1)}
    prior = np.log((counts.get(1, 0) + 0.1) / (counts.get(0, 0) + 1.0))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())]))
        table = table.sort_by("doc_id")
        own = [p for b in table.to_batches() for p in slices(b, "text")]
        marks = np.concatenate([p.column("label").to_numpy() for p in own]) if own else np.empty(0)
        weights = np.where(marks == 1, share[1], share[0])
        model = _train([p.column("text") for p in own], marks, weights, prior, conf)
        yield pa.record_batch(
            [pa.array([model.features.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.bias])],
            ["features", "weights", "bias"],
        )

    row = rows.repartition(1).mapInArrow(train, "features binary, weights binary, bias double").first()
    if row is None:
        return Model(np.empty(0, np.uint64), np.empty(0), float(prior))
    return Model(np.frombuffer(row["features"], np.uint64), np.frombuffer(row["weights"], np.float64), row["bias"])


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    One row per input row; null and empty texts get the score of the bias.  With
    ``carry``, the ``text`` and ``rest``, a struct of these columns, follow.
    """
    rest = [F.struct(*[docs[c].alias(c) for c in carry]).alias("rest")] if carry else []
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"), *rest)
    carried = ["text", "rest"] if carry else []
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        likely = np.zeros(1 << 20, dtype=bool)
        likely[model.features >> np.uint64(44)] = True
        for part in (p for b in batches for p in slices(b, "text")):
            hashes, rows = features(part.column("text"))
            maybe = likely[hashes >> np.uint64(44)]
            hashes, rows = hashes[maybe], rows[maybe]
            total = np.full(part.num_rows, model.bias)
            if len(hashes):
                at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
                hit = model.features[at] == hashes
                once = np.unique(rows[hit] * len(model.features) + at[hit])
                total += np.bincount(once // len(model.features), model.weights[once % len(model.features)], part.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.record_batch([part.column("doc_id"), pa.array(scores), *map(part.column, carried)], ["doc_id", "score", *carried])

    schema = "doc_id long, score double"
    if carry:
        schema += f", text string, rest {rows.schema['rest'].dataType.simpleString()}"
    return rows.mapInArrow(apply, schema)
