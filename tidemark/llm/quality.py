"""Quality scores: a Gaussian kernel over document statistics, fitted by ridge regression.

Random Fourier features stand in for the kernel, so the fit needs only sums over
the labelled rows (the normal equations), which partitions add up.  The sums are
kept by fold; each fold's scores under the fit on the others calibrate the final
score by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.folds import training_labels
from tidemark.llm.links import added_up
from tidemark.llm.words import SPACED, Words, mix, slices
from tidemark.session import new_run_dir

FOLDS = 4
GRID = 1000


@dataclass(frozen=True)
class Kernel:
    """Settings of the fit: random features, kernel width in standard deviations, ridge penalty."""

    features: int = 256
    width: float = 4.0
    penalty: float = 1e-3
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """Means and scales of the statistics, the random directions, and weights by fold (the last row: all)."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def lift(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of the statistics, and a constant."""
        angles = np.clip((stats - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.hstack([np.cos(angles), np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores, 0 to 1."""
        raw = np.clip(self.lift(stats) @ self.weights[-1], 0, 1)
        return np.interp(raw * GRID, np.arange(GRID + 1), self.steps)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def statistics(texts: pa.Array) -> np.ndarray:
    """Statistics of every whole text (a null text counts as empty), one row each.

    Length; shares of capitals, digits, marks, exclamation marks, bars, line ends
    and non-ASCII bytes; word length; shares of distinct words, of distinct word
    pairs, of words that repeat the one before or end a sentence, of capitalised,
    short and long words; words a line.
    """
    words = Words(texts, SPACED)
    data, hashes, row, rows = words.data, words.hashes(), words.row_of_word(), words.rows
    bounds = words.bounds
    lengths = np.diff(bounds)
    size, count = np.maximum(lengths, 1), np.maximum(words.counts(), 1)
    capital, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    letter = capital | ((data >= 97) & (data <= 122)) | (data >= 128)
    widths = words.ends - words.starts
    final = data[words.ends - 1] if len(widths) else np.empty(0, np.uint8)
    same = row[1:] == row[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same]

    def distinct(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        return np.bincount(owner[new], minlength=len(texts))

    again = np.bincount(row[1:][same & (hashes[1:] == hashes[:-1])], minlength=len(texts))
    lines = _sums(data == 10, bounds)
    return np.column_stack([
        np.log1p(lengths), _sums(capital, bounds) / size, _sums(digit, bounds) / size,
        _sums(~letter & ~digit & (data > 32), bounds) / size, np.sqrt(_sums(data == 33, bounds) / size),
        np.sqrt(_sums(data == 124, bounds) / size), lines / size, _sums(data >= 128, bounds) / size,
        _sums(widths, rows) / count, distinct(hashes, row) / count, distinct(pairs, row[1:][same]) / count,
        again / count, np.sqrt(_sums((final == 46) | (final == 63), rows) / count),
        _sums(capital[words.starts], rows) / count, _sums(widths <= 3, rows) / count,
        _sums(widths >= 14, rows) / count, np.log1p(count / (lines + 1)),
    ])


def describe(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` (array of doubles) of every whole text, one row per input row."""
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found = statistics(part.column("text"))
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["doc_id", "stats"])

    return rows.mapInArrow(run, "doc_id long, stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1], last[2] = last[1] + w, last[2] + n
    return np.concatenate([np.full(n, v) for v, _, n in pools])


def fit(stats: DataFrame, labels: DataFrame, label: str = "quality", conf: Kernel = Kernel()) -> Model:
    """Fit on the rows of :func:`describe` whose labels are not held out.

    Without labelled rows every score is one half.
    """
    rows = stats.join(training_labels(labels, label), "doc_id")
    rows = rows.select("stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))).cast("int").alias("fold"))
    width = statistics(pa.array([""])).shape[1]
    moments = rows.select(*[F.struct(F.avg(c), F.stddev_pop(c)) for c in (F.col("stats")[i] for i in range(width))]).first()
    mean = np.array([m[0] or 0.0 for m in moments])
    scale = np.array([m[1] or 1.0 for m in moments])
    rng, size = np.random.default_rng(conf.seed), conf.features + 1
    blank = np.zeros((FOLDS + 1, size))
    model = Model(mean, scale, rng.normal(size=(width, conf.features)) / conf.width, rng.uniform(0, 2 * np.pi, conf.features), blank, np.full(GRID + 1, 0.5))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for b in batches:
            if b.num_rows:
                lifted, fold = model.lift(_matrix(b.column("stats"))), b.column("fold").to_numpy()
                known = np.column_stack([lifted, b.column("label").to_numpy()])
                for k in range(FOLDS):
                    sums[k] += lifted[fold == k].T @ known[fold == k]
        yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])

    sums = added_up(rows.mapInArrow(equations, "sums binary"), FOLDS * size * (size + 1)).reshape(FOLDS, size, size + 1)
    if not sums[:, -1, -2].sum():
        return model
    total, ridge = sums.sum(0), np.eye(size)
    ridge[-1, -1] = 0
    solve = lambda s: np.linalg.lstsq(s[:, :-1] + ridge * conf.penalty * max(s[-1, -2], 1), s[:, -1], rcond=None)[0]
    model = Model(model.mean, model.scale, model.directions, model.phases, np.array([solve(total - s) for s in sums] + [solve(total)]), model.steps)

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = (model.lift(_matrix(b.column("stats"))) * model.weights[b.column("fold").to_numpy()]).sum(1)
            cells = np.rint(np.clip(raw, 0, 1) * GRID).astype(np.int32)
            yield pa.record_batch([pa.array(cells), b.column("label")], ["cell", "label"])

    found = rows.mapInArrow(unseen, "cell int, label int").groupBy("cell").agg(F.count("*").alias("n"), F.avg("label").alias("share")).orderBy("cell").collect()
    cells = np.array([r["cell"] for r in found])
    rising = _isotonic(np.array([r["share"] for r in found]), np.array([r["n"] for r in found]))
    return Model(model.mean, model.scale, model.directions, model.phases, model.weights, np.interp(np.arange(GRID + 1), cells, rising))


def score(stats: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for every row of :func:`describe`."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                scores = shared.value.score(_matrix(b.column("stats")))
                yield pa.record_batch([b.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return stats.mapInArrow(apply, "doc_id long, score double")


def fit_and_score(docs: DataFrame, labels: DataFrame, label: str = "quality", conf: Kernel = Kernel()) -> DataFrame:
    """Describe every text once, fit on the labelled ones and score all."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "text_statistics")
    describe(docs).write.parquet(path)
    stats = spark.read.parquet(path)
    return score(stats, fit(stats, labels, label, conf))
