"""Importance resampling: draw the documents that are most like a target text.

Words, and runs of words, fall into buckets by their CRC-32.  A bucket's gain is the
logarithm of how much more often the target uses it than the corpus does; the
documents with the largest mean gain, plus a random part, are drawn.

Most of a text is made of few words.  Their CRC states, and the buckets of their
pairs, are computed once and sent to all tasks; everything else is hashed where it
occurs.  Both give the same buckets, so all counts are exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.links import added_up
from tidemark.llm.words import ALPHANUMERIC, Words, slices
from tidemark.operators.components import stored


@dataclass(frozen=True)
class Resampling:
    """Settings: features are runs of up to ``longest`` words; ``percent`` of the documents with ``least_words`` are drawn.

    A word or pair that makes up the share ``frequent`` of all words is held ready; at
    most ``2 / frequent`` of each are.
    """

    longest: int = 2
    buckets: int = 10_000
    percent: int = 10
    least_words: int = 20
    seed: int = 2024
    frequent: float = 1 / 4096


@dataclass(frozen=True)
class Head:
    """Frequent words with their CRC states, and the CRCs of frequent pairs by ``place of first * words + place of second``."""

    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    pair_states: np.ndarray


NO_HEAD = Head(pa.array([], pa.large_binary()), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))


class Features:
    """The words of some texts, each different one once, and the runs that they form."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, ALPHANUMERIC, lower=True)
        ends = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        letters = words.data[ALPHANUMERIC[words.data]]
        every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        encoded = every.dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.row = words.row_of_word()

    def longer(self, runs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Runs of ``size`` words as ``run without the last word * distinct words + last word``, and where they begin.

        ``runs`` has for each word the number of the run of ``size - 1`` words that begins there.
        """
        count = max(0, len(self.codes) - size + 1)
        whole = np.flatnonzero(self.row[:count] == self.row[size - 1 :])
        return runs[whole] * max(1, len(self.distinct)) + self.codes[whole + size - 1], whole

    def states(self, longest: int, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of one word, then two, and so on: the CRC-32 of each run's text, and the text it is in."""
        spelled = None
        place = pc.index_in(self.distinct, value_set=head.words).fill_null(-1).to_numpy().astype(np.int64)
        known = place >= 0
        states = np.empty(len(self.distinct), np.int64)
        states[known] = head.states[place[known]]
        states[~known] = [zlib.crc32(w) for w in self.distinct.filter(pa.array(~known)).to_pylist()]
        runs = self.codes
        yield states[runs], self.row
        for size in range(2, longest + 1):
            keys, at = self.longer(runs, size)
            keys, own = np.unique(keys, return_inverse=True)
            before, word = keys // max(1, len(self.distinct)), keys % max(1, len(self.distinct))
            found, known = np.empty(len(keys), np.int64), np.zeros(len(keys), dtype=bool)
            if size == 2 and len(head.pairs):
                pair = np.where((place[before] >= 0) & (place[word] >= 0), place[before] * len(head.words) + place[word], -1)
                near = np.minimum(np.searchsorted(head.pairs, pair), len(head.pairs) - 1)
                known = head.pairs[near] == pair
                found[known] = head.pair_states[near[known]]
            spelled = spelled or [b" " + w for w in self.distinct.to_pylist()]
            found[~known] = [zlib.crc32(spelled[w], s) for w, s in zip(word[~known].tolist(), states[before[~known]].tolist())]
            states, runs = found, np.zeros(len(self.codes), np.int64)
            runs[at] = own
            yield states[own], self.row[at]


def frequent(docs: DataFrame, text: str, settings: Resampling) -> Head:
    """The words and pairs that make up the share ``settings.frequent`` of all words or more.

    A slice of text reports what makes up half that share of it; whatever is frequent
    overall is reported for at least half of its places.
    """
    least, longest = settings.frequent / 2, min(2, settings.longest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for part in (p for b in batches for p in slices(b, "text")):
            found = Features(part.column("text"))
            size = len(found.codes)
            total += size
            often = np.bincount(found.codes, minlength=len(found.distinct))
            words, pairs, counts = [], [], []
            for code in np.flatnonzero(often >= max(1, least * size)).tolist():
                words.append(found.distinct[code].as_py())
                pairs.append(None)
                counts.append(int(often[code]))
            if longest == 2:
                keys, often = np.unique(found.longer(found.codes, 2)[0], return_counts=True)
                for key, n in zip(keys[often >= least * size].tolist(), often[often >= least * size].tolist()):
                    words.append(found.distinct[key // len(found.distinct)].as_py())
                    pairs.append(found.distinct[key % len(found.distinct)].as_py())
                    counts.append(n)
            yield pa.record_batch([pa.array(words, pa.binary()), pa.array(pairs, pa.binary()), pa.array(counts, pa.int64())], ["word", "second", "n"])
        yield pa.record_batch([pa.array([None], pa.binary()), pa.array([None], pa.binary()), pa.array([total], pa.int64())], ["word", "second", "n"])

    counts = docs.select(docs[text].alias("text")).mapInArrow(count, "word binary, second binary, n long").groupBy("word", "second").agg(F.sum("n").alias("n"))
    counts = stored(counts, "frequent")
    total = counts.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("word").isNotNull() & (F.col("n") >= least * total)).orderBy("word", "second").collect()
    words = [bytes(r["word"]) for r in found if r["second"] is None]
    place = {w: i for i, w in enumerate(words)}
    pairs = {place[r["word"]] * len(words) + place[r["second"]]: zlib.crc32(bytes(r["word"]) + b" " + bytes(r["second"])) for r in found if r["second"] is not None and r["word"] in place and r["second"] in place}
    return Head(
        pa.array(words, pa.large_binary()), np.array([zlib.crc32(w) for w in words], np.int64),
        np.array(sorted(pairs), np.int64), np.array([pairs[k] for k in sorted(pairs)], np.int64),
    )


def totals(docs: DataFrame, text: str, settings: Resampling, head: Head = NO_HEAD) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    held = docs.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets)
        for part in (p for b in batches for p in slices(b, "text")):
            for states, _ in Features(part.column("text")).states(settings.longest, held.value):
                total += np.bincount(states % settings.buckets, minlength=settings.buckets)
        yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])

    return added_up(docs.select(docs[text].alias("text")).mapInArrow(count, "sums binary"), settings.buckets)


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: 1000 times the logarithm of its share in the target over that in the corpus, rounded down; each bucket counts one more."""
    size = len(corpus)
    whole, wanted = float(corpus.sum()) + size, float(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, settings: Resampling = Resampling(), doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw the documents whose words are most like those of ``target``, with some luck.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features``, ``weight``
    (the mean gain of its features, rounded down; without features 0), ``score`` (the
    weight plus 1000 times a Gumbel variate, which makes this a weighted draw without
    replacement) and ``rank`` (from 1 in the order of falling scores, ties to the smaller
    id; null if not drawn).  Documents under ``least_words`` words are never drawn.

    The variate depends on the seed and the id alone.  Rows with equal ids share it;
    rows without an id have one by their text.  Null texts have no words.  With an
    empty target, or no documents, all still get their row.
    """
    head = frequent(docs, text, settings)
    gain = gains(totals(docs, text, settings, head), totals(target, target_text, settings, head))
    held = docs.sparkSession.sparkContext.broadcast((head, gain))
    name = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(docs[doc_id].cast("string"), docs[text], F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    luck = F.floor(-1000 * F.log(-F.log(chance)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gain = held.value
        for part in (p for b in batches for p in slices(b, "text")):
            found = Features(part.column("text"))
            sums, counts = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            for states, row in found.states(settings.longest, head):
                np.add.at(sums, row, gain[states % settings.buckets])
                counts += np.bincount(row, minlength=part.num_rows)
            weight = sums // np.maximum(counts, 1)
            columns = [part.column("doc_id"), pa.array(found.words.counts()), pa.array(counts), pa.array(weight), pa.array(weight + part.column("luck").to_numpy())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"), luck.alias("luck"))
    scored = stored(rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long"), "scored")
    # Scores are whole numbers in a narrow range: few enough to count the rows ahead of each one in one place.
    eligible = F.col("n_words") >= settings.least_words
    levels = scored.where(eligible).groupBy(F.col("score").alias("level")).agg(F.count("*").alias("rows"))
    ahead = F.sum("rows").over(Window.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    drawn = scored.where(eligible).count() * settings.percent // 100
    levels = levels.select("level", ahead.alias("ahead")).where(F.col("ahead") < drawn)
    order = Window.partitionBy("score", "eligible").orderBy("doc_id", "n_features", "weight")
    ranked = scored.withColumn("eligible", eligible).join(levels, F.when(eligible, F.col("score")) == F.col("level"), "left")
    rank = F.col("ahead") + F.row_number().over(order)
    return ranked.withColumn("rank", F.when(rank <= drawn, rank)).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
