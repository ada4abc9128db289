"""Benchmark decontamination: where do passages of test questions stand in a corpus?

Every run of ``window`` words of a question is a pattern, and all patterns are looked
for at once by the method of Wu and Manber.  A table tells for the last two words
of a position how far the search may move on without passing a pattern; where it
may not move, the patterns that end and begin with the same words are compared word
by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import ALPHANUMERIC, Words, marked_spans, mix, slices
from tidemark.operators.components import stored

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Words that each of the parallel searches within a slice of text is given.
_LANE = 256


class Patterns:
    """Different word sequences of one length, the questions they come from, and the search tables."""

    def __init__(self, codes: np.ndarray, items: np.ndarray):
        """``codes`` has one pattern per row, a hash for each word; ``items`` the question that each one is from."""
        self.length = codes.shape[1]
        self.block = min(2, self.length)
        patterns, place = np.unique(codes, axis=0, return_inverse=True)
        flat, first = patterns.ravel(), np.arange(len(patterns)) * self.length
        keys = self._bucket(flat, first + self.length - 1)
        order = np.argsort(keys, kind="stable")
        self.patterns, self.keys = patterns[order], keys[order]
        place = np.argsort(order)[place.ravel()]
        by_pattern = np.argsort(place, kind="stable")
        self.items = items[by_pattern]
        self.bounds = np.searchsorted(place[by_pattern], np.arange(len(patterns) + 1))
        self.bits = np.uint64(64 - max(12, int(4 * patterns.size).bit_length()))
        self.shifts = np.full(1 << (64 - int(self.bits)), self.length - self.block + 1, dtype=np.int64)
        for end in range(self.block - 1, self.length):
            blocks = self._blocks(flat, first + end) >> self.bits
            self.shifts[blocks] = np.minimum(self.shifts[blocks], self.length - 1 - end)

    def _blocks(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the last words up to each of ``ends``."""
        return codes[ends] if self.block == 1 else mix(codes[ends - 1] * _STEP + codes[ends])

    def _bucket(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bucket of the window up to each of ``ends``: a hash of its last and its first words."""
        return mix(self._blocks(codes, ends) * _STEP + self._blocks(codes, ends - self.length + self.block))

    def _stops(self, codes: np.ndarray) -> np.ndarray:
        """Ends of windows at which the search may not move on; many stretches are searched side by side."""
        at = np.arange(self.length - 1, len(codes), _LANE)
        limit, found = np.minimum(at + _LANE, len(codes)), []
        while len(at):
            shift = self.shifts[self._blocks(codes, at) >> self.bits]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            left = at < limit
            at, limit = at[left], limit[left]
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where patterns begin in ``codes``, and which ones."""
        ends = self._stops(codes)
        keys = self._bucket(codes, ends)
        which, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        starts, found = [], []
        while len(ends := ends[which < last]):
            which, last = which[which < last], last[which < last]
            same = np.ones(len(ends), dtype=bool)
            for i in range(self.length):
                same &= codes[ends - i] == self.patterns[which, self.length - 1 - i]
            starts.append(ends[same] - self.length + 1)
            found.append(which[same])
            ends, which, last = ends[~same], which[~same] + 1, last[~same]
        empty = [np.empty(0, np.int64)]
        return np.concatenate(starts or empty), np.concatenate(found or empty)


def _windows(benchmark: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """``item`` and ``codes`` (word hashes) of every pattern; a question shorter than ``size`` words is one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            codes, row = words.hashes(), words.row_of_word()
            first = np.arange(len(codes)) - words.rows[row]
            length = np.minimum(words.counts(), size)[row]
            starts = np.flatnonzero(first + length <= words.counts()[row])
            raw = codes.tobytes()
            found = [raw[8 * a : 8 * (a + n)] for a, n in zip(starts.tolist(), length[starts].tolist())]
            yield pa.record_batch([part.column("item").take(pa.array(row[starts])), pa.array(found, pa.binary())], ["item", "codes"])

    rows = benchmark.select(F.coalesce(benchmark[item_id].cast("string"), F.lit("")).alias("item"), benchmark[text].alias("text"))
    return rows.mapInArrow(cut, "item string, codes binary").distinct()


def _patterns(windows: pa.Table) -> tuple[list[Patterns], np.ndarray]:
    """The patterns by length, and the ids of the questions that they name by place."""
    items = windows["item"].combine_chunks().dictionary_encode()
    if isinstance(items, pa.ChunkedArray):
        items = items.combine_chunks()
    codes, own = windows["codes"].to_pylist(), items.indices.to_numpy()
    lengths = np.array([len(c) // 8 for c in codes])
    found = []
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        found.append(Patterns(np.frombuffer(b"".join(codes[i] for i in at), np.uint64).reshape(-1, length), own[at]))
    return found, np.array(items.dictionary.to_pylist(), dtype=object)


def find(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, most: int = 200_000,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Find every passage of ``window`` words that a document shares with a question of ``benchmark``.

    Words are runs of letters and digits, with A to Z in lower case.  A question with
    fewer words counts as one passage; one without words has none.

    Returns one row per input row: ``doc_id``, ``n_words``, ``first_hit`` and
    ``last_hit`` (spans of words inside such passages), and ``items`` (the ids of
    the questions, as sorted strings; a null id is an empty string).  A null text has
    no words.  Repeated rows are judged alike, repeated questions count once by id,
    and with an empty benchmark nothing is found.

    Tasks hold up to about ``most`` patterns.  A benchmark with more of them is searched
    for in several turns over the documents, each turn with a part of it.
    """
    windows = stored(_windows(benchmark, item_id, item_text, window), "patterns")
    turns = max(1, -(-windows.count() // most))
    rows = docs.select(
        docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"),
        *[F.array().cast(f"array<{kind}>").alias(c) for c, kind in (("first_hit", "int"), ("last_hit", "int"), ("items", "string"))],
    )
    spark = docs.sparkSession
    for turn in range(turns):
        part = windows.where(F.pmod(F.xxhash64("item", "codes"), F.lit(turns)) == turn)
        held = spark.sparkContext.broadcast(_patterns(part.toArrow()))
        more = turn + 1 < turns

        def search(batches: Iterator[pa.RecordBatch], held=held, more=more) -> Iterator[pa.RecordBatch]:
            patterns, ids = held.value
            for part in (p for b in batches for p in slices(b, "text")):
                done = _search(part, patterns, ids)
                yield pa.record_batch([*done.columns, *([part.column("text")] if more else [])], [*done.schema.names, *(["text"] if more else [])])

        schema = "doc_id long, n_words long, first_hit array<int>, last_hit array<int>, items array<string>"
        rows = rows.select("doc_id", "text", "first_hit", "last_hit", "items").mapInArrow(search, f"{schema}, text string" if more else schema)
        if more:
            rows = stored(rows, "searched")
    return rows


def _search(part: pa.RecordBatch, patterns: list[Patterns], ids: np.ndarray) -> pa.RecordBatch:
    """The documents with the hits of these patterns added to those they have."""
    words = Words(part.column("text"), ALPHANUMERIC, lower=True)
    codes, row = words.hashes(), words.row_of_word()
    first, last = part.column("first_hit"), part.column("last_hit")
    base = np.repeat(words.rows[:-1], pc.list_value_length(first).to_numpy())
    change = np.bincount(base + first.flatten().to_numpy(), minlength=len(codes) + 1) - np.bincount(base + last.flatten().to_numpy() + 1, minlength=len(codes) + 1)
    pairs = []
    for own in patterns:
        starts, which = own.find(codes)
        whole = row[starts] == row[starts + own.length - 1]
        starts, which = starts[whole], which[whole]
        change += np.bincount(starts, minlength=len(change)) - np.bincount(starts + own.length, minlength=len(change))
        seen = np.unique(row[starts] * len(own.patterns) + which)
        at, which = seen // max(1, len(own.patterns)), seen % max(1, len(own.patterns))
        counts = own.bounds[which + 1] - own.bounds[which]
        places = np.arange(counts.sum()) + np.repeat(own.bounds[which] - np.cumsum(counts) + counts, counts)
        pairs.append(np.unique(np.repeat(at, counts) * len(ids) + own.items[places]))
    items = part.column("items").to_pylist()
    for pair in np.unique(np.concatenate(pairs)).tolist() if pairs else ():
        items[pair // len(ids)].append(ids[pair % len(ids)])
    spans = marked_spans(words, np.cumsum(change)[:-1] > 0)
    return pa.record_batch(
        [part.column("doc_id"), pa.array(words.counts()), *spans, pa.array([sorted(set(i)) for i in items], pa.list_(pa.string()))],
        ["doc_id", "n_words", "first_hit", "last_hit", "items"],
    )
