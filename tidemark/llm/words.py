"""Words of whole text batches, found and hashed in bulk on Arrow's UTF-8 buffers.

A task works on slices of about ``SLICE_BYTES`` of text, so its memory does not
depend on how many documents, or how long a document, it is given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _byte_class(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


# Bytes that belong to a word. Every byte of a non-ASCII character counts as one.
SPACED = _byte_class(bytes([0x20, *range(0x09, 0x0E)]))
ALPHANUMERIC = _byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose text has about ``limit`` bytes; a longer text stands alone."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    total, first = np.cumsum(lengths, dtype=np.int64), 0
    while first < batch.num_rows:
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


class Words:
    """The words of every text of an Arrow string array; a null text has none.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``rows[i]`` to ``rows[i + 1]``, its bytes those from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, lower: bool = False):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
        self.data = _LOWER[raw] if lower else raw
        self.bounds = bounds = bounds - bounds[0]
        self._inside = inside = word_bytes[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(raw))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.rows = np.searchsorted(self.starts, bounds)

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial over its bytes, then mixed."""
        if not len(self.starts):
            return np.empty(0, dtype=np.uint64)
        lengths = self.ends - self.starts
        letters = self.data[self._inside].astype(np.uint64) + np.uint64(1)
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        places = np.arange(len(letters)) - np.repeat(begins, lengths)
        powers = np.full(int(lengths.max()), _STEP, dtype=np.uint64)
        powers[0] = 1
        letters *= np.cumprod(powers, dtype=np.uint64)[places]
        return mix(np.add.reduceat(letters, begins) + lengths.astype(np.uint64) * _STEP)

    def runs(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` consecutive words, and the word each starts at."""
        total = len(hashes) - size + 1
        if total <= 0:
            return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        ends = np.repeat(self.rows[1:], self.counts())
        at = np.flatnonzero(np.arange(total) + size <= ends[:total])
        return roll(hashes, size)[at], at


def marked_spans(words: Words, marked: np.ndarray) -> list[pa.Array]:
    """First and last word of every unbroken run of marked words, as two lists per text, counted from its first word."""
    row = words.row_of_word()
    breaks = row[1:] != row[:-1]
    begins, ends = marked.copy(), marked.copy()
    begins[1:] &= ~marked[:-1] | breaks
    ends[:-1] &= ~marked[1:] | breaks
    lists = []
    for edge in (begins, ends):
        at = np.flatnonzero(edge)
        offsets = np.searchsorted(row[at], np.arange(len(words.rows))).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array((at - words.rows[row[at]]).astype(np.int32))))
    return lists


def roll(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive values, built from runs of doubling length."""
    out, have, run, width = None, 0, hashes, 1
    factor = _STEP
    while True:
        if size & width:
            if out is None:
                out, have = run, width
            else:
                n = len(hashes) - have - width + 1
                out = out[:n] * factor + run[have : have + n]
                have += width
        if width * 2 > size:
            return mix(out)
        factor = np.uint64(int(factor) ** 2 % (1 << 64) | 1)
        run = mix(run[:-width] * factor + run[width:])
        width *= 2
