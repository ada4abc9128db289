"""Removal of repeated passages by compacting a De Bruijn graph of the words that repeat.

The edges of the graph are runs of words.  Of those in each window of ``size`` words the
one with the smallest hash is kept, and equal windows keep the same one, so a window can
only be repeated where its edge is: most of the text drops out after one count.

What is left is compacted.  An edge is followed by another one that overlaps it; where
all its places agree on the next one, the path does not branch there, and the text
of a whole unbranching path is repeated wherever it starts.  A path is then one row with
its coordinates in the text, however long it is.  Only windows that lie across the ends and
branches of paths are compared one by one, with each other and with those of one source
of each path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import SPACED, Words, roll, slices
from tidemark.operators.components import stored


def _smallest(edges: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of every ``span`` consecutive edges stands (the last, if equal).

    Runs of doubling length are compared, as two of them cover any span.
    """
    at, width = np.arange(len(edges)), 1

    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(edges[b] <= edges[a], b, a)

    while width * 2 <= span:
        at = lower(at[:-width], at[width:])
        width *= 2
    rest = span - width
    return lower(at[: len(at) - rest], at[rest:]) if rest else at


class Windows:
    """All windows of ``size`` words of some texts: starts, own edges, and hashes."""

    def __init__(self, texts: pa.Array, size: int):
        self.words = Words(texts, SPACED)
        self.hashes = self.words.hashes()
        half = (size + 1) // 2
        self.row = self.words.row_of_word()
        self.full, self.starts = self.words.runs(self.hashes, size)
        if len(self.starts):
            self.edges = roll(self.hashes, half)
            self.own = _smallest(self.edges, size - half + 1)[self.starts]
        else:
            self.edges, self.own = np.empty(0, np.uint64), np.empty(0, np.int64)


#: Windows to compare, windows of a path's source, and whole paths.
OPEN, TOLD, PATH = 0, 1, 2


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once; counted before they are joined, so a common key stays small."""
    often = rows.groupBy(F.col(key).alias("__key")).agg(F.count("*").alias("__n")).where("__n > 1").select("__key")
    return rows.join(often, F.col(key) == F.col("__key"), "left_semi")


def _compacted(edges: DataFrame, half: int) -> DataFrame:
    """For each text the ``places`` of its repeated edges, with ``onward`` and ``source``.

    ``onward``: wherever this edge stands, the same edge follows, and overlaps it.
    ``source``: of all places of this edge, this is the one that stands for it.
    """
    edges = stored(edges.distinct(), "edges")  # equal rows have one ref
    following = Window.partitionBy("ref").orderBy("place")
    linked = edges.select(
        "*", F.struct(F.lead("edge").over(following).alias("edge"), (F.lead("place").over(following) - F.col("place")).alias("gap")).alias("next")
    )
    nodes = linked.groupBy(F.col("edge").alias("node")).agg(
        F.min("next").alias("least"), F.max("next").alias("most"), F.min(F.struct("ref", "place")).alias("first")
    )
    agree = F.coalesce((F.col("least") == F.col("most")) & (F.col("least.gap") <= half), F.lit(False))
    nodes = nodes.select("node", agree.alias("onward"), "first")
    known = linked.join(nodes, F.col("edge") == F.col("node"))
    place = F.struct("place", "onward", (F.col("first") == F.struct("ref", "place")).alias("source"))
    return known.groupBy("ref").agg(F.array_sort(F.collect_list(place)).alias("places"))


class Paths:
    """The unbranching paths of some texts: which text, first word, end, and whether this is the path's source."""

    def __init__(self, places: pa.Array, words: Words, half: int):
        counts = pc.list_value_length(places).fill_null(0).to_numpy()
        found = places.flatten()
        self.at = np.repeat(words.rows[:-1], counts) + found.field("place").to_numpy()
        onward = found.field("onward").to_numpy(zero_copy_only=False).astype(bool)
        begins = np.ones(len(self.at), dtype=bool)
        begins[1:] = ~onward[:-1]
        self.path = np.cumsum(begins) - 1
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(self.at)) - 1 if len(first) else first
        self.first, self.end = self.at[first], self.at[last] + half
        self.source = found.field("source").to_numpy(zero_copy_only=False).astype(bool)[first]

    def holding(self, starts: np.ndarray, size: int) -> np.ndarray:
        """For each window the path that it lies in, or -1."""
        if not len(self.at):
            return np.full(len(starts), -1)
        before = np.searchsorted(self.at, starts, side="right") - 1
        path = self.path[np.maximum(before, 0)]
        return np.where((before >= 0) & (starts + size <= self.end[path]), path, -1)


def remove_repeats(docs: DataFrame, size: int = 35, doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = (), tidy: bool = True) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts elsewhere.

    Windows are compared across and within all texts as they came, so no copy of a
    passage stays.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``first_removed`` and ``last_removed`` (spans of removed words)
    and ``text`` (the kept words, joined by single spaces; unless ``tidy``, a text that
    keeps all its words stays as it is), then ``rest``, a struct of
    the columns ``carry``, if any.  A null text has no words.  Rows with a null or
    repeated id are told apart by their text; equal rows repeat each other.
    """
    rest = [F.struct(*[docs[c].alias(c) for c in carry]).alias("rest")] if carry else []
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"), *rest)
    rows = rows.withColumn("ref", F.xxhash64("doc_id", "text"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found = Windows(part.column("text"), size)
            at = np.unique(found.own)
            place = at - found.words.rows[found.row[at]]
            yield pa.record_batch([pa.array(found.edges[at].view(np.int64)), part.column("ref").take(pa.array(found.row[at])), pa.array(place.astype(np.int32))], ["edge", "ref", "place"])

    half = (size + 1) // 2
    found = rows.select("ref", "text").mapInArrow(edges, "edge long, ref long, place int")
    shared = _compacted(_repeated(found, "edge"), half)
    # With equal columns, one exchange of the texts serves this join and the last one.
    dealt, columns = rows.repartition("ref"), rows.columns

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found = Windows(part.column("text"), size)
            paths, refs = Paths(part.column("places"), found.words, half), part.column("ref").to_numpy()
            marked = np.zeros(len(found.hashes) + 1, dtype=bool)
            marked[paths.at] = True
            tried = np.flatnonzero(marked[found.own])
            starts = found.starts[tried]
            path = paths.holding(starts, size)
            told = np.isin(path, np.flatnonzero(paths.source))
            open_or_told = (path < 0) | told
            tried, starts, told = tried[open_or_told], starts[open_or_told], told[open_or_told]
            long = np.flatnonzero(paths.end - paths.first >= size)
            # A path's own row needs no comparison; its key only spreads such rows.
            key = np.concatenate((found.full[tried].view(np.int64), refs[found.row[paths.first[long]]]))
            first = np.concatenate((starts, paths.first[long]))
            length = np.concatenate((np.full(len(starts), size), (paths.end - paths.first)[long]))
            state = np.concatenate((np.where(told, TOLD, OPEN), np.full(len(long), PATH)))
            row = found.row[first]
            yield pa.record_batch(
                [pa.array(key), pa.array(refs[row]), pa.array((first - found.words.rows[row]).astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(state.astype(np.int8))],
                ["window", "ref", "place", "length", "state"],
            )

    tried = dealt.join(shared, "ref").select(*columns, "places").mapInArrow(windows, "window long, ref long, place int, length int, state byte")
    often = tried.where(F.col("state") != PATH).groupBy(F.col("window").alias("__key")).agg(F.count("*").alias("__n"), F.max("state").alias("__told"))
    often = often.where((F.col("__n") > 1) | (F.col("__told") == TOLD)).select("__key")
    kept = tried.where(F.col("state") != TOLD).join(often, F.col("window") == F.col("__key"), "left")
    kept = kept.where(F.col("__key").isNotNull() | (F.col("state") == PATH))
    repeated = kept.groupBy("ref").agg(F.collect_set(F.struct("place", "length")).alias("places"))

    carried = ["rest"] if carry else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            done = _cut(part, tidy)
            yield pa.record_batch([*done.columns, *map(part.column, carried)], [*done.schema.names, *carried])

    schema = "doc_id long, n_words long, n_removed long, first_removed array<int>, last_removed array<int>, text string"
    if carry:
        schema += f", rest {rows.schema['rest'].dataType.simpleString()}"
    return dealt.join(repeated, "ref", "left").select(*columns, "places").mapInArrow(cut, schema)


def _cut(part: pa.RecordBatch, tidy: bool) -> pa.RecordBatch:
    """The texts without the words that the spans at ``places`` cover."""
    words, places = Words(part.column("text"), SPACED), part.column("places")
    counts = pc.list_value_length(places).fill_null(0).to_numpy()
    starts = np.repeat(words.rows[:-1], counts) + places.flatten().field("place").to_numpy()
    ends = starts + places.flatten().field("length").to_numpy()
    change = np.bincount(starts, minlength=len(words.starts) + 1) - np.bincount(ends, minlength=len(words.starts) + 1)
    gone = np.cumsum(change)[:-1] > 0
    row = words.row_of_word()
    removed = np.bincount(row[gone], minlength=part.num_rows)
    before, after = np.ones(len(gone), dtype=bool), np.ones(len(gone), dtype=bool)
    if len(gone):
        before[1:] = ~gone[:-1] | (row[1:] != row[:-1])
        after[:-1] = ~gone[1:] | (row[1:] != row[:-1])
    spans = []
    for edge in (gone & before, gone & after):
        at = np.flatnonzero(edge)
        ends = np.searchsorted(row[at], np.arange(part.num_rows + 1)).astype(np.int32)
        spans.append(pa.ListArray.from_arrays(pa.array(ends), pa.array((at - words.rows[row[at]]).astype(np.int32))))
    # Kept words with one space behind each, except the last of a text.
    kept = np.flatnonzero(~gone)
    lengths = words.ends[kept] - words.starts[kept]
    ends = np.cumsum(lengths + 1)
    source = np.repeat(words.starts[kept] - (ends - lengths - 1), lengths + 1) + np.arange(ends[-1] if len(ends) else 0)
    data = np.append(words.data, np.uint8(32))[np.minimum(source, len(words.data))].astype(np.uint8)
    if len(ends):
        data[ends - 1] = 32
    rest = np.searchsorted(row[kept], np.arange(part.num_rows + 1))
    bounds = np.concatenate(([0], ends))[rest]
    raw = data.tobytes()
    texts = [raw[a : b - 1] if b > a else b"" for a, b in zip(bounds[:-1], bounds[1:])]
    rest = pa.array(texts, pa.binary()).cast(pa.string())
    if not tidy:
        rest = pc.if_else(pa.array(removed == 0), part.column("text"), rest)
    return pa.record_batch(
        [part.column("doc_id"), pa.array(words.counts()), pa.array(removed), *spans, rest],
        ["doc_id", "n_words", "n_removed", "first_removed", "last_removed", "text"],
    )
