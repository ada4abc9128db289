"""Mix sources to target weights: raking of token weights, then sampling.

Tokens of a corpus are weighted so that sources, languages and topics each get
their target share (iterative proportional fitting).  A document is drawn with
its weight as probability, so weights never pass one and nothing is repeated.

Sources may be many: each is one row of a distributed table, with its tokens by
language and topic, and finds its own factor there.  Languages and topics are
few (there are under 8,000 languages); their factors are held by the driver and sent to
the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import added_up
from tidemark.llm.words import SPACED, Words, slices
from tidemark.operators.components import stored

PROFILE = 32


@dataclass(frozen=True)
class Mix:
    """What to aim for.

    ``kept`` is the share of all words to draw.  The words of a source, language or
    topic count to the power ``flatten`` towards its target (1 keeps the shares, 0
    makes them equal), times its entry in ``weights``, if it has one; no target
    exceeds what there is.  ``languages`` bounds the names that get a target of their own,
    the largest ones; it is above the number of languages that there are.
    """

    kept: float = 0.8
    flatten: float = 0.7
    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    topics: int = 8
    languages: int = 10_000
    rounds: int = 12
    seed: int = 1


def profile(docs: DataFrame, doc_id: str, text: str, source: str, lang: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row: id, what its draw follows (the id, or else the text), source, language, number of words, a short direction of its longer words, and ``carry`` in ``rest``."""
    name = lambda c: F.coalesce(docs[c].cast("string"), F.lit(""))
    rest = [F.struct(*[docs[c].alias(c) for c in carry]).alias("rest")] if carry else []
    key = docs[doc_id].cast("long")
    rows = docs.select(key.alias("doc_id"), F.coalesce(key, F.xxhash64(docs[text])).alias("draw"), name(source).alias("source"), name(lang).alias("lang"), docs[text].alias("text"), *rest)
    carried = ["rest"] if carry else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            words = Words(pc.utf8_lower(part.column("text")), SPACED)
            telling = words.ends - words.starts >= 5
            hashes, row = words.hashes()[telling], words.row_of_word()[telling]
            signs = np.where(hashes >> np.uint64(63), 1.0, -1.0)
            sums = np.bincount(row * PROFILE + (hashes % np.uint64(PROFILE)).astype(np.int64), signs, part.num_rows * PROFILE)
            sums = sums.reshape(-1, PROFILE)
            sums /= np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
            packed = pa.array([s.tobytes() for s in sums.astype(np.float32)], pa.binary())
            yield pa.record_batch([*(part.column(c) for c in ("doc_id", "draw", "source", "lang")), pa.array(words.counts()), packed, *map(part.column, carried)], ["doc_id", "draw", "source", "lang", "n_words", "profile", *carried])

    schema = "doc_id long, draw long, source string, lang string, n_words long, profile binary"
    if carry:
        schema += f", rest {rows.schema['rest'].dataType.simpleString()}"
    return rows.mapInArrow(run, schema)


def _profiles(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, PROFILE)


def topics(profiles: DataFrame, count: int, rounds: int = 5) -> np.ndarray:
    """Centres of ``count`` topics: k-means by direction over all documents, summed by partition."""
    first = profiles.where("n_words > 0").orderBy(F.xxhash64("profile"), "doc_id").limit(count).select("profile")
    centres = np.array([np.frombuffer(r[0], np.float32) for r in first.collect()], dtype=np.float64).reshape(-1, PROFILE)
    for _ in range(rounds if len(centres) else 0):
        def add(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(centres)
            for batch in batches:
                own = _profiles(batch.column("profile"))
                np.add.at(total, (own @ centres.T).argmax(1), own)
            yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])

        sums = added_up(profiles.select("profile").mapInArrow(add, "sums binary"), centres.size).reshape(centres.shape)
        length = np.linalg.norm(sums, axis=1)[:, None]
        centres = np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
    return centres


def _targets(words: np.ndarray, pull: np.ndarray, total: float) -> np.ndarray:
    """Targets in proportion to ``pull``, none above ``words``, that add up to ``total``."""
    low, high = 0.0, float(np.max(words / np.maximum(pull, 1e-12), initial=1.0))
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if np.minimum(words, middle * pull).sum() < total else (low, middle)
    return np.minimum(words, high * pull)


def _factors(words: np.ndarray, targets: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each source the factor that brings its expected words to its target, with no probability above one."""
    factor = np.ones(len(words))
    for _ in range(30):
        now = (words * np.minimum(1, factor[:, None] * cells)).sum(1)
        factor *= targets / np.maximum(now, 1e-9)
    return factor


def sample(docs: DataFrame, mix: Mix = Mix(), doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang", carry: tuple[str, ...] = ()) -> DataFrame:
    """Draw documents so that sources, languages and topics approach their targets.

    Returns one row per input row: ``doc_id``, ``source``, ``lang``, ``topic``,
    ``n_words``, ``probability`` and ``sampled``, then ``rest``, a struct of the columns
    ``carry``, if any.  A null source or language counts as the empty name.  Languages beyond the ``languages`` largest are raked as one.
    Empty texts have no weight and are always drawn.  The draw depends on the id, or the
    text where there is none, and the seed alone, so it can be repeated.
    """
    profiles = stored(profile(docs, doc_id, text, source, lang, carry), "profiles")
    carried = ["rest"] if carry else []
    centres = topics(profiles, mix.topics)
    wide = max(1, len(centres))
    found = profiles.groupBy("lang").agg(F.sum("n_words").alias("n")).orderBy(F.desc("n"), "lang").limit(mix.languages).collect()
    names = [r["lang"] for r in found]
    place = {name: i for i, name in enumerate(names)}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _profiles(batch.column("profile"))
            topic = (own @ centres.T).argmax(1) if len(centres) else np.zeros(len(own), np.int64)
            language = np.array([place.get(name, len(names)) for name in batch.column("lang").to_pylist()], dtype=np.int64)
            kept = ["doc_id", "draw", "source", "lang", "n_words", *carried]
            yield pa.record_batch([*map(batch.column, kept), pa.array(topic.astype(np.int32)), pa.array((language * wide + topic).astype(np.int32))], [*kept, "topic", "cell"])

    rest = f"rest {profiles.schema['rest'].dataType.simpleString()}, " if carry else ""
    settled = profiles.mapInArrow(settle, f"doc_id long, draw long, source string, lang string, n_words long, {rest}topic int, cell int")
    shape = (len(names) + 1, wide)
    at_once = max(1, min(1024, (1 << 22) // (shape[0] * wide)))  # sources whose cells a task spreads out together
    pull = F.pow(F.sum("n"), F.lit(mix.flatten)) * F.coalesce(F.create_map(*[F.lit(x) for pair in mix.weights.get("source", {"": 1.0}).items() for x in pair])[F.col("source")], F.lit(1.0))
    table = settled.groupBy("source", "cell").agg(F.sum("n_words").cast("double").alias("n")).groupBy("source").agg(
        F.sum("n").alias("words"), pull.alias("pull"), F.collect_list(F.struct("cell", "n")).alias("cells"),
    )
    table = stored(table, "sources")
    # The level at which the sources' targets add up, from one pass over a grid of levels.
    levels = np.geomspace(1e-6, 1.0, 200)
    top = table.agg(F.max(F.col("words") / F.greatest("pull", F.lit(1e-12))).alias("top"), F.sum("words").alias("total")).first()
    top, total = top["top"] or 1.0, top["total"] or 0.0
    sums = table.agg(*[F.sum(F.least("words", F.col("pull") * float(x * top))) for x in levels]).first()
    level = float(np.interp(mix.kept * total, [s or 0.0 for s in sums], levels)) * top

    def dense(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        cells, words = batch.column("cells"), np.zeros((batch.num_rows, shape[0] * wide))
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(cells).to_numpy())
        flat = cells.flatten()
        words[row, flat.field("cell").to_numpy()] = flat.field("n").to_numpy()
        return words, np.minimum(batch.column("words").to_numpy(), level * batch.column("pull").to_numpy())

    def expected(factors: np.ndarray | None) -> np.ndarray:
        """Words by language and topic: all of them, or those that the factors let expect."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(shape[0] * wide)
            for part in (b.slice(i, at_once) for b in batches for i in range(0, b.num_rows, at_once)):
                words, targets = dense(part)
                chance = 1.0 if factors is None else np.minimum(1, _factors(words, targets, factors)[:, None] * factors)
                out += (words * chance).sum(0)
            yield pa.record_batch([pa.array([out.tobytes()])], ["sums"])

        return added_up(table.mapInArrow(add, "sums binary"), shape[0] * wide).reshape(shape)

    whole, factors = expected(None), np.ones(shape)
    goals = []
    for axis, (kind, values) in enumerate((("lang", [*names, None]), ("topic", [str(i) for i in range(wide)]))):
        words = whole.sum(1 - axis)
        wish = np.array([mix.weights.get(kind, {}).get(v, 1.0) for v in values])
        goals.append(_targets(words, words**mix.flatten * wish, mix.kept * total))
    for turn in range(mix.rounds):
        axis = turn % 2
        now = expected(factors.ravel()).sum(1 - axis)
        change = np.where(now > 0, goals[axis] / np.maximum(now, 1e-9), 1.0)
        factors = factors * (change[:, None] if axis == 0 else change)
    final = factors.ravel()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, at_once) for b in batches for i in range(0, b.num_rows, at_once)):
            yield pa.record_batch([part.column("source"), pa.array(_factors(*dense(part), final))], ["source", "factor"])

    by_source = table.mapInArrow(finish, "source string, factor double")
    by_cell = docs.sparkSession.createDataFrame(list(enumerate(final.tolist())), "cell int, share double")
    chance = F.when(F.col("n_words") == 0, 1.0).otherwise(F.least(F.lit(1.0), F.col("factor") * F.col("share")))
    drawn = F.pmod(F.xxhash64("draw", F.lit(mix.seed)), F.lit(1 << 52)) / float(1 << 52)
    return settled.join(F.broadcast(by_cell), "cell").join(by_source, "source").withColumn("probability", chance).select(
        "doc_id", "source", "lang", "topic", "n_words", "probability", (drawn < F.col("probability")).alias("sampled"), *carried
    )
