"""Groups and pairs for similarity joins.

Rows that share a key meet in one place, but never an unbounded number of them:
a large group is cut into blocks, and each pair of blocks is compared apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Doubles that are added up together, and tasks that do so.
PIECE, ADDING = 128, 4


def added_up(partial: DataFrame, size: int) -> np.ndarray:
    """The sum of rows that each hold ``size`` packed doubles, added up on the executors; zeros without rows.

    ``ADDING`` tasks add up pieces of ``PIECE`` doubles, so none holds many whole rows; the driver adds
    up their results.
    """
    count = -(-size // PIECE)
    at = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("at")
    pieces = partial.select(F.col(partial.columns[0]).alias("sums"), at)
    pieces = pieces.select("at", F.substring("sums", F.col("at") * (8 * PIECE) + 1, F.lit(8 * PIECE)).alias("piece"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, piece in zip(batch.column("at").to_pylist(), batch.column("piece").to_pylist()):
                sums[i] = sums.get(i, 0.0) + np.frombuffer(piece)
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["at", "piece"])

    total = np.zeros(size)
    for row in pieces.repartition(ADDING).mapInArrow(add, "at int, piece binary").collect() if size else ():
        total[row["at"] * PIECE : (row["at"] + 1) * PIECE] += np.frombuffer(row["piece"])
    return total


def in_blocks(rows: DataFrame, key: str, member: str, size: str, limit: int) -> DataFrame:
    """Rows with the column ``blocks`` for :func:`map_groups`; each pair of a key's rows shares at least one.

    ``size`` names a column with each row's weight.  A key whose rows weigh up to
    ``limit`` is one group; a heavier one is cut into blocks of about half of it,
    and a group is made of every pair of blocks.  Keys with a single row are left out.
    """
    totals = rows.groupBy(F.col(key).alias("__key")).agg(F.sum(size).alias("__weight"), F.count("*").alias("__rows"))
    totals = totals.where("__rows > 1")
    cuts = F.when(F.col("__weight") <= limit, 1).otherwise(F.ceil(F.col("__weight") * 2 / limit)).cast("int")
    rows = rows.join(totals.select("__key", cuts.alias("__cuts")), F.col(key) == F.col("__key"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(member), F.col("__cuts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("__cuts") - 1))
    rows = rows.withColumn("__other", other)
    return rows.withColumn("blocks", F.struct(F.least("block", "__other").alias("a"), F.greatest("block", "__other").alias("b"))).drop("__key", "__cuts", "__other")


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str, least: int = 20_000) -> DataFrame:
    """Apply ``work`` to whole groups of rows with equal ``keys``, many groups at a time.

    ``work`` gets a table and the row at which each of its groups begins, followed
    by the number of rows.  Tables have about ``least`` rows, or one larger group.
    """
    dealt = rows.withColumn("__group", F.xxhash64(*keys)).repartition("__group").sortWithinPartitions("__group", *keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            waiting.append(batch)
            held += batch.num_rows
            if held < least:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            groups = table["__group"].to_numpy()
            last = int(np.searchsorted(groups, groups[-1]))
            if last:
                yield from work(table.slice(0, last), _starts(groups[:last]))
            waiting = table.slice(last).to_batches()
            held = table.num_rows - last
        if held:
            table = pa.Table.from_batches(waiting).combine_chunks()
            yield from work(table, _starts(table["__group"].to_numpy()))

    return dealt.mapInArrow(run, schema)


def _starts(groups: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]))


def pairs(starts: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within the groups that begin at ``starts``, up to about ``most`` at a time."""
    ends = np.repeat(starts[1:], np.diff(starts))
    at, gap, left, right, held = np.arange(len(ends)), 1, [], [], 0
    while len(at := at[at + gap < ends[at]]):
        left.append(at)
        right.append(at + gap)
        held += len(at)
        gap += 1
        if held >= most:
            yield np.concatenate(left), np.concatenate(right)
            left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest item that the links lead to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
