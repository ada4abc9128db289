"""Repair of conversations whose turns were lost, repeated, cut short or given the wrong role.

A conversation is well formed if it has no turns, or an optional system turn and then
user and assistant turns by turns, ending with the assistant.  Each one gets the
cheapest edits that make it so.

What an edit costs depends only on the roles and faults of the turns, and many
conversations end alike.  So these are spelled as words, one letter for a turn, and the
words are read from their ends: every different ending is one node of an automaton,
in which the cost to go and the next edit are worked out once for each role that may
come before, for all conversations that end that way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.components import stored

SPACE = " \t\n\x0b\x0c\r"
#: After each role (``^``: before the first turn) the one of user and assistant that may follow.
FOLLOWS = {"^": "u", "s": "u", "u": "a", "a": "u"}


@dataclass(frozen=True)
class Costs:
    """What edits cost.  ``cut_short`` is added for every truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_short: int = 5


class Endings:
    """The automaton of all endings, for words that come sorted by their reversed spelling.

    Then words with a common ending follow each other, so only the nodes of the last
    word are held.  A node has for each last role the cost to go, the next edit, and the
    role after it.  Of edits that cost the same, the one with the smallest letter is
    taken, which makes the whole audit the smallest.
    """

    def __init__(self, costs: Costs):
        self.costs = costs
        never = float("inf")
        self.nodes = [self._with_inserts({"^": (0, "", ""), "a": (0, "", ""), "s": (never, "", ""), "u": (never, "", "")})]
        self.word = ""

    def _with_inserts(self, node: dict) -> dict:
        while True:
            better = {last: (node[role][0] + self.costs.insert, "I", role) for last, role in FOLLOWS.items()}
            better = {last: edit for last, edit in better.items() if edit[:2] < node[last][:2]}
            if not better:
                return node
            node = node | better

    def _node(self, turn: str, after: dict) -> dict:
        node, extra, own = {}, self.costs.cut_short if turn.isupper() else 0, turn.lower()
        for last, role in FOLLOWS.items():
            edits = [(after[last][0] + self.costs.delete, "D", last)]
            if turn not in "bd":
                edits.append((after[role][0] + extra + self.costs.rerole, "R", role))
                if own == role or (own == "s" and last == "^"):
                    edits.append((after[own][0] + extra, "K", own))
            node[last] = min(edits)
        return self._with_inserts(node)

    def edits(self, ending: str) -> tuple[int, list[str]]:
        """The cost of the word that ``ending`` spells backwards, and what to do at each of its turns.

        ``K`` keeps a turn, ``D`` deletes it, ``U`` and ``A`` make it the user's or the
        assistant's; ``u`` and ``a`` insert such a turn.
        """
        shared = len(commonprefix((self.word, ending)))
        del self.nodes[shared + 1 :]
        for turn in ending[shared:]:
            self.nodes.append(self._node(turn, self.nodes[-1]))
        self.word = ending
        last, done, held = "^", [], ""
        for node in reversed(self.nodes):
            while node[last][1] == "I":
                last = node[last][2]
                held += last
            edit, role = node[last][1:]
            if edit:
                done.append(held + (role.upper() if edit == "R" else edit))
                last, held = role, ""
        if done:
            done[-1] += held
        return self.nodes[-1]["^"][0], done


def _placed(rows: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with nulls as spaces; the id in a struct, in which null ids are equal."""
    said = F.coalesce(rows[text], F.lit(" "))
    return rows.select(
        F.struct(rows[conv_id].alias("conv_id")).alias("conversation"), rows[turn].cast("long").alias("turn"),
        F.coalesce(rows[role], F.lit(" ")).alias("role"), said.alias("text"),
        F.substring(said, 1, 32).alias("begin"), F.md5(said.cast("binary")).alias("digest"),
    )


def _place() -> Column:
    """Turns in order; those of one number by role and text."""
    return F.row_number().over(Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "begin", "digest"))


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order; of an unfinished one only the letters are held."""
    def spell(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        starts = np.flatnonzero(table["at"].to_numpy() == 1)
        letters = table["letter"].to_numpy().astype(np.uint8).tobytes().decode("ascii")
        words = [letters[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(letters)])]
        sums = [pa.array(np.add.reduceat(table[c].to_numpy(), starts)) for c in ("gaps", "illegal")]
        ids = table["conversation"].take(pa.array(starts)).combine_chunks()
        return pa.record_batch([ids, pa.array(words, pa.string()), *sums], ["conversation", "word", "gaps", "illegal"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column("at").to_numpy() == 1)
        if len(starts):
            if held or starts[-1]:
                yield spell([*held, batch.slice(0, int(starts[-1]))])
            held = []
            batch = batch.slice(int(starts[-1]))
        if batch.num_rows:
            held.append(batch)
    if held:
        yield spell(held)


def audit(rows: DataFrame, costs: Costs = Costs(), conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Count the faults of every conversation and find its cheapest repair.

    Turns are taken by number, null first.  A turn is blank without a visible
    character, else a duplicate if an earlier one has its role and text, else
    truncated unless its last visible character is one of ``.!?``.  Blank turns and
    duplicates must go.  Null roles and texts count as one space, and null ids as
    one id.

    Returns one row per id: ``conversation`` (a struct with the id), ``gaps`` (missing
    turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``edits``, which says for each
    turn in order what happens there (see :meth:`Endings.edits`).  Ties between repairs go
    to the smallest ``audit`` (see :func:`letters`).
    """
    turns = _placed(rows, conv_id, turn, role, text)
    seen = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    turns = turns.select("conversation", "turn", "role", "begin", "digest", initial.alias("initial"), (seen == "").alias("blank"), F.substring(seen, -1, 1).isin(".", "!", "?").alias("ended"))
    order = Window.partitionBy("conversation").orderBy("at")
    pair = F.concat(F.lag("initial").over(order), "initial")
    turns = turns.withColumn("at", _place()).select(
        "*", F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)).alias("gaps"),
        F.coalesce((~pair.isin("su", "ua", "au")).cast("long"), F.lit(0)).alias("illegal"),
    )
    repeated = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("at")) > 1
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("blank"), "b").when(repeated, "d").when(F.col("ended"), known).otherwise(F.upper(known))
    letters = turns.select("conversation", "at", "gaps", "illegal", F.ascii(letter).alias("letter")).sortWithinPartitions("conversation", "at")
    key = letters.schema["conversation"].dataType.simpleString()
    words = stored(letters.mapInArrow(_spelled, f"conversation {key}, word string, gaps long, illegal long"), "words")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, before, found = Endings(costs), None, None
        for batch in batches:
            totals, edits = [], []
            for ending in batch.column("ending").to_pylist():
                if ending != before:
                    before, found = ending, endings.edits(ending)
                totals.append(found[0])
                edits.append(found[1])
            yield pa.record_batch([*batch.columns[1:], pa.array(totals, pa.int64()), pa.array(edits, pa.list_(pa.string()))], [*batch.schema.names[1:], "cost", "edits"])

    counts = [F.regexp_count("word", F.lit(letter)).cast("long").alias(name) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "[A-Z]"))]
    sorted_words = words.select(F.reverse("word").alias("ending"), "conversation", "gaps", *counts, "illegal").repartitionByRange("ending", "conversation").sortWithinPartitions("ending", "conversation")
    return sorted_words.mapInArrow(repair, f"conversation {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits array<string>")


def letters(edits: Column) -> Column:
    """An audit as one letter per edit: K(eep), D(elete), R(erole), I(nsert)."""
    return F.translate(F.array_join(edits, ""), "UAua", "RRII")


def repair(rows: DataFrame, audits: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns of all conversations: ``conversation``, ``line`` (from 1), ``turn``, ``role`` and ``text``.

    ``audits`` is what :func:`audit` returned for the same rows.  Inserted turns have no
    number and an empty text; conversations of which nothing stays have no rows.
    """
    turns = _placed(rows, conv_id, turn, role, text).withColumn("at", _place())
    edits = audits.select(F.col("conversation").alias("audited"), "edits")
    turns = turns.join(edits, F.col("conversation") == F.col("audited"))
    turns = turns.select("conversation", "at", "turn", "role", "text", F.posexplode(F.split(F.element_at("edits", F.col("at")), "")).alias("part", "edit")).where(F.col("edit").isin(*"KUAua"))
    inserted = F.col("edit").isin("u", "a")
    return turns.select(
        "conversation", F.row_number().over(Window.partitionBy("conversation").orderBy("at", "part")).alias("line"),
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, read one after the other."""
    ids, found, running = [], [], None
    for batch in batches:
        for i, (line, said) in enumerate(zip(batch.column("line").to_pylist(), batch.column("said").to_pylist())):
            if line == 1:
                if running:
                    found.append(running.hexdigest())
                ids.append(batch.column("conversation").slice(i, 1))
                running = hashlib.sha256(said.encode())
            else:
                running.update(b"\n" + said.encode())
        if len(found) >= 10_000:
            yield pa.record_batch([pa.concat_arrays(ids[:-1]), pa.array(found)], ["repaired", "repaired_sha256"])
            ids, found = ids[-1:], []
    if running:
        yield pa.record_batch([pa.concat_arrays(ids), pa.array([*found, running.hexdigest()])], ["repaired", "repaired_sha256"])


def report(rows: DataFrame, conversations: DataFrame, costs: Costs = Costs(), conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text, for every id in ``conversations``.

    Ids may repeat there, and get one row.  Those without any turn in ``rows`` have no
    faults and an empty text.  ``audit`` is as :func:`letters` spells it, and
    ``repaired_sha256`` is of the lines ``role:text``, joined by newlines.
    """
    names = {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
    audits = stored(audit(rows, costs, **names), "audits")
    lines = repair(rows, audits, **names).select("conversation", "line", F.concat_ws(":", "role", "text").alias("said"))
    digests = lines.mapInArrow(_digests, f"repaired {audits.schema['conversation'].dataType.simpleString()}, repaired_sha256 string")
    ids = conversations.select(F.struct(conversations[conv_id].alias("conv_id")).alias("id")).distinct()
    found = ids.join(audits, F.col("id") == F.col("conversation"), "left").join(digests, F.col("id") == F.col("repaired"), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        "id.conv_id", *counts, F.coalesce(letters(F.col("edits")), F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
