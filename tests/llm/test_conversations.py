"""The repair of conversations against an exhaustive search, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tidemark.llm import conversations
from tidemark.llm.conversations import Costs

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns, costs):
    """Cost, audit and lines of the best repair; ``turns`` are (role, text, fault)."""
    known: dict = {}

    def best(i, last, inserted):
        key = (i, last, inserted)
        if key in known:
            return known[key]
        ways = [(0, "", ())] if i == len(turns) and last in "^a" else []
        other = "a" if last == "u" else "u"

        def take(cost, edit, line, rest):
            if rest:
                ways.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if i < len(turns):
            role, text, fault = turns[i]
            take(costs.delete, "D", (), best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = costs.cut_short if fault else 0
                if role[:1] == other or (role[:1] == "s" and last == "^"):
                    take(extra, "K", (f"{role}:{text}",), best(i + 1, role[0], 0))
                take(extra + costs.rerole, "R", (f"{NAMES[other]}:{text}",), best(i + 1, other, 0))
        if inserted < 2:
            take(costs.insert, "I", (f"{NAMES[other]}:",), best(i, other, inserted + 1))
        known[key] = min(ways) if ways else None
        return known[key]

    return best(0, "^", 0)


def plain(rows, costs):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = {t for t, _, _ in rows if t is not None}
    seen, turns = set(), []
    for _, role, text in rows:
        visible = VISIBLE.findall(text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    faults = [f for _, _, f in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns, costs)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def made_up():
    """Invented chats with lost, repeated, blank and cut turns, unknown roles, and nulls in every column."""
    rng = random.Random(6)
    texts = ["Hi.", "Why?", "Well", "No!\n", "", " \t", "so.\u0085", None, "Äh.", "x" * 500 + ".", "x" * 500 + "?"]
    rows = []
    for i in range(300):
        for turn in range(rng.randint(1, 9)):
            if rng.random() < 0.9:
                role = "ua"[turn % 2] if rng.random() < 0.8 else rng.choice(["system", "user", "tool", "", None])
                row = (i, None if rng.random() < 0.05 else turn, NAMES.get(role, role), f"{turn}." if rng.random() < 0.5 else rng.choice(texts))
                rows += [row] * (2 if rng.random() < 0.1 else 1)
    return rows + [(None, 1, "user", "Ok."), (None, 2, "assistant", "Ok."), (900, None, None, None)] + [(901, i, NAMES["ua"[i % 2]], f"{i}.") for i in range(25_000)]


@pytest.mark.parametrize("costs", [Costs(), Costs(3, 9, 2, 1)])
def test_repairs_equal_an_exhaustive_search(spark, made_up, costs):
    rows = made_up if costs == Costs() else made_up[:-25_000]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    every = frame.select("conv_id").union(spark.createDataFrame([(1000,)], "conv_id long"))
    found = {r[0]: tuple(r)[1:] for r in conversations.report(frame, every, costs).collect()}
    by_id: dict = {}
    for i, *row in rows:
        by_id.setdefault(i, []).append(row)
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    long = by_id.pop(901, None)
    if long:
        lines = "\n".join(f"{role}:{text}" for _, role, text in long)
        assert found.pop(901) == (0, 0, 0, 0, 0, 0, "K" * len(long), hashlib.sha256(lines.encode()).hexdigest())
    assert found == {i: plain(own, costs) for i, own in by_id.items()} | {1000: empty}
    assert {"D", "K", "R"} <= set("".join(r[6] for r in found.values()))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.report(none, none).count() == 0
    assert conversations.repair(none, conversations.audit(none)).count() == 0
