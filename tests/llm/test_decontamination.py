"""The search for test questions against a plain one, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontamination


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=10):
    """Hit words and the ids of the questions, by comparing every window everywhere."""
    own = split(text)
    hit, found = set(), set()
    for item, question in items:
        words = split(question)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == words[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add("" if item is None else str(item))
    return len(own), hit, sorted(found)


@pytest.fixture(scope="module")
def made_up():
    """Few different words, so that windows begin and end alike; short, empty, null and repeated questions."""
    rng = random.Random(3)
    say = lambda count, words="ab ü c1 Dd e": " ".join(rng.choices(words.split(), k=count))
    items = [(i, say(rng.randint(10, 30), "ab ü c1 Dd e f g h i j k l")) for i in range(30)]
    items += [(100, "x y"), (101, "lone"), (102, ""), (103, None), (None, items[0][1]), (7, items[8][1]), (8, items[8][1]), (104, "a b " * 12), (10, "Dd, e: ab")]
    docs = []
    for i in range(60):
        own = say(rng.randint(0, 60)).split()
        for _, question in rng.sample(items, 2):
            words = (question or "").upper().split()
            at, first = rng.randint(0, len(own)), rng.randint(0, max(0, len(words) - 9))
            own[at:at] = words[first : first + rng.randint(8, 30)]
        docs.append((i, "; ".join(own), "clash"))
    docs += [(60, None, ""), (61, "", ""), (62, "lone", ""), (None, "x y", ""), (1, docs[1][1], ""), (63, "a b " * 4000 + items[3][1], ""), (64, "x", "")]
    return docs, items


@pytest.mark.parametrize("most", [200_000, 150])
def test_hits_equal_a_plain_search(spark, made_up, most):
    docs, items = made_up
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3)
    found = decontamination.find(frame, spark.createDataFrame(items, "item_id long, text string"), most=most).collect()
    got = sorted((str(r["doc_id"]), r["n_words"], [i for a, b in zip(r["first_hit"], r["last_hit"]) for i in range(a, b + 1)], r["items"]) for r in found)
    expected = []
    for i, text, _ in docs:
        count, hit, named = plain(text, items)
        expected.append((str(i), count, sorted(hit), named))
    assert got == sorted(expected)
    assert sum(bool(e[2]) for e in expected) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find(docs, items).collect()] == [(1, 2, [], [], [])]
    assert decontamination.find(docs.where("false"), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_search_moves_on_where_no_pattern_can_end():
    codes = np.arange(10, dtype=np.uint64)[None, :] + np.uint64(1)
    patterns = decontamination.Patterns(codes, np.zeros(1, np.int64))
    text = np.concatenate([np.full(5000, 99, np.uint64), codes[0], np.full(5000, 98, np.uint64)])
    assert patterns.shifts.max() == 9 and len(patterns._stops(text)) <= 2
    assert [x.tolist() for x in patterns.find(text)] == [[5000], [0]]
