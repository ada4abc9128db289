"""Repeated windows against a plain count, on made-up texts whose passages branch, overlap and repeat themselves."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidemark.llm import passages


def made_up(seed: int) -> list[str]:
    rng = random.Random(seed)
    fresh = iter(range(10**6))
    say = lambda n: [f"w{next(fresh)}" for _ in range(n)]
    pool = [say(rng.randint(3, 60)) for _ in range(12)]
    texts = []
    for _ in range(80):
        own: list[str] = []
        for _ in range(rng.randint(1, 6)):
            if rng.random() < 0.4:
                own += say(rng.randint(0, 12))
            passage = rng.choice(pool)
            first = rng.randint(0, len(passage) - 1) if rng.random() < 0.5 else 0
            own += passage[first : first + rng.randint(1, 80)] * (2 if rng.random() < 0.1 else 1)
        texts.append(" ".join(own))
    return [*texts, *texts[:5], " ".join(["a", "b"] * 60), " ".join(["a"] * 50), " ".join(["c", "d", "e"] * 30)]


@pytest.mark.parametrize(("size", "seed"), [(35, 1), (6, 2), (7, 3), (12, 4), (2, 5)])
def test_removal_equals_a_plain_count(spark, size, seed):
    texts = made_up(seed)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    split = [t.split() for t in texts]
    counts = Counter(tuple(w[j : j + size]) for w in split for j in range(len(w) - size + 1))
    found = {r["doc_id"]: r["text"] for r in passages.remove_repeats(frame, size).collect()}
    for i, own in enumerate(split):
        gone = {k for j in range(len(own) - size + 1) if counts[tuple(own[j : j + size])] > 1 for k in range(j, j + size)}
        assert found[i] == " ".join(w for k, w in enumerate(own) if k not in gone), i
