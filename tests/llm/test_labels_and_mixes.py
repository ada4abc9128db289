"""Licence titles get their own label and no other; every language, source and topic gets its share of a mix."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import licenses, mixing

TITLES = {
    "Creative Commons Attribution 4.0": ["cc-by"],
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "Creative Commons Attribution-Non-Commercial 3.0": ["cc-by-nc"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "Creative Commons Attribution-NoDerivs 4.0": ["cc-by-nd"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "GNU General Public License Version 3": ["gpl-3"],
    "GNU Lesser General Public License Version 3": ["lgpl"],
    "GNU Library General Public License Version 2": ["lgpl"],
    "GNU Affero General Public License Version 3": ["agpl"],
}


def test_titles_get_their_own_label_only(spark):
    rows = spark.createDataFrame([(i, around.format(t)) for i, t in enumerate(TITLES) for around in ("{}", "see the {}, or ask")], "doc_id long, text string")
    for r in licenses.scan(rows).collect():
        assert sorted({m["label"] for m in r["matches"]}) == list(TITLES.values())[r["doc_id"]]


@pytest.fixture(scope="module")
def mixed(spark):
    """Invented texts in 150 languages of like size and 12 sources of unlike size, some rows without an id."""
    rng = random.Random(11)
    say = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(rng.randint(20, 60)))
    rows = [(None if i % 10 == 0 else i, say(), f"l{i % 150}", f"s{int(12 * rng.random() ** 2)}") for i in range(6000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)


def test_shares_equal_a_plain_raking(mixed):
    """Targets by the stated rule and plain proportional fitting over all documents, in NumPy."""
    settings = mixing.Mix(kept=0.5, flatten=0.5, topics=4, rounds=40, weights={"lang": {"l7": 0.25}})
    drawn = mixing.sample(mixed, settings).toPandas()
    words = drawn["n_words"].to_numpy(float)
    axes = [np.unique(drawn[c].astype(str), return_inverse=True) for c in ("source", "lang", "topic")]
    goals = []
    for names, place in axes:
        have = np.bincount(place, words)
        pull = have**settings.flatten * np.where(names == "l7", 0.25, 1.0)
        low, high = 0.0, 1e9
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if np.minimum(have, middle * pull).sum() < settings.kept * words.sum() else (low, middle)
        goals.append(np.minimum(have, high * pull))
    chance = np.ones(len(words))
    factors = [np.ones(len(names)) for names, _ in axes]
    for _ in range(300):
        for axis, (_, place) in enumerate(axes):
            chance = np.minimum(1, np.prod([f[p] for f, (_, p) in zip(factors, axes)], axis=0))
            factors[axis] *= goals[axis] / np.bincount(place, words * chance)
    for (names, place), goal in zip(axes, goals):
        found = np.bincount(place, words * drawn["probability"])
        assert found == pytest.approx(np.bincount(place, words * chance), rel=0.03)
        assert found == pytest.approx(goal, rel=0.03)


def test_rows_without_an_id_are_drawn_one_by_one(mixed):
    drawn = mixing.sample(mixed, mixing.Mix(kept=0.5, flatten=1.0)).where("doc_id IS NULL")
    assert 0.4 < drawn.agg(F.avg(F.col("sampled").cast("int"))).first()[0] < 0.6
