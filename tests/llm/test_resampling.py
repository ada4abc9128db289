"""Importance resampling against a plain version, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from tidemark.llm import resampling
from tidemark.llm.resampling import Resampling


def runs(text, longest):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(own), [" ".join(own[i : i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1)]


def plain(docs, target, s: Resampling):
    bucket = lambda feature: zlib.crc32(feature.encode()) % s.buckets
    counts = []
    for texts in ([t for _, t in docs], target):
        total = [0] * s.buckets
        for text in texts:
            for feature in runs(text, s.longest)[1]:
                total[bucket(feature)] += 1
        counts.append(total)
    (corpus, wanted), size = counts, s.buckets
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + size) / ((c + 1) * (sum(wanted) + size)))) for c, t in zip(corpus, wanted)]
    rows = []
    for i, text in docs:
        words, features = runs(text, s.longest)
        weight = sum(gain[bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{s.seed}:{(text or '') if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= s.least_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for place, row in enumerate(able[: len(able) * s.percent // 100]):
        row[5] = place + 1
    return rows


@pytest.fixture(scope="module")
def docs():
    """Texts of common and rare words, with copies and odd rows."""
    rng = random.Random(5)
    common, rare = ["the", "Of", "ü", "and", "to"], [f"w{i}" for i in range(3000)]
    say = lambda: " ".join(rng.choice(common if rng.random() < 0.6 else rare) for _ in range(rng.randint(1, 80)))
    rows = [(i, say()) for i in range(300)]
    return rows + [(300, rows[5][1]), (5, rows[5][1]), (301, None), (302, ""), (303, "a" * 50_000), (None, rows[7][1]), (304, "the " * 20_000)]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_a_plain_one(spark, docs, longest):
    settings = Resampling(longest=longest, buckets=500, percent=30, frequent=0.01)
    target = [" ".join(t.split()[:20]) for i, t in docs[:40]] + [None, "never seen"]
    frame = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, score string").repartition(4)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), settings)
    assert sorted(map(str, map(list, found.collect()))) == sorted(map(str, plain(docs, target, settings)))


def test_frequent_words_and_pairs_are_held(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    head = resampling.frequent(frame, "text", Resampling(frequent=0.01))
    words = [w.decode() for w in head.words.to_pylist()]
    assert {"the", "of", "ü", "and", "to"} <= set(words) and len(words) <= 200
    assert head.states.tolist() == [zlib.crc32(w.encode()) for w in words] and 0 < len(head.pairs) <= 200


def test_empty_tables(spark):
    docs = spark.createDataFrame([(i, "a b " * 20) for i in range(10)], "doc_id long, text string")
    assert resampling.resample(docs.where("false"), docs).count() == 0
    assert [r["rank"] for r in resampling.resample(docs, docs.where("false")).where("rank IS NOT NULL").collect()] == [1]
