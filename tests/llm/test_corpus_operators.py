"""The corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, licenses, mixing, neighbours, passages, quality, similarity, toxicity, urls, vectors
from tidemark.llm.folds import held_out
from tidemark.llm.links import added_up

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, id int, places string, ref string"
SYLLABLES = ["ba", "ce", "di", "fo", "gu", "la", "me", "ni", "or", "ü", "é", "st"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: random ones, exact and edited copies, a shared passage, and odd ones."""
    rng = random.Random(4)
    passage, out = words(rng, 60), []
    for i in range(60):
        own = words(rng, rng.randint(1, 300))
        if i % 5 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = passage
        out.append(" ".join(own))
        if i % 4 == 0:
            out.append(out[-1])
        if i % 3 == 0:
            own[len(own) // 2] = "changed"
            out.append("\n".join(own))
    repeated = " ".join(passage[:40])
    return out + [None, "", "   ", "one", "<|endoftext|> x", "a" * 40_000, f"{repeated} {repeated}", " ".join(words(rng, 30_000)),
                  "Released under the MIT License, and under the mit license.", "Apache License, Version 2.0", "CC BY-NC 4.0"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, other columns whose names the operators use themselves, and null ids."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", None, "x", 1, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_library_and_decodes_back(docs, texts):
    encoded = bpe.encode_documents(docs, tokenizer_file())
    found = {r["doc_id"]: r for r in bpe.decode_documents(encoded, tokenizer_file()).collect()}
    assert found == {r["doc_id"]: r for r in bpe.encode_documents(docs, tokenizer_file(), decoded=True).collect()}
    library = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["tokens"], "<u4").tolist() == ids
        assert (found[i]["n_tokens"], found[i]["text"]) == (len(ids), text or "")


def test_python_processes_keep_no_words_after_encoding(spark, docs):
    bpe.encode_documents(docs, tokenizer_file()).collect()
    with open(tokenizer_file(), encoding="utf-8") as file:
        raw = file.read()

    def left(batches):
        for _ in batches:
            own = bpe.tokenizer(raw)
            yield pa.record_batch([pa.array([len(own) + len(own.pieces)])], ["n"])

    assert {r["n"] for r in spark.range(0, 8, 1, 8).mapInArrow(left, "n long").collect()} == {0}


def test_packed_sums_add_up_across_rows_and_pieces(spark):
    rows = np.arange(2100.0).reshape(7, 300)
    packed = spark.createDataFrame([(bytearray(r.tobytes()),) for r in rows], "sums binary").repartition(5)
    assert added_up(packed, 300).tolist() == rows.sum(0).tolist()
    assert added_up(packed.limit(0), 300).tolist() == [0.0] * 300


def test_streamed_tokens_equal_those_of_the_whole_piece():
    with open(tokenizer_file(), encoding="utf-8") as file:
        own = bpe.Tokenizer(file.read())
    own.window = own.lookahead + 40
    rng = random.Random(1)
    for _ in range(30):
        data = "".join(rng.choices(["the", "in", "er", "re", "ing", "s", "-", "=="], k=900)).encode()
        assert list(own.stream(data)) == own.merge(data)


def test_license_notices_stand_where_their_words_do(docs, texts):
    found = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected = []
        for number, notice in enumerate(licenses.NOTICES):
            phrase = notice.text.split()
            expected += [(number, j) for j in range(len(own)) if own[j : j + len(phrase)] == phrase]
        matches = [(m["template"], m["first_word"]) for m in found[i]["matches"] if m["template"] < len(licenses.NOTICES)]
        assert (found[i]["n_words"], sorted(matches)) == (len(own), sorted(expected))


def test_damaged_license_text_is_found(spark):
    text = next(t.text for t in licenses.WORDINGS if t.label == "bsd").replace("binary", "object").replace("use", "uses")
    rows = spark.createDataFrame([(1, f"x {text}"), (2, text.replace("source and", "source or"))], "doc_id long, text string")
    found = {r["doc_id"]: r["matches"] for r in licenses.scan(rows).collect()}
    assert [m["label"] for m in found[1]] == [] and found[2] == []  # the key phrase is damaged in both
    text = next(t.text for t in licenses.WORDINGS if t.label == "bsd").replace("permitted", "allowed")
    found = licenses.scan(spark.createDataFrame([(1, f"x {text}")], "doc_id long, text string")).first()["matches"]
    assert [(m["label"], m["first_word"]) for m in found] == [("bsd", 1)]


def test_inserted_and_missing_words_do_not_hide_a_license(spark):
    """Notices that are altered for the test."""
    isc, gpl, bsd = (next(t.text for t in licenses.WORDINGS if t.label == label) for label in ("isc", "gpl", "bsd"))
    cases = [
        (isc.replace("and or", "and"), ["isc"]), (isc.replace("any purpose", "any good purpose"), ["isc"]),
        (bsd.replace(" and binary", " REM and binary").replace("are permitted", "REM are permitted"), ["bsd"]),
        (gpl.replace("gnu general", "gnu lesser general"), ["lgpl"]),
        (" ".join(isc.split()[6:]), []), (isc.replace(" ", " x "), []),
    ]
    rows = spark.createDataFrame([(i, f"x y {text} z") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: [(m["label"], m["first_word"]) for m in r["matches"]] for r in licenses.scan(rows).collect()}
    assert {i: [label for label, _ in m] for i, m in found.items()} == {i: labels for i, (_, labels) in enumerate(cases)}
    assert found[0] == found[1] == [("isc", 2)]


def test_repeated_windows_are_removed(docs, texts):
    split = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    counts = Counter(tuple(w[j : j + 35]) for w in split for j in range(len(w) - 34))
    found = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(split):
        gone = [False] * len(own)
        for j in range(len(own) - 34):
            if counts[tuple(own[j : j + 35])] > 1:
                gone[j : j + 35] = [True] * 35
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["text"]) == (len(own), sum(gone), kept)
        spans = list(zip(found[i]["first_removed"], found[i]["last_removed"]))
        assert sum(b - a + 1 for a, b in spans) == sum(gone)


def roots(count: int, linked: np.ndarray) -> list[int]:
    """Smallest member that each one reaches, by repeated passes over all links."""
    root = list(range(count))
    for _ in range(count):
        new = [min([root[i], *(root[j] for j in np.flatnonzero(linked[i]))]) for i in range(count)]
        if new == root:
            return root
        root = new
    return root


def test_similar_texts_are_linked(docs, texts):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[j : j + 5]) for j in range(max(1, len(own) - 4))} if own else set())
    linked = np.array([[i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    found = {r["doc_id"]: (r["n_links"], r["class_id"], r["kept"]) for r in similarity.join(docs).collect()}
    classes = roots(len(texts), linked)
    assert found == {i: (linked[i].sum(), c, c == i) for i, c in enumerate(classes)}
    assert linked.any()


def test_links_of_very_long_texts_count_once(spark):
    """Two near copies, so long that their group is cut into three blocks, in the same block."""
    same = [r["id"] for r in spark.range(50).where(F.pmod(F.xxhash64("id"), F.lit(3)) == 0).limit(2).collect()]
    text = " ".join(map(str, range(400_000)))
    rows = spark.createDataFrame([(same[0], text), (same[1], f"{text} more")], "doc_id long, text string")
    assert [r["n_links"] for r in similarity.join(rows).collect()] == [1, 1]


def test_pruning_keeps_likely_pairs():
    limits = similarity.fewest_matches(0.8, 1e-4)
    assert list(limits) == sorted(limits) and 0 < limits[0] < 0.8 * similarity.STEP
    assert limits[-1] < 0.8 * similarity.HASHES


@pytest.fixture(scope="module")
def embeddings(spark):
    """Random directions with close copies, equal vectors, and unusable ones."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    rows = [*base, *(base[:30] + rng.normal(size=(30, 16)) * 0.05), *base[:5], np.zeros(16)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2 if i < 60 else (i - 60) % 2, "x") for i, v in enumerate(rows)]
    rows += [(200, None, 1, "x"), (201, [1.0] * 15 + [None], 1, "x"), (202, [float("nan")] * 16, 1, "x"), (203, rows[0][1], None, "x"), (204, [], 1, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, copies string").persist(), rows


def test_close_vectors_of_one_label_are_linked(embeddings):
    frame, rows = embeddings
    good = [r for r in rows if r[0] < 95]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(good), dtype=bool)
    expected = {r[0]: (0, r[0], True) for r in rows} | {i: (linked[i].sum(), c, c == i) for i, c in enumerate(roots(len(good), linked))}
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_duplicates(frame).collect()} == expected


def test_neighbours_match_an_exhaustive_search(embeddings):
    frame, rows = embeddings
    good = [(r[0], np.array(r[1])) for r in rows if r[0] < 95 or r[0] == 203]
    found: dict[int, list] = {}
    for r in neighbours.nearest(frame, frame.where(F.col("vec_id") % 10 == 0), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, vector in ((i, v) for i, v in good if i % 10 == 0):
        best = sorted((-float(vector @ v), i) for i, v in good if i != query)[:7]
        hits += len({i for _, i in best} & set(found[query]))
    assert set(found) == {i for i, _ in good if i % 10 == 0} and hits >= 0.9 * 7 * len(found)


def test_url_rules_decide_first(spark):
    cases = {
        "http://A.Example.org/en/7": ("a.example.org", "/en/7", "org/", "allow"),
        "https://example.org/en/12?x=1": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://x.com/de/#a": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/fr/1": ("x.com", "/fr/1", "com/fr/", "allow"),
        "http://x.org?q=/a": ("x.org", "", None, None),
        "x.org/a": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, "x") for i, url in enumerate(cases)] + [(100 + i, f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{i}", "x") for i in range(40)]
    found = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string, rule string")).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] in ([verdict] if verdict else ["allow", "block"])


def labelled(spark, good, bad, count: int = 400):
    """Made-up documents of two kinds with their labels; every seventh has none."""
    rows = [(i, bad(i) if i % 3 == 0 else good(i), int(i % 3 == 0)) for i in range(count)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, mark int").repartition(3)
    return frame.select("doc_id", "text"), frame.where("doc_id % 7 != 0").select("doc_id", F.col("mark").alias("toxic"), (1 - F.col("mark")).alias("quality")), frame


def accuracy(scores, frame, expected) -> float:
    unseen = scores.join(frame, "doc_id").where(held_out(F.col("doc_id")))
    right = (F.col("score") >= 0.5).cast("int") == expected
    return unseen.agg(F.avg(right.cast("int"))).first()[0]


def test_toxic_words_are_learned(spark):
    rng = random.Random(8)
    docs, labels, frame = labelled(spark, lambda i: " ".join(words(rng, 40)), lambda i: " ".join([*words(rng, 20), "nasty", *words(rng, 20)]))
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    assert scores.count() == 400 and accuracy(scores, frame, F.col("mark")) > 0.95


def test_quality_is_learned_from_statistics(spark):
    rng = random.Random(9)
    docs, labels, frame = labelled(spark, lambda i: " ".join(words(rng, 60)), lambda i: " ".join(words(rng, 6) * 10).upper() + "!!!")
    scores = quality.fit_and_score(docs, labels)
    assert scores.count() == 400 and accuracy(scores, frame, 1 - F.col("mark")) > 0.95


def test_mix_draws_towards_the_targets(spark):
    rng = random.Random(10)
    rows = [(i, " ".join(words(rng, 50)), "en" if i % 4 else "de", "big" if i % 5 else "small") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    drawn = mixing.sample(frame, mixing.Mix(kept=0.5, flatten=0.0, topics=2))
    shares = {r["source"]: r["n"] for r in drawn.groupBy("source").agg(F.sum(F.col("n_words") * F.col("probability")).alias("n")).collect()}
    assert shares["small"] == pytest.approx(20_000, rel=0.02) and shares["big"] == pytest.approx(30_000, rel=0.02)
    assert drawn.where("sampled").count() == pytest.approx(1000, rel=0.1)


def test_odd_rows_and_empty_tables(spark, docs, texts):
    """Null ids, repeated rows and empty tables give a result for every operator."""
    odd = docs.union(docs.where("doc_id < 5")).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, None, None), (None, 1, 1)], "doc_id long, toxic int, quality int")
    whole = {
        "bpe": lambda d: bpe.encode_documents(d, tokenizer_file()), "licenses": licenses.scan, "passages": passages.remove_repeats,
        "mixing": mixing.sample, "quality": lambda d: quality.fit_and_score(d, labels), "toxicity": lambda d: toxicity.score(d, toxicity.fit(d, labels)),
    }
    for name, operator in whole.items():
        assert operator(odd).count() == len(texts) + 7, name
        assert operator(docs.where("false")).count() == 0, name
    assert similarity.join(odd).count() == len(texts)
    assert similarity.join(docs.where("false")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(empty).count() == neighbours.nearest(empty, empty).count() == 0
    assert urls.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
