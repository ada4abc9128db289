"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.operators.components import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int) -> str:
    """80 invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(80))


@pytest.fixture
def tables(spark, scratch):
    """Made-up documents, some delivered twice or without an id; ``nasty`` ones are labelled toxic."""
    rows = [(i, prose(i)) for i in range(40)] + [(i, prose(i)) for i in range(200, 500)]
    rows += [(1, prose(1)), (2, prose(2)), (None, prose(2)), (None, prose(50)), (None, prose(50)), (3, prose(51))]
    bad = [(i, f"nasty {prose(i)} nasty") for i in range(100, 140)]
    rows += [*bad, (None, f"nasty {prose(60)} nasty"), (4, f"nasty {prose(61)} nasty"), (None, None), (None, "")]
    frame = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    frame.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0) for i in range(200, 500)] + [(i, 1) for i, _ in bad]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_row_is_judged_by_itself_and_one_of_each_group_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, tables), "stage")
    found = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    expected = [(i, prose(i)) for i in [*range(40), *range(200, 500)]] + [(None, prose(50)), (3, prose(51)), (None, None), (None, "")]
    assert found == sorted(expected, key=str)


def test_rows_with_one_id_or_none_are_drawn_by_their_own_chance(spark, scratch):
    rows = [(None, prose(i), "en", "s", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(corpus_pipeline.ROW, F.monotonically_increasing_id())
    kept = corpus_pipeline.mix_sources(spark, stored(docs, "keyed"), scratch)
    assert 200 < kept.count() < 280 and kept.columns == docs.columns
