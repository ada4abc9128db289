"""From raw documents to tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents its predecessor kept, and the folder
of the tables, and returns a DataFrame; all but the last return documents.

Ids may be null or repeated, so the first stage gives every row a key of its own,
by which the later ones decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, mixing, passages, similarity, toxicity
from tidemark.llm.queries import TOXIC, table, tokenizer_file
from tidemark.operators.components import stored


#: The column with each row's own key.
ROW = "__row"

#: Up to so many rejected rows, their keys (8 bytes each) are sent to all tasks.
MOST_SENT = 2_000_000


def _others(docs: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in docs.columns if c != "text")


def _unpacked(docs: DataFrame) -> dict[str, Column]:
    """Where the columns of ``docs`` are once an operator has carried all but the text in ``rest``."""
    return {c: F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns}


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose keys are not among the rejected.

    Few keys go to the texts; beyond ``MOST_SENT`` both are dealt out by key.
    """
    rejected = stored(rejected.select(ROW), "rejected")
    if rejected.count() <= MOST_SENT:
        rejected = F.broadcast(rejected)
    return docs.join(rejected.select(F.col(ROW).alias("__rejected")), docs[ROW] == F.col("__rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject, each with a key.

    The keys hold once the result is written; computed again, they may differ.
    """
    model = toxicity.fit(docs, table(spark, tables, "labels"))
    kept = toxicity.score(docs, model, carry=_others(docs)).where(F.col("score") < TOXIC)
    return kept.select(*[c.alias(name) for name, c in _unpacked(docs).items()], F.monotonically_increasing_id().alias(ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; those without text all stay."""
    linked = similarity.join(docs, doc_id=ROW).where("n_links > 0").select(F.col("doc_id").alias(ROW), "class_id")
    linked = stored(linked.join(docs.select(ROW, "doc_id"), ROW), "linked")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = linked.groupBy("class_id").agg(F.min(order).alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    return _without(docs, linked.join(first, ROW, "left_anti"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that stand anywhere else; others keep their text as it is."""
    cut = passages.remove_repeats(docs, doc_id=ROW, carry=_others(docs), tidy=False)
    columns = _unpacked(docs)
    if "n_chars" in columns:
        shorter = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, shorter).otherwise(columns["n_chars"])
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics approach their targets.

    The draw follows the id, or the text where there is none, and not the key: so it
    can be repeated however the rows are dealt.
    """
    named = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    drawn = mixing.sample(named, carry=(ROW,))
    return _without(docs, drawn.where(~F.col("sampled")).select(F.col(f"rest.{ROW}").alias(ROW)))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and the length of the text that they decode to."""
    decoded = bpe.encode_documents(docs, tokenizer_file(), decoded=True)
    return decoded.select("doc_id", "n_tokens", F.length("text").cast("long").alias("n_chars"), "tokens")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
