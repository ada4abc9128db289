"""Named jobs over the corpus tables; each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, licenses, mixing, neighbours, passages, quality, resampling, similarity, toxicity, urls, vectors
from tidemark.llm.folds import held_out

#: Scores from which a document counts as toxic, or as good.
TOXIC, GOOD = 0.3, 0.7


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` below the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Which licences does each document name, and where do the short notices stand?"""
    found = licenses.scan(table(spark, tables, "documents"))
    base = F.filter("matches", lambda m: m["template"] < len(licenses.NOTICES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How good is each document's text, by what the labelled documents look like?"""
    scores = quality.fit_and_score(table(spark, tables, "documents"), table(spark, tables, "labels"))
    return _predicted(scores, GOOD)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely is each document toxic?"""
    docs = table(spark, tables, "documents")
    return _predicted(toxicity.score(docs, toxicity.fit(docs, table(spark, tables, "labels"))), TOXIC)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode each document; token count, and digests of the ids and the decoded text."""
    decoded = bpe.encode_documents(table(spark, tables, "documents"), tokenizer_file(), decoded=True)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """May each page be used, judged by its URL alone?"""
    return urls.judge(table(spark, tables, "pages"))


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which embeddings of one label say nearly the same, and which one of each group stays?"""
    return vectors.near_duplicates(table(spark, tables, "embeddings"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    rows = table(spark, tables, "embeddings")
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 20 == 0))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents share most of their five-word phrases, and which one of each group stays?"""
    return similarity.join(table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages that stand anywhere else too?"""
    cut = passages.remove_repeats(table(spark, tables, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """With what probability should each document be drawn, and is it?"""
    return mixing.sample(table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of test questions, and how many of their words are such?"""
    found = decontamination.find(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    lengths = F.zip_with("first_hit", "last_hit", lambda first, last: (last - first + 1).cast("long"))
    hits = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The tenth of the documents that use words most as the test questions do."""
    settings = resampling.Resampling(longest=1)
    return resampling.resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"), settings)
