"""URL filter: explicit rules first, gradient-boosted trees over lexical features for the rest.

The URLs that a rule decides are the labelled ones; the trees learn from them
what blocked addresses look like.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COUNTED = SMALL + "0123456789-_./?=&%"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    blocks: bool


RULES = (
    Rule("org", "/", False),
    Rule("example.org", "/es/", True),
    Rule("example.org", "/en/1", True),
    Rule("com", "/fr/", False),
    Rule("com", "/de/", True),
)

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "labels", "digits", "entropy",
    "parameters", "hyphens", "secure", "fragment", "suffix_rate", "section_rate",
]


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("`__url`")))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as (size, rule, blocks); null where none does."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.blocks).alias("blocks")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting))


def _entropy(url: Column) -> Column:
    """Shannon entropy of the URL's letters, digits and marks, in bits."""
    size = F.greatest(F.length(url), F.lit(1))
    shares = [(F.length(url) - F.length(F.replace(url, F.lit(c), F.lit("")))) / size for c in COUNTED]
    return reduce(lambda a, b: a + b, [F.when(s > 0, -s * F.log2(s)).otherwise(0.0) for s in shares])


def _rates(known: DataFrame, key: str, rate: str) -> DataFrame:
    """Share of blocked URLs by ``key``, drawn towards one half where there are few."""
    blocked = F.sum(F.col("rule.blocks").cast("double"))
    return known.groupBy(key).agg(((blocked + 1) / (F.count("*") + 2)).alias(rate))


def describe(pages: DataFrame, rules: tuple[Rule, ...], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, the deciding rule and the lexical features of every URL."""
    rows = pages.select(pages[page_id].alias("page_id"), pages[url].alias("__url"))
    host, path = parts(F.col("__url"))
    rows = rows.select("page_id", F.coalesce("__url", F.lit("")).alias("address"), host.alias("host"), path.alias("path"))
    address, host, path = F.col("address"), F.col("host"), F.col("path")
    query = F.regexp_extract(address, r"\?([^#]*)", 1)
    return rows.withColumns({
        "rule": longest_rule(host, path, rules),
        "suffix": F.substring_index(host, ".", -1),
        "section": F.regexp_extract(path, r"^/([^/]*)/", 1),
        "url_length": F.length(address).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "labels": F.regexp_count(host, F.lit(r"\.")).cast("double"),
        "digits": F.regexp_count(address, F.lit("[0-9]")) / F.greatest(F.length(address), F.lit(1)),
        "entropy": _entropy(F.lower(address)),
        "parameters": F.when(query != "", F.regexp_count(query, F.lit("&")) + 1.0).otherwise(0.0),
        "hyphens": F.regexp_count(address, F.lit("[-_]")).cast("double"),
        "secure": address.startswith("https").cast("double"),
        "fragment": F.contains(address, F.lit("#")).cast("double"),
    })


def judge(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    page_id: str = "page_id",
    url: str = "url",
    training_rows: int = 50_000,
    trees: int = 10,
    depth: int = 4,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (how blocked the URL looks) of every row.

    The verdict is the longest fitting rule's, otherwise that of the trees.  They
    learn from about ``training_rows`` of the URLs that a rule decides, chosen by a
    hash of the URL.  Where the rules never both allow and block, the trees have
    nothing to tell apart and the other URLs get the verdict that the rules gave,
    or ``allow`` where no rule fitted at all.
    """
    rows = describe(pages, rules, page_id, url)
    known = rows.where(F.col("rule").isNotNull())
    count = known.agg(F.count("*").alias("n"), F.avg(F.col("rule.blocks").cast("double")).alias("share")).first()
    suffixes, sections = _rates(known, "suffix", "suffix_rate"), _rates(known, "section", "section_rate")
    rated = lambda frame: frame.join(suffixes, "suffix", "left").join(sections, "section", "left").fillna(0.5, ["suffix_rate", "section_rate"])
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if count["share"] in (None, 0.0, 1.0):
        scored = rows.withColumn("score", F.lit(float(count["share"] or 0.0)))
    else:
        space = 1 << 30
        chosen = F.pmod(F.xxhash64("address"), F.lit(space)) < int(space * min(1.0, training_rows / count["n"]))
        sample = assembler.transform(rated(known.where(chosen))).select("features", F.col("rule.blocks").cast("double").alias("label"))
        model: GBTClassificationModel = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, maxMemoryInMB=64).fit(sample)
        scored = model.transform(assembler.transform(rated(rows))).withColumn("score", vector_to_array("probability")[1])
    blocks = F.coalesce(F.col("rule.blocks"), F.col("score") >= 0.5)
    return scored.select("page_id", "host", "path", F.col("rule.rule").alias("rule"), F.when(blocks, "block").otherwise("allow").alias("verdict"), "score")
