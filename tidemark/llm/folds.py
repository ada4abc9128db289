"""Which labelled documents a classifier may learn from, and which test it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids whose labels are never learned; a null id is not among them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame, label: str, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the rows to learn from, one per id.

    Rows without an id or label are left out; of repeated ids the larger label counts.
    """
    key, mark = labels[doc_id].cast("long"), labels[label].cast("int")
    known = labels.where(key.isNotNull() & mark.isin(0, 1) & ~held_out(key))
    return known.groupBy(key.alias("doc_id")).agg(F.max(mark).alias("label"))
