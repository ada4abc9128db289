"""JSON property objects for graph tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**fields: Column | str) -> Column:
    """A JSON object text with one key per keyword, keeping NULL values as ``null``.

    Spark's ``to_json`` omits NULL fields unless told otherwise; property
    objects keep every key so that readers see a fixed shape.
    """
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
