"""Streaming reader for the raw feeds: new files under a folder become rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream feed ``name`` from the parquet files arriving in ``folder``.

    The schema is the feed's declared one; nothing is inferred.  ``file_glob``
    selects the feed's files, or folders of part files, when the folder holds
    other feeds too (by default ``<name>*.parquet``).  ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob or f'{name}*.parquet'}")
