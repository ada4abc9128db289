"""Table upkeep: upserts, key and domain checks, schema conformance, snapshot writes.

Plain Parquet has no primary keys, enum types or transactional upserts, so
the guarantees a warehouse table needs are stated here as Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import publish


class KeyViolation(ValueError):
    """A table breaks its declared key: duplicates or NULL key parts."""


class DomainViolation(ValueError):
    """A column holds values outside its enum, or NULLs where none may be."""


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_violations(df: DataFrame, keys: str | Sequence[str], count_col: str = "rows") -> DataFrame:
    """Key values that occur on more than one row or have a NULL part.

    NULL key parts group together as one value.  One row per offending key
    value with the number of rows carrying it.  The count is a plain
    aggregate, so a hot key is combined map-side before the shuffle.
    """
    ks = _keys(keys)
    any_null = F.lit(False)
    for k in ks:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*ks)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where((F.col(count_col) > 1) | any_null)
    )


def assert_unique(df: DataFrame, keys: str | Sequence[str], name: str = "table") -> None:
    """Raise ``KeyViolation`` if ``keys`` is not a key of ``df``.

    Runs one job that stops at the first offending key.
    """
    bad = key_violations(df, keys, "_n").limit(5).collect()
    if bad:
        raise KeyViolation(f"{name}: key {list(_keys(keys))} violated, e.g. {[r.asDict() for r in bad]}")


def domain_violations(
    df: DataFrame,
    enums: Mapping[str, Iterable[Any]] | None = None,
    not_null: Iterable[str] = (),
) -> DataFrame:
    """Counts of enum and NOT NULL breaches, one row per (column, check).

    ``enums`` maps a column to its allowed values; NULL is not counted as
    outside the enum (list the column in ``not_null`` for that).  All checks
    run in a single aggregate over the table.
    """
    enums = dict(enums or {})
    not_null = list(not_null)
    checks: list[tuple[str, str, Column]] = []
    for c, allowed in enums.items():
        vals = list(allowed)
        checks.append((c, "enum", F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(vals))))
    for c in not_null:
        checks.append((c, "not_null", F.count_if(F.col(c).isNull())))
    if not checks:
        raise ValueError("no checks given")
    totals = df.agg(*[expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(kind).alias("check"), F.col(f"_{i}").alias("violations"))
            for i, (c, kind, _) in enumerate(checks)
        ]
    )
    return totals.select(F.inline(entries))


def assert_domains(
    df: DataFrame,
    enums: Mapping[str, Iterable[Any]] | None = None,
    not_null: Iterable[str] = (),
    name: str = "table",
) -> None:
    """Raise ``DomainViolation`` when any enum or NOT NULL check fails."""
    bad = [r.asDict() for r in domain_violations(df, enums, not_null).where("violations > 0").collect()]
    if bad:
        raise DomainViolation(f"{name}: {bad}")


def conform(df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Align ``df`` to ``schema`` by name: cast, reorder, fill absent columns.

    Absent columns take ``defaults[name]`` (NULL when not given); columns not
    in the schema are dropped.
    """
    defaults = dict(defaults or {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: str | Sequence[str],
    update_cols: Sequence[str] | None = None,
    check_keys: bool = True,
) -> DataFrame:
    """Insert new keys; on a matching key replace only ``update_cols``.

    Matched rows take the update's value even when it is NULL; their other
    columns keep the target's.  New keys take every column ``updates``
    carries.  The result has the target's schema.  Duplicate keys in
    ``updates`` are an error (checked with one job unless ``check_keys`` is
    false).  One full outer join on the key; no row passes through the
    driver.
    """
    ks = _keys(keys)
    value_cols = [c for c in target.columns if c not in ks]
    update_cols = list(update_cols) if update_cols is not None else [c for c in value_cols if c in updates.columns]
    missing = [c for c in update_cols if c not in updates.columns]
    if missing:
        raise ValueError(f"updates lack columns {missing}")
    if check_keys:
        assert_unique(updates, ks, "updates")
    t = target.select(*ks, *[F.col(c).alias(f"_t_{c}") for c in value_cols], F.lit(True).alias("_in_t"))
    carried = [c for c in value_cols if c in updates.columns]
    u = updates.select(*ks, *[F.col(c).alias(f"_u_{c}") for c in carried], F.lit(True).alias("_in_u"))
    joined = t.join(u, ks, "full")
    out = []
    for c in value_cols:
        if c in update_cols:
            expr = F.when(F.col("_in_u"), F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}"))
        elif c in carried:
            expr = F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(F.col(f"_u_{c}"))
        else:
            expr = F.col(f"_t_{c}")
        out.append(expr.alias(c))
    result = joined.select(*ks, *out)
    return result.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])


def write_snapshot(
    df: DataFrame, path: str, partition_by: str | Sequence[str], rebalance: bool = True, whole: bool = False
) -> str:
    """Persist ``df`` as a partitioned Parquet table; a rerun replaces its partitions.

    Exactly the partitions present in ``df`` are replaced, so rerunning one
    day or one year rewrites only that partition.  They are written beside the
    table and take their places once all are complete (see
    :mod:`tidemark.operators.publish`): readers never see a half-written
    period, and ``df`` may read the partitions that it replaces.  With ``whole``,
    ``df`` is the whole table, and partitions that it lacks go too.

    With ``rebalance`` the rows are first rebalanced on the partition
    columns: adaptive execution then sizes the write tasks so each folder
    gets files of the advisory size, instead of one small file per task and
    folder; a period far larger than the others is split over several tasks.
    Writes of a single period, or by a column with a handful of values,
    skip it: each task then writes one or a few files anyway.
    """
    parts = _keys(partition_by)
    if rebalance:
        df = df.hint("rebalance", *parts)
    staged = publish.incoming(path, whole)
    df.write.partitionBy(*parts).parquet(staged)
    publish.publish(df.sparkSession, path, staged)
    return path


def write_period(df: DataFrame, path: str, column: str, value: object) -> str:
    """Replace the partition ``column=value`` of the table at ``path`` with ``df``, also when ``df`` is empty.

    For jobs that compute one named day, year or month: a rerun that finds
    nothing leaves no rows of the earlier run behind.  A stop leaves the old
    partition or the new one.
    """
    staged = publish.incoming(path)
    df.drop(column).write.parquet(f"{staged}/{column}={value}")
    publish.publish(df.sparkSession, path, staged)
    return path


def _stage(df: DataFrame, path: str, schema: StructType, partition_by: str, whole: bool = False) -> tuple[str, DataFrame]:
    """Write the rows beside the table, brought to its columns and types; returns where, and the rows written."""
    staged = publish.incoming(path, whole)
    conform(df, schema).hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(staged)
    written = df.sparkSession.read.schema(schema).parquet(staged)
    return staged, written.select(*schema.fieldNames())


def load_checked(df: DataFrame, path: str, schema: StructType, keys: str | Sequence[str], partition_by: str) -> tuple[int, int]:
    """Replace the whole table at ``path`` with ``df``, unless a key stands on more than one row.

    The rows are brought to ``schema`` first.  A table whose key fails keeps its
    previous version; the rejected one stays in ``_incoming``, unseen by readers.
    Returns the number of rows and of repeated keys.
    """
    staged, written = _stage(df, path, schema, partition_by, whole=True)
    counts = written.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias("_n"))
    rows, repeated = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count_if(F.col("_n") > 1)).first()
    if not repeated:
        publish.publish(df.sparkSession, path, staged)
    return rows, repeated


def renew_partitions(df: DataFrame, path: str, schema: StructType, keys: str | Sequence[str], partition_by: str) -> list[tuple]:
    """Replace the partitions present in ``df``, and tell for each what that changed.

    Returns (partition, rows now, rows with a new key, rows with a known key and other
    values) of every partition that differs, in order.
    """
    ks = _keys(keys)
    staged, new = _stage(df, path, schema, partition_by)
    # Maps cannot be compared; their sorted entries can.
    value = lambda f: F.array_sort(F.map_entries(f.name)) if f.dataType.typeName() == "map" else F.col(f.name)
    values = F.struct(*[value(f).alias(f.name) for f in schema.fields if f.name not in ks])
    old = read_snapshot(df.sparkSession, path, schema).select(*ks, values.alias("_old"))
    both = new.select(*ks, values.alias("_new")).join(old, ks, "left")
    changes = both.groupBy(partition_by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
    )
    found = [tuple(r) for r in changes.where("added + changed > 0").orderBy(partition_by).collect()]
    publish.publish(df.sparkSession, path, staged)
    return found


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_snapshot`` back with its declared schema."""
    publish.settle(spark, path)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def mark_partition(spark: SparkSession, path: str, column: str, value: str) -> None:
    """Create the empty folder ``column=value`` under ``path`` as a durable progress marker.

    A driver-side file-system call, no Spark job: loops record a finished
    period with it after the period's data committed.
    """
    publish.mark(spark, f"{path}/{column}={value}")


def written_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the complete partitions ``column=value`` under ``path``.

    Lists folder names through the Hadoop file system of ``path`` (HDFS,
    object storage or local), without reading any data file.  A folder without the
    mark of a finished write does not count.
    """
    publish.settle(spark, path)
    found = [name.split("/")[0] for name in publish.complete(spark, path)]
    return sorted({name.split("=", 1)[1] for name in found if name.startswith(f"{column}=")})
