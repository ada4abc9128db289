"""Replacing partitions of a Parquet table so that a stop leaves the old or the new ones, never a part.

New partitions are written beside the table, in ``_incoming/<run>``, which Spark's readers
skip.  Once all are complete the run is marked as ready, and each partition folder takes
the place of the old one by renaming.  What a stop leaves undone after that mark, the next
access through this library finishes; what was not marked never becomes visible.

Replaced partitions go to ``_replaced/<run>``.  Those that this process wrote itself are
removed; others stay there, for whoever keeps the table to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DONE = "_SUCCESS"
READY, CLEARED = "_READY", "_CLEARED"
_WHOLE = "-whole"
#: Partition folders written by this process.
_own: set[str] = set()


class _Files:
    """The Hadoop file system that holds ``path``, asked for many folders at a time."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path, self._filter = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.GlobFilter
        self._paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        self._files = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def mark(self, path: str) -> None:
        """Create an empty file, and its folder if need be."""
        self._files.createNewFile(self._path(path))

    def delete(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def _below(self, parents, pattern: str):
        return self._paths(self._files.listStatus(parents, self._filter(pattern)))

    def _names(self, paths, depth: int) -> list[str]:
        """The last ``depth`` parts of each path, sorted."""
        return sorted("/".join(p.toString().split("/")[-depth:]) for p in paths)

    def names(self, path: str, pattern: str) -> list[str]:
        """What in the folder ``path`` has a name like ``pattern``; nothing if there is no such folder."""
        return self._names(self._below(self._path(path), pattern), 1) if self.exists(path) else []

    def partitions(self, path: str, done: bool = False) -> list[str]:
        """Partition folders below ``path``, relative to it and all of one depth; with ``done`` those that bear the mark."""
        if not self.exists(path):
            return []
        found, depth = self._below(self._path(path), "*=*"), 1
        while len(inner := self._below(found, "*=*")):
            found, depth = inner, depth + 1
        if done:
            return [name.rsplit("/", 1)[0] for name in self._names(self._below(found, DONE), depth + 1)]
        return self._names(found, depth)

    def move(self, source: str, target: str) -> None:
        """Rename a folder; no harm if another process just did."""
        folder = target.rsplit("/", 1)[0]
        if folder not in self._made:
            self._files.mkdirs(self._path(folder))
            self._made.add(folder)
        if not self._files.rename(self._path(source), self._path(target)) and self.exists(source):
            raise OSError(f"could not move {source} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    return _Files(spark, path).exists(path)


def mark(spark: SparkSession, path: str) -> None:
    """Mark the folder ``path`` as complete; it is created if need be."""
    _Files(spark, path).mark(f"{path}/{DONE}")


def partitions(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition folders directly in ``path``, sorted; none if it does not exist."""
    return _Files(spark, path).names(path, "*=*")


def complete(spark: SparkSession, path: str) -> list[str]:
    """The partition folders below ``path`` that bear the mark of a finished write."""
    return _Files(spark, path).partitions(path, done=True)


def incoming(path: str, whole: bool = False) -> str:
    """A fresh folder for new partitions of the table at ``path``; with ``whole`` they replace the whole table."""
    return f"{path}/_incoming/{uuid.uuid4().hex}{_WHOLE if whole else ''}"


def _finish(files: _Files, path: str, run: str) -> None:
    """Give every partition of the run its place, then put the run aside."""
    staged, replaced = f"{path}/_incoming/{run}", f"{path}/_replaced/{run}"
    new, old = files.partitions(staged), set(files.partitions(path))

    def remove(part: str) -> None:
        if part in old:
            files.move(f"{path}/{part}", f"{replaced}/{part}")
            if f"{path}/{part}" in _own:
                files.delete(f"{replaced}/{part}")

    if run.endswith(_WHOLE) and not files.exists(f"{staged}/{CLEARED}"):
        for part in old - set(new):
            remove(part)
        files.mark(f"{staged}/{CLEARED}")
    for part in new:
        remove(part)
        files.move(f"{staged}/{part}", f"{path}/{part}")
    files.mark(f"{path}/{DONE}")
    files.move(staged, f"{replaced}/_incoming")


def settle(spark: SparkSession, path: str) -> None:
    """Finish what a stopped run had ready."""
    files = _Files(spark, path)
    for run in files.names(f"{path}/_incoming", "*"):
        if files.exists(f"{path}/_incoming/{run}/{READY}"):
            _finish(files, path, run)


def publish(spark: SparkSession, path: str, staged: str) -> list[str]:
    """Let the complete partitions in ``staged`` (from :func:`incoming`) replace those of the table; returns their names."""
    settle(spark, path)
    files = _Files(spark, path)
    parts = files.partitions(staged)
    for part in parts:
        files.mark(f"{staged}/{part}/{DONE}")
    files.mark(f"{staged}/{READY}")
    _finish(files, path, staged.rsplit("/", 1)[1])
    _own.update(f"{path}/{part}" for part in parts)
    return parts
