"""Parquet tables that change partition by partition, and folders that appear once.

Everything is written under a name that readers skip (it begins with ``_``) and then
renamed into place. So any reader of the folder sees whole partitions, each row once, and
a write that dies half-way is never seen. A partition that is replaced is set aside under
such a name; if the same process wrote it, it is removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.sinks import filesystem


def _unseen(path: str, kind: str) -> str:
    return f"{path}/_{kind}-{uuid.uuid4().hex[:12]}"


def write_once(spark: SparkSession, path: str, name: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill the folder ``path/name``, unless it is there; return it."""
    fs, target = filesystem(spark, f"{path}/{name}")
    if not fs.exists(target):
        made = _unseen(path, "new")
        write(made)
        fs.rename(filesystem(spark, made)[1], target)
    return f"{path}/{name}"


class PartitionedTable:
    """A Parquet table at ``path`` with a folder for each value of the column ``by``.

    ``schema`` names all columns, ``by`` last. Write ``by`` so that its text is a plain
    folder name: a whole number or a date.
    """

    def __init__(self, spark: SparkSession, path: str, by: str, schema: str) -> None:
        self.spark, self.path, self.by, self.schema = spark, path.rstrip("/"), by, schema
        self.own: set[str] = set()

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.by}={value}"

    def _exists(self, path: str) -> bool:
        fs, jpath = filesystem(self.spark, path)
        return fs.exists(jpath)

    def read(self, values: Iterable[object] | None = None) -> DataFrame:
        """The table, or only the partitions of ``values``."""
        folders = [self.path] if values is None else map(self._folder, values)
        found = [folder for folder in folders if self._exists(folder)]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*found)

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """A new folder with ``rows``, and the names of its partitions."""
        made = _unseen(self.path, "new")
        rows.hint("rebalance", self.by).write.partitionBy(self.by).parquet(made)
        fs, jpath = filesystem(self.spark, made)
        names = [status.getPath().getName() for status in fs.listStatus(jpath)]
        return made, [name for name in names if name.startswith(f"{self.by}=")]

    def _move(self, source: str, target: str) -> None:
        fs, jtarget = filesystem(self.spark, target)
        fs.mkdirs(jtarget.getParent())
        if not fs.rename(filesystem(self.spark, source)[1], jtarget):
            raise OSError(f"{source} can't be moved to {target}")

    def add(self, rows: DataFrame, part: str) -> list[str]:
        """Add ``rows`` to their partitions, in a folder ``part`` of each, and return the
        partitions' values. What an earlier attempt has added stays as it is."""
        made, names = self._write(rows)
        for name in names:
            if not self._exists(f"{self.path}/{name}/{part}"):
                self._move(f"{made}/{name}", f"{self.path}/{name}/{part}")
        return [name.split("=", 1)[1] for name in names]

    def replace(self, rows: DataFrame, values: Iterable[object]) -> None:
        """Put ``rows`` in the place of all rows in the partitions of ``values``."""
        made, names = self._write(rows)
        old = _unseen(self.path, "old")
        for folder in map(self._folder, values):
            name = folder.rsplit("/", 1)[1]
            if self._exists(folder):
                self._move(folder, f"{old}/{name}")
                if folder in self.own:
                    fs, jpath = filesystem(self.spark, f"{old}/{name}")
                    fs.delete(jpath, True)
            if name in names:
                self._move(f"{made}/{name}", folder)
                self.own.add(folder)
