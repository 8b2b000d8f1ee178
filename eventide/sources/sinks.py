"""Non-destructive, idempotent writers.

Plain Parquet has no MERGE. Tables are therefore versioned: every write
goes to a new, uniquely named ``version=<n>_<id>`` folder. Once it is finished, the
version before it is renamed to ``_version-...``, which readers of the table's folder
skip: they see each row once. Nothing is ever deleted or overwritten. A DataFrame that
still reads the earlier version has to be used before the next one is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def append_text_lines(lines: DataFrame, path: str) -> None:
    """Append the single string column of ``lines`` to the text folder ``path``."""
    lines.write.mode("append").text(path)


def filesystem(spark, path: str):
    """Hadoop FileSystem and Path for ``path`` (works for local, HDFS and object stores)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _finished_children(spark, path: str, prefix: str) -> list[tuple[int, str, str]]:
    """``(number, name, full path)`` of the finished ``<prefix>=<n>[_<id>]``
    sub-folders of ``path``, ascending."""
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                number = int(name.split("=", 1)[1].split("_", 1)[0])
                out.append((number, name, status.getPath().toString()))
    return sorted(out)


def latest_version_dir(spark, path: str) -> str | None:
    """Folder of the newest finished version of the table at ``path``."""
    found = _finished_children(spark, path, "version")
    return found[-1][2] if found else None


def read_latest(spark, path: str, schema: str):
    """Latest version of the versioned table at ``path``, or None when empty."""
    target = latest_version_dir(spark, path)
    if target is None:
        return None
    return spark.read.schema(schema).parquet(target)


def write_next_version(
    spark, df: DataFrame, path: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as the next version of the table at ``path``; return its folder.

    A job may read the current version and write its merge as the next one
    without ever touching a folder it reads from. With ``partition_by``, rows of one
    partition are brought together first, so that not every task writes a file for
    each; adaptive execution splits the large ones.
    """
    before = _finished_children(spark, path, "version")
    number = (before[-1][0] if before else 0) + 1
    target = f"{path.rstrip('/')}/version={number:06d}_{uuid.uuid4().hex[:12]}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("errorifexists").parquet(target, partitionBy=partition_by)
    for _, name, folder in before:
        fs, old = filesystem(spark, folder)
        fs.rename(old, filesystem(spark, f"{path.rstrip('/')}/_{name.replace('=', '-')}")[1])
    return target
