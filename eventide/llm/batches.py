"""Helpers that the operators share: Python functions over a column, stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eventide.session import fresh_dir

#: Bytes of a column that Python functions work on at a time.
SLICE_BYTES = 1 << 21


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the folder that all executors share, and read it from there.

    This cuts the lineage: a lost executor takes nothing of it along.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of a file at any path that Spark or this process can read."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).head()["content"])
    with open(path, "rb") as file:
        return file.read()


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def slices(batch: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``batch`` in parts of about ``most`` bytes, each of at least one row."""
    rows = max(1, len(batch) * most // max(1, batch.nbytes))
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def with_results(
    df: DataFrame,
    column: Column | str,
    start: Callable[[], Callable[[object], tuple]],
    schema: str,
    whole_batches: bool = False,
) -> DataFrame:
    """Add the fields of ``schema``, computed from ``column`` row by row.

    ``start()`` is called once a task and returns the function that maps one
    value to a tuple of the fields (with ``whole_batches``, a list of values to their
    tuples). A column of ``df`` that has a result's name
    is replaced; all other columns stay. A worker holds the results of about
    ``SLICE_BYTES`` of the column at a time.
    """
    fields = StructType.fromDDL(schema)
    types = [(f.name, to_arrow_type(f.dataType)) for f in fields]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = start()
        for part in chain.from_iterable(map(slices, batches)):
            values = part.to_pylist()
            results = list(apply(values) if whole_batches else map(apply, values))
            columns = zip(*results) if results else [()] * len(types)
            arrays = [pa.array(list(values), t) for values, (_, t) in zip(columns, types)]
            yield pa.StructArray.from_arrays(arrays, names=[name for name, _ in types])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    held = unused_name(df, "results")
    made = df.withColumn(held, F.arrow_udf(run, fields)(column))
    return made.withColumns({f.name: F.col(held)[f.name] for f in fields}).drop(held)
