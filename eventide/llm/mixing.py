"""Mix sources of documents to target weights by repeating or leaving out documents.

The words of each source are added up, and the sources share a total by weight, none
above a multiple of its own size. A source's target over its size is its repetition
rate. Each document is taken as often as the whole part of that rate says, and once more
with a probability equal to the rest, which a hash of the document decides: reruns agree,
and no document needs to know of another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import stored, unused_name

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of sources (source_size and weight, a row each).

    The sources share ``share`` times all sizes by weight. No target is above ``most``
    times its source's size; what goes beyond is shared among the others by weight, until
    none is above. Filling all sources at one level per unit of weight comes to the same:
    ordered by the level at which they are full, some of the first are, and the rest hold
    the level that is left for them.
    """
    full, fills = F.col("source_size") * F.lit(float(most)), F.col("_fills")
    order = Window.orderBy("_fills", "weight", "source_size")
    before = F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1))
    onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = F.try_divide(total - F.coalesce(before, F.lit(0.0)), onward)
    held = F.max(F.when(F.col("_level") <= fills, F.col("_level"))).over(everything)
    return (
        sources.withColumn("_fills", F.coalesce(F.try_divide(full, "weight"), F.lit(float("inf"))))
        .withColumn("_level", level)
        .withColumn("target", F.least(full, F.coalesce(held * F.col("weight"), full)))
        .drop("_fills", "_level")
    )


def _draw(seed: int, *columns: str) -> Column:
    """A number from 0 up to 1 that depends on ``seed`` and ``columns`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame],
    share: float,
    most: float,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Say for each document how often a mix takes it.

    ``weigh`` gets a table with a row for each source (source, source_size) and adds the
    column ``weight``. Together the sources make ``share`` times the words of ``docs``,
    each at most ``most`` times its own.

    New columns, which replace any of the same names: ``size``, the words of the text (0
    for null); ``source_size`` and ``target``, those of its source; and ``copies``. A null
    source is a source of its own. Documents of a source without words, or without
    weight, are not taken. Rows that are equal in ``key`` and ``text`` are taken equally
    often.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint"))
    sizes = sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(weigh(stored(sizes, "sources")), share, most), "targets")

    named = {c: unused_name(sized, f"of_{c}") for c in ("source", "source_size", "target")}
    joined = sized.join(
        targets.select(*(F.col(c).alias(new) for c, new in named.items())),
        F.col(source).eqNullSafe(F.col(named["source"])),
    )
    rate = F.coalesce(F.try_divide(named["target"], named["source_size"]), F.lit(0.0))
    copies = F.floor(rate) + (_draw(seed, key, text) < rate - F.floor(rate)).cast("bigint")
    made = {"copies": copies} | {c: F.col(named[c]) for c in ("source_size", "target")}
    return joined.withColumns(made).drop(*named.values())


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix_sources` as often as ``copies`` says."""
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return mixed.withColumn("copies", times).drop("copies")
