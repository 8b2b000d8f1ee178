"""Running aggregates in arrival order, in two levels.

A cumulative aggregate over one partition key in one order is, in plain
Spark, a window function partitioned by that key, and the whole partition
goes through one task. A sensor that carries a third of all readings would
then serialise the job. Instead:

1. cut each partition into *blocks* of consecutive arrivals (arrival time
   rounded down to ``block_ms``), which is monotone in the arrival order;
2. aggregate each block (partial aggregation, tiny output) and take the
   prefix over the blocks of a key - a window over one row per block;
3. join that prefix back and finish with a window partitioned by
   (key, block), so a hot key is spread over as many tasks as it has blocks.

Supported aggregates are ``sum``, ``min``, ``max`` and ``count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}

DEFAULT_BLOCK_MS = 60_000


def arrival_block(at: Column, block_ms: int = DEFAULT_BLOCK_MS) -> Column:
    """Block number of an arrival time: whole ``block_ms`` since 1970."""
    return F.floor(F.unix_millis(at) / F.lit(int(block_ms))).cast("bigint")


def _combine(kind: str, prior: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(prior, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "min":
        return F.least(prior, within)
    return F.greatest(prior, within)


def prefix_aggregate(
    df: DataFrame,
    keys: list[str],
    block: Column,
    order: list[Column],
    aggs: dict[str, tuple[str, str]],
    inclusive: bool = True,
    dedup_on: str | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``aggs`` maps an output name to ``(kind, input column)``. With
    ``inclusive`` the current row is counted, otherwise only rows before it.
    ``block`` must not decrease along ``order`` within a key. Min and max
    are null, and sum and count 0, when no row precedes an exclusive frame.

    With ``dedup_on``, rows repeating that column are copies and count once;
    they are dropped by a hash aggregate that collapses copies inside each
    map task before shuffling, so a heavily copied message cannot swamp a
    task.
    """
    raw = df.withColumn("_block", block)
    blocked = raw
    if dedup_on is not None:
        blocked = raw.dropDuplicates([dedup_on])
    # Minima and maxima ignore copies, so their block totals are partially
    # aggregated straight from the raw rows, before any shuffle.
    idempotent = all(kind in ("min", "max") for kind, _ in aggs.values())
    per_block = (raw if idempotent else blocked).groupBy(*keys, "_block").agg(
        *[_AGG[kind](col).alias(f"_b_{name}") for name, (kind, col) in aggs.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = per_block.select(
        *keys,
        "_block",
        *[
            (F.sum if kind in ("sum", "count") else _AGG[kind])(f"_b_{name}")
            .over(earlier)
            .alias(f"_p_{name}")
            for name, (kind, _) in aggs.items()
        ],
    )
    joined = blocked.join(prior, [*keys, "_block"], "inner")
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    out = joined
    for name, (kind, col) in aggs.items():
        out = out.withColumn(
            name, _combine(kind, F.col(f"_p_{name}"), _AGG[kind](col).over(within))
        )
    return out.drop("_block", *[f"_p_{name}" for name in aggs])
