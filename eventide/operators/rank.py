"""Exact order statistics per key without gathering a key's values in one task.

The value at 1-based position ``ceil(q * n)`` of a key's ascending values is
found from a table of distinct values and their counts: a running count in
value order (the two-level prefix, blocked by value range) gives each
distinct value its rank interval, and exactly one interval holds the target
position. Repeated values collapse before the shuffle, and the per-key work
is spread over value blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_aggregate


def lower_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    block_width: float = 65536,
) -> DataFrame:
    """Per key: ``n`` and, for each ``name -> q``, the value at position
    ``ceil(q * n)`` of the ascending list of ``value`` (nulls ignored)."""
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = prefix_aggregate(
        counts,
        keys,
        F.floor(F.col(value) / F.lit(block_width)).cast("bigint"),
        [F.col(value)],
        {"_cum": ("sum", "_c")},
        inclusive=True,
    )
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))
    with_n = ranked.join(totals, keys, "inner")
    picks = []
    for name, q in quantiles.items():
        k = F.ceil(F.col("n") * F.lit(float(q)))
        k = F.greatest(k, F.lit(1))
        hit = (F.col("_cum") >= k) & (F.col("_cum") - F.col("_c") < k)
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return with_n.groupBy(*keys).agg(F.first("n").alias("n"), *picks)
