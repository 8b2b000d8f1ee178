"""Key-based merges of new rows into stored tables (new rows win).

A stored row whose key has a new row takes the new values; other stored
rows stay untouched. ``written_at`` changes only where the values really
change or the key is new, so applying the same merge again leaves the table
exactly as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_by_key(
    stored: DataFrame, new: DataFrame, keys: list[str], values: list[str], write_time: Column
) -> DataFrame:
    """Merge ``new`` (keys + values) into ``stored`` (keys + values + written_at)."""
    s = stored.select(*keys, *[F.col(v).alias(f"_s_{v}") for v in values], "written_at")
    n = new.select(*keys, *[F.col(v).alias(f"_n_{v}") for v in values], F.lit(True).alias("_new"))
    j = s.join(n, keys, "full_outer")
    has_new = F.col("_new").isNotNull()
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_s_{v}").eqNullSafe(F.col(f"_n_{v}"))
    unchanged = F.col("written_at").isNotNull() & same
    return j.select(
        *keys,
        *[F.when(has_new, F.col(f"_n_{v}")).otherwise(F.col(f"_s_{v}")).alias(v) for v in values],
        F.when(has_new & ~unchanged, write_time).otherwise(F.col("written_at")).alias("written_at"),
    )


def latest_per_key(rows: DataFrame, keys: list[str], order: Column, values: list[str]) -> DataFrame:
    """One row per key with the values of the row greatest in ``order``."""
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
