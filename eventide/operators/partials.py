"""Merging per-window partial summaries shipped by edge gateways.

A partial is (sum, count, min, max) of the readings one gateway heard for one
sensor window. Partials merge associatively: sums and counts add, extremes
combine, and the label follows the partial whose last reading arrived last,
so neither row order nor grouping changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import SIX_HOURS_MS


def distinct_partials(partials: DataFrame) -> DataFrame:
    """One row per partial_id (shipped copies are identical)."""
    return partials.dropDuplicates(["partial_id"])


def on_grid(window_start, length_ms: int = SIX_HOURS_MS):
    """True when ``window_start`` is a whole number of windows from 1970-01-01 UTC."""
    return F.pmod(F.unix_micros(window_start), F.lit(int(length_ms) * 1000)) == 0


def classify_partials(partials: DataFrame) -> DataFrame:
    """Distinct partials with ``reason``: ``off_grid``, ``empty`` or null (merged)."""
    reason = F.when(~on_grid(F.col("window_start")), F.lit("off_grid")).when(
        F.col("count") == 0, F.lit("empty")
    )
    return distinct_partials(partials).withColumn("reason", reason)


def partial_rejects(partials: DataFrame) -> DataFrame:
    """Partials left out of the merge, with the reason."""
    return (
        classify_partials(partials)
        .where(F.col("reason").isNotNull())
        .select("partial_id", "gateway", "sensor_id", "window_start", "count", "reason")
    )


def merge_partial_stats(partials: DataFrame) -> DataFrame:
    """Merge non-empty partials per (sensor_id, window_start) exactly as stored."""
    rows = distinct_partials(partials).where(F.col("count") > 0)
    return rows.groupBy("sensor_id", "window_start").agg(
        F.sum("sum").alias("sum"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("count").alias("count"),
    )


def merge_gateway_partials(partials: DataFrame) -> DataFrame:
    """One statistics row per sensor window from on-grid, non-empty partials,
    with ``label_ts`` from the partial whose last reading arrived last.

    Ties on ``last_arrival`` go to the greater ``last_ts``, then the greater
    ``partial_id``; an unknown (null) arrival ranks below every known one.
    """
    rows = classify_partials(partials).where(F.col("reason").isNull())
    order = F.struct("last_arrival", "last_ts", "partial_id")
    return (
        rows.groupBy("sensor_id", "window_start")
        .agg(
            F.sum("sum").alias("sum"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.sum("count").alias("count"),
            F.max_by("last_ts", order).alias("label_ts"),
        )
        .select(
            "sensor_id",
            "window_start",
            "sum",
            "min",
            "max",
            "count",
            (F.col("sum") / F.col("count")).cast("double").alias("avg"),
            "label_ts",
        )
    )


def combined_window_stats(queue_stats: DataFrame, gateway_stats: DataFrame) -> DataFrame:
    """One table for the fleet: queue-sensor windows and gateway windows, merged
    where a key has both; ``source`` says which."""
    cols = ["sensor_id", "window_start", "sum", "min", "max", "count"]
    both = queue_stats.select(*cols, F.lit("queue").alias("source")).unionByName(
        gateway_stats.select(*cols, F.lit("gateway").alias("source"))
    )
    return (
        both.groupBy("sensor_id", "window_start")
        .agg(
            F.sum("sum").alias("sum"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.sum("count").alias("count"),
            F.min("source").alias("_a"),
            F.max("source").alias("_b"),
        )
        .select(
            "sensor_id",
            "window_start",
            "sum",
            "min",
            "max",
            "count",
            (F.col("sum") / F.col("count")).cast("double").alias("avg"),
            F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(F.lit("both")).alias("source"),
        )
    )
