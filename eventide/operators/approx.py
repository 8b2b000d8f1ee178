"""Approximate per-group summaries for dashboards.

``percentile_approx`` keeps a bounded quantile sketch per group and merges
sketches across tasks, so a hot sensor costs sketch memory, not memory
proportional to its readings. ``approx_count_distinct`` is HyperLogLog++.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import utc_day

# Sketch accuracy: rank error about 1/ACCURACY of the group size, well inside
# the 1% these dashboards allow.
ACCURACY = 2000


def value_quantiles(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: exact n, approximate p50, p90 and p99 of values."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], ACCURACY)
    agg = readings.groupBy("sensor_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "sensor_id",
        "day",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def arrival_lag_quantiles(readings: DataFrame) -> DataFrame:
    """Per sensor: exact n, approximate p50, p95, p99 of arrival minus event time (ms)."""
    lag = F.unix_millis("received_at") - F.unix_millis("ts")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], ACCURACY)
    agg = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "sensor_id",
        "n",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def distinct_values(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: n and the distinct values, both exact.

    Equal values are summed up first, so a busy sensor's day is one row per value.
    """
    values = readings.groupBy("sensor_id", utc_day(F.col("ts")).alias("day"), "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return values.groupBy("sensor_id", "day").agg(
        F.sum("n").alias("n"), F.count("value").alias("distinct_values")
    )
