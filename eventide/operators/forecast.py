"""Next-window forecasts of each sensor's average from its window statistics.

The forecast for the window after ``w`` is the reading-weighted mean of the
last ``lookback`` windows up to ``w`` (their summed sums over their summed
counts), a robust, explainable baseline. The same rule applied to every
past window and compared with the window that really followed gives a
one-step-ahead back-test error per sensor. Everything runs on one row per
sensor window, partitioned by sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import SIX_HOURS_MS


def window_avg_forecast(
    window_stats: DataFrame, lookback: int = 4, length_ms: int = SIX_HOURS_MS
) -> DataFrame:
    """Per sensor: the forecast average of the window after its newest one,
    the number of windows it has, and the mean absolute one-step-ahead error
    of the same rule over its history (null with a single window)."""
    order = Window.partitionBy("sensor_id").orderBy("window_start")
    recent = order.rowsBetween(-(int(lookback) - 1), 0)
    rolled = window_stats.select(
        "sensor_id",
        "window_start",
        (F.sum("sum").over(recent) / F.sum("count").over(recent)).alias("forecast"),
        F.lead("avg").over(order).alias("next_avg"),
    )
    per_sensor = rolled.groupBy("sensor_id").agg(
        F.max_by("forecast", "window_start").alias("forecast_avg"),
        F.max("window_start").alias("last_window"),
        F.count(F.lit(1)).alias("history_windows"),
        F.avg(F.abs(F.col("forecast") - F.col("next_avg"))).alias("backtest_mae"),
    )
    step = F.expr(f"INTERVAL {int(length_ms)} MILLISECONDS")
    return per_sensor.select(
        "sensor_id",
        (F.col("last_window") + step).alias("target_window_start"),
        F.col("forecast_avg").cast("double"),
        "history_windows",
        F.col("backtest_mae").cast("double"),
    )
