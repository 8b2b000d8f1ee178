"""Window, running, daily and bucket statistics.

Every summary here is sum, min, max and count, from which the average is
``sum / count`` as a double. Sums are 64-bit, so the sensor error code
2147483647 plus 1 gives 2147483648 rather than wrapping. Aggregations are
hash aggregates with a partial (map-side) step, so a hot key only ever moves
one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timecols import SIX_HOURS_MS, java_double_string, utc_day
from eventide.operators.lateness import arrival_key, assign_windows, on_time
from eventide.operators.prefix import DEFAULT_BLOCK_MS, arrival_block, prefix_aggregate

STAT_COLUMNS = ["sum", "min", "max", "count", "avg"]


def _avg(sum_col: str = "sum", count_col: str = "count") -> Column:
    return (F.col(sum_col) / F.col(count_col)).cast("double").alias("avg")


def summarize(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``keys + sum, min, max, count, avg`` of ``value`` per key."""
    return (
        df.groupBy(*keys)
        .agg(
            F.sum(F.col(value).cast("bigint")).alias("sum"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.count(value).alias("count"),
        )
        .select(*keys, "sum", "min", "max", "count", _avg())
    )


def window_stats(classified: DataFrame) -> DataFrame:
    """Per (sensor_id, window_start): statistics of the on-time readings."""
    return summarize(on_time(classified), ["sensor_id", "window_start"])


def corrected_window_stats(readings: DataFrame, length_ms: int = SIX_HOURS_MS) -> DataFrame:
    """Per (sensor_id, window_start): statistics of all readings, late ones too."""
    return summarize(assign_windows(readings, length_ms), ["sensor_id", "window_start"])


def incremental_window_stats(classified: DataFrame) -> DataFrame:
    """``window_stats`` plus ``label_ts``, the event time of the last-arrived
    on-time reading of the window (a constant-size accumulator per window)."""
    keys = ["sensor_id", "window_start"]
    return (
        on_time(classified)
        .groupBy(*keys)
        .agg(
            F.sum(F.col("value").cast("bigint")).alias("sum"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.count("value").alias("count"),
            F.max_by("ts", arrival_key()).alias("label_ts"),
        )
        .select(*keys, "sum", "min", "max", "count", _avg(), "label_ts")
    )


def merge_partial_stats(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial summaries per key: sums and counts add, extremes combine.

    The merge is associative and commutative, so merging merged rows again
    gives the same rows whatever the split of the input.
    """
    return (
        partials.groupBy(*keys)
        .agg(
            F.sum("sum").alias("sum"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.sum("count").alias("count"),
        )
        .select(*keys, "sum", "min", "max", "count")
    )


def with_avg(df: DataFrame) -> DataFrame:
    """Append ``avg = sum / count`` as a double."""
    return df.withColumn("avg", (F.col("sum") / F.col("count")).cast("double"))


def running_window_stats(classified: DataFrame, block_ms: int = DEFAULT_BLOCK_MS * 60) -> DataFrame:
    """For each on-time reading, the statistics of its window so far in arrival order.

    Computed with a two-level prefix (blocks of arrivals, then a scan within a
    block), so a busy window is spread over several tasks. Most sensors send a
    reading every few minutes, so blocks of an hour sum up many readings; those
    of a minute would be as many as the readings, and shuffled like them.
    """
    keys = ["sensor_id", "window_start"]
    running = prefix_aggregate(
        on_time(classified),
        keys,
        arrival_block(F.col("received_at"), block_ms),
        [F.col("received_at"), F.col("msg_id")],
        {
            "sum": ("sum", "value"),
            "min": ("min", "value"),
            "max": ("max", "value"),
            "count": ("count", "value"),
        },
        inclusive=True,
    )
    return running.select(
        "msg_id",
        "sensor_id",
        "window_start",
        F.col("sum").cast("bigint").alias("sum"),
        "min",
        "max",
        F.col("count").cast("bigint").alias("count"),
        _avg(),
    )


def closed_window_rows(classified: DataFrame) -> DataFrame:
    """Seed rows ``(value, value, value, 1, window_start)`` of on-time readings
    in closed windows; the sensor's newest, still-open window is left out."""
    rows = classified.where(~F.col("is_late") & F.col("window_closed"))
    v = F.col("value")
    return rows.select(
        "msg_id",
        "sensor_id",
        "window_start",
        v.cast("bigint").alias("sum"),
        v.alias("min"),
        v.alias("max"),
        F.lit(1).cast("bigint").alias("count"),
    )


def daily_stats(classified: DataFrame) -> DataFrame:
    """Per sensor and UTC date of ``ts``: statistics of the on-time readings.

    The average comes from the readings, never from window averages.
    """
    days = on_time(classified).withColumn("day", utc_day(F.col("ts")))
    return summarize(days, ["sensor_id", "day"])


def daily_records(stats: DataFrame) -> DataFrame:
    """Label window statistics with their UTC day and ``'day : sum min max avg'``."""
    day = F.date_format(utc_day(F.col("window_start")), "yyyy-MM-dd")
    return stats.select(
        "sensor_id",
        "window_start",
        day.alias("day"),
        F.concat_ws(
            " ",
            day,
            F.lit(":"),
            F.col("sum").cast("string"),
            F.col("min").cast("string"),
            F.col("max").cast("string"),
            java_double_string(F.col("avg")),
        ).alias("text"),
    )


def value_bucket(value: Column) -> Column:
    """``value % 4`` with the quotient truncated toward zero (sign of the value)."""
    return value % F.lit(4)


def value_buckets(readings: DataFrame) -> DataFrame:
    """``msg_id, sensor_id, value, bucket`` for every reading."""
    return readings.select("msg_id", "sensor_id", "value", value_bucket(F.col("value")).alias("bucket"))


def bucket_window_stats(classified: DataFrame) -> DataFrame:
    """Statistics per (sensor_id, window_start, bucket) over on-time readings.

    Lateness is decided on all of a sensor's readings before bucketing.
    """
    rows = on_time(classified).withColumn("bucket", value_bucket(F.col("value")))
    return summarize(rows, ["sensor_id", "window_start", "bucket"])


def late_impact_by_window(classified: DataFrame) -> DataFrame:
    """Per window with late readings: how many were left out and how much they
    would have moved the sum and the average."""
    late = F.col("is_late")
    v = F.col("value").cast("bigint")
    agg = classified.groupBy("sensor_id", "window_start").agg(
        F.count(F.when(late, 1)).alias("late_count"),
        F.sum(F.when(late, v)).alias("late_sum"),
        F.count(F.when(~late, 1)).alias("on_time_count"),
        F.sum(F.when(~late, v)).alias("on_time_sum"),
    )
    all_mean = (F.coalesce("on_time_sum", F.lit(0)) + F.col("late_sum")) / (
        F.col("on_time_count") + F.col("late_count")
    )
    on_mean = F.col("on_time_sum") / F.col("on_time_count")
    return agg.where(F.col("late_count") > 0).select(
        "sensor_id",
        "window_start",
        "late_count",
        "late_sum",
        "on_time_count",
        F.when(F.col("on_time_count") > 0, all_mean - on_mean).cast("double").alias("avg_shift"),
    )


def open_windows_at_end(classified: DataFrame) -> DataFrame:
    """Each sensor's newest window (the one holding its greatest ts) with the
    statistics of its on-time readings and the sensor's greatest ts."""
    newest = classified.where(~F.col("window_closed"))
    return (
        newest.groupBy("sensor_id", "window_start")
        .agg(
            F.sum(F.when(~F.col("is_late"), F.col("value").cast("bigint"))).alias("sum"),
            F.min(F.when(~F.col("is_late"), F.col("value"))).alias("min"),
            F.max(F.when(~F.col("is_late"), F.col("value"))).alias("max"),
            F.count(F.when(~F.col("is_late"), 1)).alias("count"),
            F.max("ts").alias("max_ts"),
        )
        .select("sensor_id", "window_start", "sum", "min", "max", "count", _avg(), "max_ts")
    )



def reconcile_statistics(stored: DataFrame, recomputed: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Keys where stored and recomputed window statistics disagree.

    ``status`` is ``only_stored``, ``only_recomputed`` or ``different``
    (sum, min or max differ, the averages differ by more than ``rel_tol``
    of the larger magnitude, or the stored average is missing). Stored
    copies of a key are identical and count once. Agreeing keys give no row.
    """
    keys = ["sensor_id", "window_start"]
    s = stored.dropDuplicates(keys).select(
        *keys, *[F.col(c).alias(f"s_{c}") for c in ("sum", "min", "max", "avg")], F.lit(True).alias("_s")
    )
    r = recomputed.select(
        *keys, *[F.col(c).alias(f"r_{c}") for c in ("sum", "min", "max", "avg")], F.lit(True).alias("_r")
    )
    j = s.join(r, keys, "full_outer")
    avg_off = F.abs(F.col("s_avg") - F.col("r_avg")) > F.lit(rel_tol) * F.greatest(
        F.abs("s_avg"), F.abs("r_avg")
    )
    differs = (
        (F.col("s_sum") != F.col("r_sum"))
        | (F.col("s_min") != F.col("r_min"))
        | (F.col("s_max") != F.col("r_max"))
        | F.col("s_avg").isNull()
        | F.coalesce(avg_off, F.lit(True))
    )
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_recomputed"))
        .when(differs, F.lit("different"))
    )
    return j.select(
        *keys,
        status.alias("status"),
        F.col("s_sum").alias("stored_sum"),
        F.col("r_sum").alias("recomputed_sum"),
    ).where(F.col("status").isNotNull())
