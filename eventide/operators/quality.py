"""Data-quality reports over messages and readings.

They answer operational questions: which messages repeat or go to unknown
queues, how late and how skewed devices are, which readings are out of
range, which sensors are silent, stuck or leave gaps. Per-sensor sequences
(gaps between readings, runs of equal values) are computed with the
two-level prefix so a busy sensor is not processed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import SIX_HOURS_MS, utc_day
from eventide.operators.ingest import decode_messages, registered_queues
from eventide.operators.prefix import DEFAULT_BLOCK_MS, prefix_aggregate
from eventide.operators.rank import lower_quantiles


def late_rate_by_sensor_day(classified: DataFrame) -> DataFrame:
    """Per sensor and UTC day of ts: readings, late readings and their share."""
    agg = classified.groupBy("sensor_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
    )
    return agg.withColumn("late_share", (F.col("late") / F.col("readings")).cast("double"))


def late_delay_profile(classified: DataFrame) -> DataFrame:
    """Per sensor with late readings: count and delay from window close to arrival."""
    late = classified.where(F.col("is_late")).withColumn(
        "delay_ms", F.unix_millis("received_at") - F.unix_millis("window_end")
    )
    return late.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("late_count"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.avg(F.col("delay_ms").cast("double")).alias("avg_delay_ms"),
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message ids landed in more than one row, with the number of copies."""
    return (
        messages.groupBy("msg_id")
        .agg(
            F.first("queue").alias("queue"),
            F.first("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def unknown_queue_messages(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per queue name no sensor is registered for: distinct messages and first
    and last arrival. Names must match exactly, case and white space included."""
    unknown = messages.join(registered_queues(sensors), "queue", "left_anti")
    per_msg = unknown.groupBy("queue", "msg_id").agg(F.min("received_at").alias("received_at"))
    return per_msg.groupBy("queue").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def message_summary(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per msg_id: queue, received_at, reject reason (null when it
    becomes a reading) and the number of rows that carried it."""
    decoded = decode_messages(messages)
    routed = decoded.join(registered_queues(sensors), "queue", "left").withColumn(
        "reason",
        F.coalesce("reason", F.when(F.col("sensor_id").isNull(), F.lit("unknown_queue"))),
    )
    return routed.groupBy("msg_id").agg(
        F.first("queue").alias("queue"),
        F.first("received_at").alias("received_at"),
        F.first("reason", ignorenulls=True).alias("reason"),
        F.count(F.lit(1)).alias("copies"),
    )


def queue_daily_volume(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per queue and UTC arrival day: rows, distinct messages and rejected messages."""
    summary = message_summary(messages, sensors)
    return summary.groupBy("queue", utc_day(F.col("received_at")).alias("day")).agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("messages"),
        F.count("reason").alias("rejected"),
    )


def clock_skew_by_sensor(readings: DataFrame) -> DataFrame:
    """Per sensor: event time minus arrival time in ms (lower median, min, max)."""
    skew = readings.withColumn("skew_ms", F.unix_millis("ts") - F.unix_millis("received_at"))
    med = lower_quantiles(skew, ["sensor_id"], "skew_ms", {"median_skew_ms": 0.5})
    ext = skew.groupBy("sensor_id").agg(
        F.min("skew_ms").alias("min_skew_ms"), F.max("skew_ms").alias("max_skew_ms")
    )
    return med.join(ext, "sensor_id").select(
        "sensor_id",
        F.col("n").alias("readings"),
        "median_skew_ms",
        "min_skew_ms",
        "max_skew_ms",
    )


def previous_in_ts_order(
    readings: DataFrame, fields: list[str], block_ms: int, deduplicate: bool = False
) -> DataFrame:
    """Add ``prev``, the struct ``(ts, msg_id, *fields)`` of the reading just
    before each reading of its sensor in (ts, msg_id) order; null for the first.
    With ``deduplicate`` the input may repeat a msg_id; copies count once."""
    me = F.struct(F.col("ts"), F.col("msg_id"), *[F.col(f) for f in fields])
    return prefix_aggregate(
        readings.withColumn("_me", me),
        ["sensor_id"],
        F.floor(F.unix_millis("ts") / F.lit(int(block_ms))).cast("bigint"),
        [F.col("ts"), F.col("msg_id")],
        {"prev": ("max", "_me")},
        inclusive=False,
        dedup_on="msg_id" if deduplicate else None,
    ).drop("_me")


def reporting_interval_stats(
    readings: DataFrame,
    sensors: DataFrame,
    block_ms: int = DEFAULT_BLOCK_MS * 60,
    deduplicate: bool = False,
) -> DataFrame:
    """Per sensor with two or more readings: the actual gap between consecutive
    readings (ts order) against the nominal interval. With ``deduplicate``
    the input may repeat a msg_id; copies count once."""
    prev = previous_in_ts_order(
        readings.select("sensor_id", "msg_id", "ts"), [], block_ms, deduplicate
    )
    gaps = prev.where(F.col("prev").isNotNull()).withColumn(
        "gap_s", (F.unix_millis("ts") - F.unix_millis(F.col("prev.ts"))) / F.lit(1000.0)
    )
    med = lower_quantiles(gaps, ["sensor_id"], "gap_s", {"median_gap_s": 0.5}, block_width=3600.0)
    ext = gaps.groupBy("sensor_id").agg(F.max("gap_s").alias("max_gap_s"))
    nominal = sensors.select("sensor_id", F.col("interval_s").alias("nominal_s"))
    return (
        med.join(ext, "sensor_id")
        .join(nominal, "sensor_id", "left")
        .select(
            "sensor_id",
            (F.col("n") + 1).alias("readings"),
            "nominal_s",
            "median_gap_s",
            "max_gap_s",
        )
    )


def out_of_range_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings outside their sensor's inclusive valid range."""
    bounds = sensors.select("sensor_id", "value_lo", "value_hi")
    j = readings.join(bounds, "sensor_id", "inner")
    bad = (F.col("value") < F.col("value_lo")) | (F.col("value") > F.col("value_hi"))
    return j.where(F.coalesce(bad, F.lit(False))).select(
        "msg_id", "sensor_id", "ts", "value", "value_lo", "value_hi"
    )


def retired_sensor_messages(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings timed at or after retirement or before installation."""
    life = sensors.select("sensor_id", "installed_at", "retired_at")
    j = readings.join(life, "sensor_id", "inner")
    reason = F.when(
        F.col("retired_at").isNotNull() & (F.col("ts") >= F.col("retired_at")),
        F.lit("after_retired"),
    ).when(F.col("ts") < F.col("installed_at"), F.lit("before_installed"))
    return j.select("msg_id", "sensor_id", "ts", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def sensor_freshness(messages: DataFrame, readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per queue sensor: readings, latest event time and arrival, and seconds of
    silence up to the last arrival of any message."""
    as_of = messages.agg(F.max("received_at").alias("as_of")).first()["as_of"]
    per_sensor = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("ts").alias("last_ts"),
        F.max("received_at").alias("last_received"),
    )
    queue_sensors = sensors.where(F.col("transport") == "queue").select("sensor_id")
    j = queue_sensors.join(per_sensor, "sensor_id", "left")
    silent = (
        (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_received"))
        / F.lit(1e6)
        if as_of is not None
        else F.lit(None).cast("double")
    )
    return j.select(
        "sensor_id",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "last_ts",
        "last_received",
        silent.cast("double").alias("silent_s"),
    )


def window_gaps(classified: DataFrame, length_ms: int = SIX_HOURS_MS) -> DataFrame:
    """Runs of windows without on-time readings between a sensor's first and
    last window with one, and the late readings that fell into each run.

    Works on one row per (sensor, window), never on pairs of windows: each
    window learns the previous window holding on-time readings from a
    running ``last`` over the sensor's windows.
    """
    step = F.expr(f"INTERVAL {int(length_ms)} MILLISECONDS")
    per_window = classified.groupBy("sensor_id", "window_start").agg(
        F.count(F.when(~F.col("is_late"), 1)).alias("on_time"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
    )
    w = Window.partitionBy("sensor_id").orderBy("window_start")
    marked = per_window.select(
        "sensor_id",
        "window_start",
        "on_time",
        "late",
        F.last(F.when(F.col("on_time") > 0, F.col("window_start")), ignorenulls=True)
        .over(w.rowsBetween(Window.unboundedPreceding, -1))
        .alias("prev_on_time"),
    )
    on_time_windows = marked.where(F.col("on_time") > 0)
    gaps = (
        on_time_windows.where(
            F.col("prev_on_time").isNotNull() & (F.col("window_start") > F.col("prev_on_time") + step)
        )
        .select(
            "sensor_id",
            (F.col("prev_on_time") + step).alias("gap_start"),
            F.col("window_start").alias("gap_end"),
        )
        .withColumn(
            "windows",
            (
                (F.unix_micros("gap_end") - F.unix_micros("gap_start"))
                / F.lit(int(length_ms) * 1000)
            ).cast("bigint"),
        )
    )
    # A late-only window inside a run belongs to the run that starts right
    # after its previous on-time window.
    late_in = (
        marked.where((F.col("on_time") == 0) & F.col("prev_on_time").isNotNull())
        .groupBy("sensor_id", (F.col("prev_on_time") + step).alias("gap_start"))
        .agg(F.sum("late").alias("late_in_gap"))
    )
    return gaps.join(late_in, ["sensor_id", "gap_start"], "left").select(
        "sensor_id",
        "gap_start",
        "gap_end",
        "windows",
        F.coalesce("late_in_gap", F.lit(0)).cast("bigint").alias("late_in_gap"),
    )


def stuck_runs(
    readings: DataFrame,
    min_run: int = 20,
    block_ms: int = DEFAULT_BLOCK_MS * 60,
    deduplicate: bool = False,
) -> DataFrame:
    """Maximal runs of equal consecutive values (ts, msg_id order) of at least
    ``min_run`` readings, one row per run. With ``deduplicate`` the input may
    repeat a msg_id; copies count once."""
    prev = previous_in_ts_order(
        readings.select("sensor_id", "msg_id", "ts", "value"), ["value"], block_ms, deduplicate
    )
    starts = prev.withColumn(
        "_start",
        F.when(
            F.col("prev").isNull() | (F.col("prev.value") != F.col("value")), F.lit(1)
        ).otherwise(F.lit(0)),
    )
    numbered = prefix_aggregate(
        starts,
        ["sensor_id"],
        F.floor(F.unix_millis("ts") / F.lit(int(block_ms))).cast("bigint"),
        [F.col("ts"), F.col("msg_id")],
        {"run_id": ("sum", "_start")},
        inclusive=True,
    )
    runs = numbered.groupBy("sensor_id", "run_id").agg(
        F.min(F.struct("ts", "msg_id")).alias("first"),
        F.max("ts").alias("run_end"),
        F.first("value").alias("value"),
        F.count(F.lit(1)).alias("readings"),
    )
    return runs.where(F.col("readings") >= int(min_run)).select(
        F.col("first.msg_id").alias("first_msg_id"),
        "sensor_id",
        F.col("first.ts").alias("run_start"),
        "run_end",
        "value",
        "readings",
    )
