"""Windows and per-sensor lateness.

A reading is late when its window had already closed on arrival: its
window end is at or before the greatest event time among readings of the
same sensor that arrived before it (arrival order is ``received_at`` then
``msg_id``). Read literally that is a running maximum over each sensor's
whole history, which would put a sensor's readings through one task.

The equivalent form used here needs no global order: a reading is late
exactly when some reading of a *later* window of its sensor arrived before
it. So

1. group readings by (sensor, window) and keep the earliest arrival - one
   small row per window, partially aggregated before the shuffle;
2. over each sensor's windows, in descending window order, take the least
   earliest-arrival of all later windows: ``closed_by``. The per-sensor
   partition holds one row per window, not per reading, so even a sensor
   with a third of all readings stays small here;
3. join ``closed_by`` back on (sensor, window) and compare arrivals.

The join is salted: each reading goes to (sensor, window, hash(msg_id) mod
``salt_buckets``) and the small window table is repeated once per salt, so
a sensor window holding a third of all readings is spread over that many
tasks. It is always a sort-merge join: Spark measures the window table before
it is repeated, so it would broadcast one of many times the size it allows,
all of which the driver has to hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import SIX_HOURS_MS, floor_to_window


def arrival_key() -> Column:
    """Arrival position of a reading: ``received_at``, then ``msg_id``."""
    return F.struct(F.col("received_at").alias("at"), F.col("msg_id").alias("id"))


def arrival_rank() -> Column:
    """Arrival position as one exact number, ordered like :func:`arrival_key`.

    ``received_at`` in microseconds times 10^20 plus ``msg_id`` shifted to be
    non-negative (below 2^64 < 10^20) fits DECIMAL(38, 0). A single numeric
    key keeps min/max in hash aggregation, where a struct key would force a
    sort-based aggregate.
    """
    return F.expr(
        "CAST(CAST(unix_micros(received_at) AS DECIMAL(38,0)) * 100000000000000000000BD"
        " + (CAST(msg_id AS DECIMAL(38,0)) + 9223372036854775808BD) AS DECIMAL(38,0))"
    )


def assign_windows(readings: DataFrame, length_ms: int = SIX_HOURS_MS) -> DataFrame:
    """Add the epoch-aligned tumbling window ``[window_start, window_end)`` of ``ts``."""
    start = floor_to_window(F.col("ts"), length_ms)
    return readings.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {int(length_ms)} MILLISECONDS")
    )


def first_arrivals(windowed: DataFrame) -> DataFrame:
    """Per (sensor_id, window_start): ``first_arrival``, its readings' earliest."""
    return windowed.groupBy("sensor_id", "window_start").agg(
        F.min(arrival_rank()).alias("first_arrival")
    )


def window_closers(firsts: DataFrame) -> DataFrame:
    """Per (sensor_id, window_start): ``closed_by``, the earliest arrival of any
    reading in a later window of the same sensor; null for the newest window.
    """
    later = (
        Window.partitionBy("sensor_id")
        .orderBy(F.col("window_start").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return firsts.select(
        "sensor_id", "window_start", F.min("first_arrival").over(later).alias("closed_by")
    )


DEFAULT_SALT_BUCKETS = 16


def classify_lateness(
    readings: DataFrame,
    length_ms: int = SIX_HOURS_MS,
    deduplicate: bool = False,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Readings with ``window_start``, ``window_end``, ``is_late`` and ``window_closed``.

    ``window_closed`` is true when the sensor has any reading in a later
    window, so the window would have been emitted by a stream that saw the
    whole input; each sensor's newest window is the one still open.

    With ``deduplicate`` the input may repeat a ``msg_id`` (landed copies)
    and one row per ``msg_id`` is kept. The earliest arrival per window is
    taken from the raw rows (copies do not change a minimum). Copies are
    dropped by a hash aggregate on ``msg_id``, which collapses them inside
    each map task before its shuffle, so even a message copied into a third
    of all rows costs one row per task.

    The join to the window table is salted: each reading goes to
    (sensor_id, window_start, hash(msg_id) mod ``salt_buckets``) and the
    small window table is repeated once per salt, so a sensor window that
    holds a third of all readings is spread over ``salt_buckets`` tasks.
    """
    windowed = assign_windows(readings, length_ms)
    closers = window_closers(first_arrivals(windowed))
    rows = windowed.dropDuplicates(["msg_id"]) if deduplicate else windowed
    return mark_late(rows, closers, salt_buckets)


def mark_late(
    windowed: DataFrame, closers: DataFrame, salt_buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Add ``is_late`` and ``window_closed`` to readings, from their windows' closers."""
    keys = ["sensor_id", "window_start"]
    salt = F.pmod(F.xxhash64("msg_id"), F.lit(int(salt_buckets)))
    salted = closers.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(int(salt_buckets) - 1).cast("bigint"))),
    )
    joined = windowed.withColumn("_salt", salt).join(salted.hint("merge"), [*keys, "_salt"]).drop("_salt")
    is_late = F.coalesce(arrival_rank() > F.col("closed_by"), F.lit(False))
    return joined.select(
        *[c for c in windowed.columns],
        is_late.alias("is_late"),
        F.col("closed_by").isNotNull().alias("window_closed"),
    )


def late_split(classified: DataFrame) -> DataFrame:
    """``msg_id, sensor_id, ts, value, window_start, is_late`` for every reading."""
    return classified.select("msg_id", "sensor_id", "ts", "value", "window_start", "is_late")


def on_time(classified: DataFrame) -> DataFrame:
    """Only the readings that count in the statistics."""
    return classified.where(~F.col("is_late"))


def late_events(classified: DataFrame) -> DataFrame:
    """Late readings as ``msg_id, sensor_id, time, value``, event time kept."""
    return classified.where(F.col("is_late")).select(
        "msg_id", "sensor_id", F.col("ts").alias("time"), "value"
    )


def late_records(classified: DataFrame) -> DataFrame:
    """Late readings in the epoch-millisecond layout with text ``'ms : value'``."""
    ms = F.unix_millis("ts")
    return classified.where(F.col("is_late")).select(
        "msg_id",
        "sensor_id",
        ms.alias("timestamp"),
        "value",
        F.format_string("%d : %d", ms, F.col("value")).alias("text"),
    )


def watermark_progress(
    readings: DataFrame, block_ms: int | None = None, deduplicate: bool = False
) -> DataFrame:
    """For each reading, ``max_seen_before``: the greatest ts of its sensor among
    readings that arrived strictly before it (null for the first arrival).

    Uses the two-level prefix of :mod:`eventide.operators.prefix`, so a busy
    sensor is spread over its arrival blocks instead of one task. With
    ``deduplicate`` the input may repeat a msg_id; copies count once.
    """
    from eventide.operators.prefix import DEFAULT_BLOCK_MS, arrival_block, prefix_aggregate

    out = prefix_aggregate(
        readings,
        ["sensor_id"],
        arrival_block(F.col("received_at"), block_ms or DEFAULT_BLOCK_MS),
        [F.col("received_at"), F.col("msg_id")],
        {"max_seen_before": ("max", "ts")},
        inclusive=False,
        dedup_on="msg_id" if deduplicate else None,
    )
    return out.select("msg_id", "sensor_id", "received_at", "ts", "max_seen_before")
