"""Readings as functions of time: evenly spaced series, and energy from power.

Both look at a reading and the one after it. To find it, a sensor's readings are cut into
blocks of event time; only the first reading of each block is put in order over the sensor's
whole life. Event times have milliseconds and each counts once, so a block is bounded,
however busy its sensor is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import DAY_US, SIX_HOURS_MS, floor_to_window, utc_day
from eventide.operators import ingest, lateness

QUARTER_US = 900_000_000
MAX_GAP_US = SIX_HOURS_MS * 1000

#: Values that sensors send to report an error.
ERROR_CODES = (2147483647, -2147483648)


def usable_readings(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """``sensor_id, ts, value`` of readings fit for series.

    Leaves out error codes and event times over a day from the arrival. Of a sensor's
    readings with equal event time, the last to arrive counts; so do copies of messages.
    """
    apart = F.abs(F.unix_micros("ts") - F.unix_micros("received_at"))
    fit = ingest.routed_readings(messages, sensors).where(
        (apart <= DAY_US) & ~F.col("value").isin(*ERROR_CODES)
    )
    return fit.groupBy("sensor_id", "ts").agg(
        F.max_by("value", lateness.arrival_rank()).alias("value")
    )


def with_next(readings: DataFrame, block_ms: int = 600_000) -> DataFrame:
    """Add ``next_ts`` and ``next_value`` of the same sensor's next reading, or nulls."""
    block = ["sensor_id", "block"]
    cut = readings.withColumn("block", floor_to_window(F.col("ts"), block_ms))
    reading = F.struct("ts", "value")
    following = cut.groupBy(*block).agg(F.min(reading).alias("first")).select(
        *block, F.lead("first").over(Window.partitionBy("sensor_id").orderBy("block")).alias("following")
    )
    within = F.lead(reading).over(Window.partitionBy(*block).orderBy("ts"))
    after = cut.withColumn("within", within).join(following, block)
    found = F.coalesce("within", "following")
    return after.select(
        *readings.columns, found["ts"].alias("next_ts"), found["value"].alias("next_value")
    )


def _multiples(first: Column, last: Column, step: int) -> Column:
    """Whole multiples of ``step`` from ``first`` to ``last``; an empty array if none."""
    start = first + F.pmod(-first, F.lit(step))
    return F.when(start <= last, F.sequence(start, last, F.lit(step))).otherwise(
        F.array().cast("array<bigint>")
    )


def regular_series(readings: DataFrame, step_us: int = QUARTER_US, max_gap_us: int = MAX_GAP_US) -> DataFrame:
    """A value (sensor_id, ts, value) at each multiple of ``step_us`` since 1970.

    Values lie on the straight line between a reading and the next, unless these are more
    than ``max_gap_us`` apart. At a reading's own time it is that reading's value.
    """
    at, until = F.unix_micros("ts"), F.unix_micros("next_ts")
    near = F.coalesce(until - at <= max_gap_us, F.lit(False))
    points = with_next(readings).withColumn(
        "point", F.explode(_multiples(at, F.when(near, until - 1).otherwise(at), step_us))
    )
    value = F.col("value").cast("double")
    line = value + (F.col("next_value") - value) * ((F.col("point") - at) / (until - at))
    return points.select(
        "sensor_id", F.timestamp_micros("point").alias("ts"),
        F.when(F.col("point") == at, value).otherwise(line).alias("value"),
    )


def daily_energy(
    readings: DataFrame, sensors: DataFrame, sites: DataFrame, max_gap_us: int = MAX_GAP_US
) -> DataFrame:
    """Energy, metered hours and sensors per site and local day, from readings in watts.

    Power holds from a reading to the next, unless these are more than ``max_gap_us`` apart.
    A stretch that ends on another local date than it began is cut at quarter hours, where
    all time zones have their midnights and clock changes. Sites without a zone are on UTC.
    """
    zone = F.coalesce("tz", F.lit("UTC"))
    placed = sensors.where("kind = 'power'").join(sites.select("site_id", "tz"), "site_id", "left")
    of_power = placed.select("sensor_id", "site_id", zone.alias("zone"))
    local_day = lambda us: utc_day(F.from_utc_timestamp(F.timestamp_micros(us), F.col("zone")))
    stretches = with_next(readings.join(of_power, "sensor_id")).withColumns(
        {"start": F.unix_micros("ts"), "end": F.unix_micros("next_ts")}
    ).where(F.col("end") - F.col("start") <= max_gap_us)
    start, end = F.col("start"), F.col("end")
    cuts = F.when(
        local_day(start) != local_day(end - 1), _multiples(start + 1, end - 1, QUARTER_US)
    ).otherwise(F.array().cast("array<bigint>"))
    edges = F.concat(F.array(start), cuts, F.array(end))
    spans = F.arrays_zip(
        F.slice(edges, 1, F.size(edges) - 1).alias("start"), F.slice(edges, 2, F.size(edges) - 1).alias("end")
    )
    pieces = stretches.select("site_id", "sensor_id", "zone", "value", F.explode(spans).alias("span"))
    length = F.col("span.end") - F.col("span.start")
    by_sensor = pieces.groupBy("site_id", local_day(F.col("span.start")).alias("local_day"), "sensor_id").agg(
        F.sum(F.col("value") * (length / 3.6e9)).alias("watt_hours"), F.sum(length).alias("metered_us")
    )
    return by_sensor.groupBy("site_id", "local_day").agg(
        (F.sum("watt_hours") / 1000).alias("energy_kwh"),
        (F.sum("metered_us") / 3.6e9).alias("metered_hours"),
        F.count("*").alias("sensors"),
    )
