"""Fleet views: statistics per site, kind, local day and ticket.

Per-sensor window and daily statistics are computed first; the registry
join then happens on those small aggregates, never on raw readings, except
for local calendar days, which depend on each reading's own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import SIX_HOURS_MS, floor_to_window, utc_day
from eventide.operators.lateness import on_time
from eventide.operators.stats import summarize


def _merge_with_sensors(per_sensor: DataFrame, keys: list[str]) -> DataFrame:
    return (
        per_sensor.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("sensors"),
            F.sum("sum").alias("sum"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.sum("count").alias("count"),
        )
        .withColumn("avg", (F.col("sum") / F.col("count")).cast("double"))
    )


def site_window_stats(window_stats: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per (site_id, kind, window_start): contributing sensors and merged statistics."""
    tagged = window_stats.join(sensors.select("sensor_id", "site_id", "kind"), "sensor_id")
    return _merge_with_sensors(tagged, ["site_id", "kind", "window_start"])


def kind_window_stats(window_stats: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per (kind, window_start) over the whole fleet."""
    tagged = window_stats.join(sensors.select("sensor_id", "kind"), "sensor_id")
    return _merge_with_sensors(tagged, ["kind", "window_start"])


def site_daily_stats_local(
    classified: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Per (site_id, kind, local_day): statistics of on-time readings, the day
    being the calendar date of ts in the site's IANA zone (UTC when unknown).

    Sites are a small fixed table and are broadcast; the sensor registry is
    joined as an ordinary join that Spark broadcasts under its threshold.
    """
    zones = sensors.select("sensor_id", "site_id", "kind").join(
        F.broadcast(sites.select("site_id", F.coalesce("tz", F.lit("UTC")).alias("tz"))),
        "site_id",
        "left",
    )
    rows = on_time(classified).join(zones, "sensor_id").withColumn(
        "local_day",
        utc_day(F.from_utc_timestamp(F.col("ts"), F.coalesce(F.col("tz"), F.lit("UTC")))),
    )
    return summarize(rows, ["site_id", "kind", "local_day"])


def ticket_window_stats(
    window_stats: DataFrame, tickets: DataFrame, length_ms: int = SIX_HOURS_MS
) -> DataFrame:
    """Window statistics of a ticket's sensor from 48 hours before it opened
    until it closed (open-ended while open), one row per (ticket, window).

    Tickets meet the windows that exist for their sensor, so a stray reading
    dated far ahead adds one window and not all those before it.
    """
    first = floor_to_window(F.col("opened_at") - F.expr("INTERVAL 48 HOURS"), length_ms)
    spans = tickets.select("ticket_id", "sensor_id", "fault", "closed_at", first.alias("first_w"))
    is_open = F.col("closed_at").isNull() | (F.col("window_start") < F.col("closed_at"))
    return (
        window_stats.join(spans, "sensor_id")
        .where((F.col("window_start") >= F.col("first_w")) & is_open)
        .select("ticket_id", "window_start", "sensor_id", "fault", "sum", "min", "max", "count", "avg")
    )


def site_top_sensors_daily(daily: DataFrame, sensors: DataFrame, top: int = 3) -> DataFrame:
    """Per (site_id, kind, day) the ``top`` sensors by daily average (ties: smaller id)."""
    tagged = daily.join(sensors.select("sensor_id", "site_id", "kind"), "sensor_id")
    w = Window.partitionBy("site_id", "kind", "day").orderBy(
        F.col("avg").desc(), F.col("sensor_id").asc()
    )
    ranked = tagged.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "site_id", "kind", "day", F.col("rank").cast("int"), "sensor_id", "avg"
    )


def window_zscore_alerts(window_stats: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Windows whose average lies more than ``threshold`` population standard
    deviations from the sensor's mean window average."""
    moments = window_stats.groupBy("sensor_id").agg(
        F.avg("avg").alias("mean_avg"), F.stddev_pop("avg").alias("sd_avg")
    )
    j = window_stats.select("sensor_id", "window_start", "avg").join(moments, "sensor_id")
    z = (F.col("avg") - F.col("mean_avg")) / F.col("sd_avg")
    return j.where(
        (F.col("sd_avg") > 0) & (F.abs(F.col("avg") - F.col("mean_avg")) > threshold * F.col("sd_avg"))
    ).select("sensor_id", "window_start", "avg", "mean_avg", "sd_avg", z.alias("z"))
