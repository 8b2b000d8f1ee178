"""Data-quality reports: repeats, routing, lateness profile, clocks, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import quality
from eventide.plans.core import READINGS_SQL, classified_of, messages_of, readings_of
from eventide.sources.tables import read_table


def late_rate_by_sensor_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of late readings per sensor and UTC day of event time."""
    return quality.late_rate_by_sensor_day(classified_of(spark, root))


def late_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, count and delay of its late readings after window close."""
    return quality.late_delay_profile(classified_of(spark, root))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message ids landed more than once."""
    return quality.duplicate_messages(messages_of(spark, root))


def unknown_queue_messages(spark: SparkSession, root: str) -> DataFrame:
    """Traffic on queue names no sensor is registered for."""
    return quality.unknown_queue_messages(messages_of(spark, root), read_table(spark, root, "sensors"))


def clock_skew_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, how far device event times sit from broker arrival."""
    return quality.clock_skew_by_sensor(readings_of(spark, root))


def reporting_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, actual intervals between readings against the nominal one."""
    return quality.reporting_interval_stats(readings_of(spark, root), read_table(spark, root, "sensors"))


def queue_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per queue and UTC arrival day: rows, messages and rejected messages."""
    return quality.queue_daily_volume(messages_of(spark, root), read_table(spark, root, "sensors"))


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside the sensor's declared valid range."""
    return quality.out_of_range_readings(readings_of(spark, root), read_table(spark, root, "sensors"))


def retired_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    """Readings timed after retirement or before installation."""
    return quality.retired_sensor_messages(readings_of(spark, root), read_table(spark, root, "sensors"))


def sensor_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per queue sensor, its latest reading and how long it has been silent."""
    return quality.sensor_freshness(
        messages_of(spark, root), readings_of(spark, root), read_table(spark, root, "sensors")
    )


def window_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of empty windows between a sensor's first and last on-time window."""
    return quality.window_gaps(classified_of(spark, root))


def stuck_sensor_detection(spark: SparkSession, root: str) -> DataFrame:
    """Runs of 20 or more equal consecutive values."""
    return quality.stuck_runs(readings_of(spark, root), min_run=20)


LATE_RATE_BY_SENSOR_DAY_SQL = READINGS_SQL + """
SELECT sensor_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE is_late) AS late,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_share
FROM lateness GROUP BY ALL
"""

LATE_DELAY_PROFILE_SQL = READINGS_SQL + """
, d AS (SELECT sensor_id, epoch_us(received_at) // 1000 - epoch_us(window_end) // 1000 AS delay_ms
        FROM lateness WHERE is_late)
SELECT sensor_id, count(*) AS late_count, min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms,
       avg(CAST(delay_ms AS DOUBLE)) AS avg_delay_ms
FROM d GROUP BY sensor_id
"""

DUPLICATE_MESSAGES_SQL = """
SELECT msg_id, any_value(queue) AS queue, any_value(received_at) AS received_at, count(*) AS copies
FROM queue_messages GROUP BY msg_id HAVING count(*) > 1
"""

UNKNOWN_QUEUE_MESSAGES_SQL = """
SELECT queue, count(DISTINCT msg_id) AS messages, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM queue_messages
WHERE queue NOT IN (SELECT queue FROM sensors WHERE queue IS NOT NULL)
GROUP BY queue
"""

CLOCK_SKEW_BY_SENSOR_SQL = READINGS_SQL + """
, s AS (SELECT sensor_id, epoch_us(ts) // 1000 - epoch_us(received_at) // 1000 AS skew_ms FROM readings),
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY skew_ms) AS pos,
             count(*) OVER (PARTITION BY sensor_id) AS n FROM s)
SELECT sensor_id, any_value(n) AS readings,
       max(skew_ms) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_skew_ms,
       min(skew_ms) AS min_skew_ms, max(skew_ms) AS max_skew_ms
FROM r GROUP BY sensor_id
"""

REPORTING_INTERVAL_STATS_SQL = READINGS_SQL + """
, g AS (SELECT sensor_id, (epoch_us(ts) // 1000 - lag(epoch_us(ts) // 1000) OVER (
          PARTITION BY sensor_id ORDER BY ts, msg_id)) / 1000.0 AS gap_s FROM readings),
gg AS (SELECT * FROM g WHERE gap_s IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY gap_s) AS pos,
             count(*) OVER (PARTITION BY sensor_id) AS m FROM gg)
SELECT r.sensor_id, any_value(m) + 1 AS readings, any_value(s.interval_s) AS nominal_s,
       max(gap_s) FILTER (WHERE pos = CAST(ceil(m / 2.0) AS BIGINT)) AS median_gap_s,
       max(gap_s) AS max_gap_s
FROM r LEFT JOIN sensors s ON s.sensor_id = r.sensor_id GROUP BY r.sensor_id
"""

QUEUE_DAILY_VOLUME_SQL = READINGS_SQL + """
, rows_per AS (SELECT msg_id, count(*) AS copies FROM queue_messages GROUP BY msg_id)
SELECT r.queue, CAST(make_timestamp(epoch_us(r.received_at)) AS DATE) AS day,
       sum(p.copies) AS row_count, count(*) AS messages, count(r.reason) AS rejected
FROM routed r JOIN rows_per p USING (msg_id) GROUP BY ALL
"""

OUT_OF_RANGE_READINGS_SQL = READINGS_SQL + """
SELECT r.msg_id, r.sensor_id, r.ts, r.value, s.value_lo, s.value_hi
FROM readings r JOIN sensors s USING (sensor_id)
WHERE r.value < s.value_lo OR r.value > s.value_hi
"""

RETIRED_SENSOR_MESSAGES_SQL = READINGS_SQL + """
SELECT r.msg_id, r.sensor_id, r.ts,
  CASE WHEN s.retired_at IS NOT NULL AND r.ts >= s.retired_at THEN 'after_retired'
       ELSE 'before_installed' END AS reason
FROM readings r JOIN sensors s USING (sensor_id)
WHERE (s.retired_at IS NOT NULL AND r.ts >= s.retired_at) OR r.ts < s.installed_at
"""

SENSOR_FRESHNESS_SQL = READINGS_SQL + """
, a AS (SELECT max(received_at) AS as_of FROM queue_messages),
p AS (SELECT sensor_id, count(*) AS readings, max(ts) AS last_ts, max(received_at) AS last_received
      FROM readings GROUP BY sensor_id)
SELECT s.sensor_id, coalesce(p.readings, 0) AS readings, p.last_ts, p.last_received,
       (epoch_us(a.as_of) - epoch_us(p.last_received)) / 1e6 AS silent_s
FROM sensors s CROSS JOIN a LEFT JOIN p USING (sensor_id)
WHERE s.transport = 'queue'
"""

WINDOW_GAPS_SQL = READINGS_SQL + """
, w AS (SELECT sensor_id, window_start, count(*) FILTER (WHERE NOT is_late) AS on_time,
               count(*) FILTER (WHERE is_late) AS late
        FROM lateness GROUP BY ALL),
ow AS (SELECT sensor_id, window_start,
              lead(window_start) OVER (PARTITION BY sensor_id ORDER BY window_start) AS nxt
       FROM w WHERE on_time > 0),
g AS (SELECT sensor_id, window_start + INTERVAL 6 HOUR AS gap_start, nxt AS gap_end,
             (epoch_us(nxt) - epoch_us(window_start)) // 21600000000 - 1 AS windows
      FROM ow WHERE nxt > window_start + INTERVAL 6 HOUR)
SELECT g.sensor_id, g.gap_start, g.gap_end, g.windows,
       CAST(coalesce(sum(w.late), 0) AS BIGINT) AS late_in_gap
FROM g LEFT JOIN w ON w.sensor_id = g.sensor_id AND w.window_start >= g.gap_start
                   AND w.window_start < g.gap_end
GROUP BY g.sensor_id, g.gap_start, g.gap_end, g.windows
"""

STUCK_SENSOR_DETECTION_SQL = READINGS_SQL + """
, o AS (SELECT *, CASE WHEN lag(value) OVER (PARTITION BY sensor_id ORDER BY ts, msg_id) = value
                       THEN 0 ELSE 1 END AS st FROM readings),
n AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts, msg_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM o)
SELECT arg_min(msg_id, (ts, msg_id)) AS first_msg_id, sensor_id, min(ts) AS run_start,
       max(ts) AS run_end, any_value(value) AS value, count(*) AS readings
FROM n GROUP BY sensor_id, run_id HAVING count(*) >= 20
"""
