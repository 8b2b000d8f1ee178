"""Readings, lateness and window statistics from raw queue messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.timecols import SIX_HOURS_MS
from eventide.operators import ingest, lateness, stats
from eventide.sources.tables import read_table


def messages_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "queue_messages")


def readings_of(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the messages under ``root``."""
    return ingest.readings(messages_of(spark, root), read_table(spark, root, "sensors"))


def classified_of(spark: SparkSession, root: str, length_ms: int = SIX_HOURS_MS) -> DataFrame:
    """Readings (one per msg_id) with their window and lateness."""
    routed = ingest.routed_readings(messages_of(spark, root), read_table(spark, root, "sensors"))
    return lateness.classify_lateness(routed, length_ms, deduplicate=True)


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded payloads, one row per distinct valid msg_id (queue unchecked)."""
    return ingest.decode_readings(messages_of(spark, root))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become readings, with the first failing reason."""
    return ingest.payload_rejects(messages_of(spark, root), read_table(spark, root, "sensors"))


def message_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table: msg_id, sensor_id, ts, value, received_at."""
    return readings_of(spark, root)


def late_split(spark: SparkSession, root: str) -> DataFrame:
    """Every reading marked late or on time."""
    return lateness.late_split(classified_of(spark, root))


def watermark_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the greatest ts its sensor had shown before it arrived."""
    return lateness.watermark_progress(readings_of(spark, root))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Late readings as (msg_id, sensor_id, time, value)."""
    return lateness.late_events(classified_of(spark, root))


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Late readings in epoch milliseconds with their text form."""
    return lateness.late_records(classified_of(spark, root))


def tumbling_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its six-hour window."""
    return lateness.assign_windows(readings_of(spark, root)).select(
        "msg_id", "sensor_id", "ts", "window_start", "window_end"
    )


def closed_window_rows(spark: SparkSession, root: str) -> DataFrame:
    """Seed rows of on-time readings in closed windows."""
    return stats.closed_window_rows(classified_of(spark, root))


def value_buckets(spark: SparkSession, root: str) -> DataFrame:
    """value % 4 (sign of the value) for every reading."""
    return stats.value_buckets(readings_of(spark, root))


def window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and six-hour window, statistics of the on-time readings."""
    return stats.window_stats(classified_of(spark, root))


def running_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per on-time reading, its window's statistics so far in arrival order."""
    return stats.running_window_stats(classified_of(spark, root))


def incremental_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Window statistics labelled with the last-arrived on-time reading's ts."""
    return stats.incremental_window_stats(classified_of(spark, root))


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day, statistics of the on-time readings."""
    return stats.daily_stats(classified_of(spark, root))


def daily_records(spark: SparkSession, root: str) -> DataFrame:
    """Window statistics labelled with their UTC day and text form."""
    return stats.daily_records(stats.window_stats(classified_of(spark, root)))


def bucket_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Window statistics per value bucket."""
    return stats.bucket_window_stats(classified_of(spark, root))


def hourly_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Window statistics with one-hour windows (lateness decided on one hour too)."""
    return stats.window_stats(classified_of(spark, root, length_ms=3600 * 1000))


def corrected_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Window statistics over all readings, late ones included."""
    return stats.corrected_window_stats(readings_of(spark, root))


def late_impact_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Per window with late readings, what they would have changed."""
    return stats.late_impact_by_window(classified_of(spark, root))


def open_windows_at_end(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's newest, still-open window with its partial statistics."""
    return stats.open_windows_at_end(classified_of(spark, root))


def stored_stats_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys where recomputed window statistics and the stored table disagree."""
    return stats.reconcile_statistics(
        read_table(spark, root, "stored_stats"), stats.window_stats(classified_of(spark, root))
    )


# DuckDB statement of the readings, written from the definitions (decode,
# route by exact queue, one row per msg_id) and a per-sensor running maximum
# for lateness: a different method from the Spark operators, used as a check.
READINGS_SQL = r"""
WITH msg AS (
  SELECT msg_id, any_value(queue) AS queue, any_value(received_at) AS received_at,
         any_value(payload) AS payload
  FROM queue_messages GROUP BY msg_id
), txt AS (
  SELECT *, try(decode(payload)) AS text FROM msg
), parts AS (
  SELECT *, string_split(text, ' ') AS pieces FROM txt
), checked AS (
  SELECT *, try_cast(pieces[1] AS INTEGER) AS v, try_cast(pieces[2] AS BIGINT) AS ms,
    CASE
      WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no_payload'
      WHEN text IS NULL THEN 'not_utf8'
      WHEN NOT regexp_matches(text, '^[+-]?[0-9]+ [+-]?[0-9]+( |\z)') THEN 'bad_format'
      WHEN try_cast(pieces[1] AS INTEGER) IS NULL THEN 'value_range'
      WHEN try_cast(pieces[2] AS BIGINT) IS NULL
        OR try_cast(pieces[2] AS BIGINT) NOT BETWEEN -62135596800000 AND 253402300799999
        THEN 'time_range'
    END AS decode_reason
  FROM parts
), routed AS (
  SELECT c.*, s.sensor_id,
    coalesce(c.decode_reason, CASE WHEN s.sensor_id IS NULL THEN 'unknown_queue' END) AS reason
  FROM checked c LEFT JOIN (SELECT queue, sensor_id FROM sensors WHERE queue IS NOT NULL) s
    ON c.queue = s.queue
), readings AS (
  SELECT msg_id, sensor_id, make_timestamp(ms * 1000)::TIMESTAMPTZ AS ts, v AS value, received_at
  FROM routed WHERE reason IS NULL
), windowed AS (
  SELECT *, make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 21600000000) + 21600000000) % 21600000000)::TIMESTAMPTZ
           AS window_start
  FROM readings
), classified AS (
  SELECT *, window_start + INTERVAL 6 HOUR AS window_end,
    max(ts) OVER (PARTITION BY sensor_id ORDER BY received_at, msg_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_before
  FROM windowed
), lateness AS (
  SELECT *, coalesce(window_end <= max_seen_before, false) AS is_late FROM classified
)
"""

DECODE_READINGS_SQL = READINGS_SQL + """
SELECT msg_id, queue, received_at, make_timestamp(ms * 1000)::TIMESTAMPTZ AS ts, v AS value
FROM checked WHERE decode_reason IS NULL
"""

PAYLOAD_REJECTS_SQL = READINGS_SQL + """
SELECT msg_id, queue, received_at, payload, reason FROM routed WHERE reason IS NOT NULL
"""

MESSAGE_READINGS_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id, ts, value, received_at FROM readings
"""

LATE_SPLIT_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id, ts, value, window_start, is_late FROM lateness
"""

WATERMARK_PROGRESS_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id, received_at, ts, max_seen_before FROM lateness
"""

LATE_EVENTS_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id, ts AS time, value FROM lateness WHERE is_late
"""

LATE_RECORDS_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id, epoch_us(ts) // 1000 AS timestamp, value,
       CAST(epoch_us(ts) // 1000 AS VARCHAR) || ' : ' || CAST(value AS VARCHAR) AS text
FROM lateness WHERE is_late
"""

TUMBLING_WINDOWS_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id, ts, window_start, window_start + INTERVAL 6 HOUR AS window_end FROM windowed
"""

CLOSED_WINDOW_ROWS_SQL = READINGS_SQL + """
, newest AS (SELECT sensor_id, max(window_start) AS last_window FROM windowed GROUP BY sensor_id)
SELECT l.msg_id, l.sensor_id, l.window_start, CAST(l.value AS BIGINT) AS sum, l.value AS min,
       l.value AS max, CAST(1 AS BIGINT) AS count
FROM lateness l JOIN newest n USING (sensor_id)
WHERE NOT l.is_late AND l.window_start < n.last_window
"""

VALUE_BUCKETS_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id, value, CAST(value % 4 AS INTEGER) AS bucket FROM readings
"""

WINDOW_STATS_SQL = READINGS_SQL + """
SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
       max(value) AS max, count(*) AS count, CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM lateness WHERE NOT is_late GROUP BY sensor_id, window_start
"""

RUNNING_WINDOW_STATS_SQL = READINGS_SQL + """
, ot AS (SELECT * FROM lateness WHERE NOT is_late)
SELECT msg_id, sensor_id, window_start,
  CAST(sum(value) OVER w AS BIGINT) AS sum, min(value) OVER w AS min, max(value) OVER w AS max,
  count(*) OVER w AS count, CAST(sum(value) OVER w AS DOUBLE) / count(*) OVER w AS avg
FROM ot
WINDOW w AS (PARTITION BY sensor_id, window_start ORDER BY received_at, msg_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

INCREMENTAL_WINDOW_STATS_SQL = READINGS_SQL + """
SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
       max(value) AS max, count(*) AS count, CAST(sum(value) AS DOUBLE) / count(*) AS avg,
       arg_max(ts, (received_at, msg_id)) AS label_ts
FROM lateness WHERE NOT is_late GROUP BY sensor_id, window_start
"""

DAILY_STATS_SQL = READINGS_SQL + """
SELECT sensor_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, CAST(sum(value) AS BIGINT) AS sum,
       min(value) AS min, max(value) AS max, count(*) AS count,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM lateness WHERE NOT is_late GROUP BY ALL
"""

BUCKET_WINDOW_STATS_SQL = READINGS_SQL + """
SELECT sensor_id, window_start, CAST(value % 4 AS INTEGER) AS bucket, CAST(sum(value) AS BIGINT) AS sum,
       min(value) AS min, max(value) AS max, count(*) AS count,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM lateness WHERE NOT is_late GROUP BY ALL
"""

HOURLY_WINDOW_STATS_SQL = READINGS_SQL + """
, hw AS (
  SELECT *, make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 3600000000) + 3600000000) % 3600000000)::TIMESTAMPTZ
           AS hour_start
  FROM readings
), hl AS (
  SELECT *, coalesce(hour_start + INTERVAL 1 HOUR <= max(ts) OVER (
           PARTITION BY sensor_id ORDER BY received_at, msg_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM hw
)
SELECT sensor_id, hour_start AS window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
       max(value) AS max, count(*) AS count, CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM hl WHERE NOT late GROUP BY ALL
"""

CORRECTED_WINDOW_STATS_SQL = READINGS_SQL + """
SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
       max(value) AS max, count(*) AS count, CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM windowed GROUP BY ALL
"""

LATE_IMPACT_BY_WINDOW_SQL = READINGS_SQL + """
SELECT sensor_id, window_start,
  count(*) FILTER (WHERE is_late) AS late_count,
  CAST(sum(value) FILTER (WHERE is_late) AS BIGINT) AS late_sum,
  count(*) FILTER (WHERE NOT is_late) AS on_time_count,
  CASE WHEN count(*) FILTER (WHERE NOT is_late) > 0 THEN
    CAST(sum(value) AS DOUBLE) / count(*)
    - CAST(sum(value) FILTER (WHERE NOT is_late) AS DOUBLE) / count(*) FILTER (WHERE NOT is_late)
  END AS avg_shift
FROM lateness GROUP BY ALL HAVING count(*) FILTER (WHERE is_late) > 0
"""

OPEN_WINDOWS_AT_END_SQL = READINGS_SQL + """
, newest AS (SELECT sensor_id, max(window_start) AS window_start, max(ts) AS max_ts
             FROM windowed GROUP BY sensor_id)
SELECT n.sensor_id, n.window_start,
  CAST(sum(l.value) FILTER (WHERE NOT l.is_late) AS BIGINT) AS sum,
  min(l.value) FILTER (WHERE NOT l.is_late) AS min,
  max(l.value) FILTER (WHERE NOT l.is_late) AS max,
  count(*) FILTER (WHERE NOT l.is_late) AS count,
  CAST(sum(l.value) FILTER (WHERE NOT l.is_late) AS DOUBLE) / count(*) FILTER (WHERE NOT l.is_late) AS avg,
  n.max_ts
FROM newest n JOIN lateness l USING (sensor_id, window_start)
GROUP BY n.sensor_id, n.window_start, n.max_ts
"""

STORED_STATS_RECONCILIATION_SQL = READINGS_SQL + """
, ws AS (SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
                max(value) AS max, CAST(sum(value) AS DOUBLE) / count(*) AS avg
         FROM lateness WHERE NOT is_late GROUP BY sensor_id, window_start),
st AS (SELECT DISTINCT sensor_id, window_start, sum, min, max, avg FROM stored_stats),
j AS (SELECT coalesce(st.sensor_id, ws.sensor_id) AS sensor_id,
             coalesce(st.window_start, ws.window_start) AS window_start,
             CASE WHEN ws.sensor_id IS NULL THEN 'only_stored'
                  WHEN st.sensor_id IS NULL THEN 'only_recomputed'
                  WHEN st.sum <> ws.sum OR st.min <> ws.min OR st.max <> ws.max OR st.avg IS NULL
                    OR abs(st.avg - ws.avg) > 1e-9 * greatest(abs(st.avg), abs(ws.avg)) THEN 'different'
             END AS status, st.sum AS stored_sum, ws.sum AS recomputed_sum
      FROM st FULL OUTER JOIN ws ON st.sensor_id = ws.sensor_id AND st.window_start = ws.window_start)
SELECT * FROM j WHERE status IS NOT NULL
"""


def _java_double_sql(x: str) -> str:
    """DuckDB text of a double as Java's Double.toString writes it.

    DuckDB prints the shortest round-trip digits; Java uses the same digits,
    plain for magnitudes in [1e-3, 1e7) and as d.ddd...E<exp> outside.
    """
    a = f"CAST(abs({x}) AS VARCHAR)"
    ip = f"split_part({a}, '.', 1)"
    fp = f"split_part({a}, '.', 2)"
    big_digits = f"rtrim({ip} || {fp}, '0')"
    small_digits = f"rtrim(ltrim({fp}, '0'), '0')"
    small_exp = f"-(length({fp}) - length(ltrim({fp}, '0')) + 1)"

    def mant(d: str) -> str:
        return f"(left({d}, 1) || '.' || CASE WHEN length({d}) > 1 THEN substr({d}, 2) ELSE '0' END)"

    e_mant = f"split_part({a}, 'e', 1)"
    e_form = (
        f"(CASE WHEN contains({e_mant}, '.') THEN {e_mant} ELSE {e_mant} || '.0' END)"
        f" || 'E' || CAST(CAST(split_part({a}, 'e', 2) AS INTEGER) AS VARCHAR)"
    )
    sci = (
        f"CASE WHEN contains({a}, 'e') THEN {e_form} "
        f"WHEN abs({x}) >= 1e7 THEN {mant(big_digits)} || 'E' || CAST(length({ip}) - 1 AS VARCHAR) "
        f"ELSE {mant(small_digits)} || 'E' || CAST({small_exp} AS VARCHAR) END"
    )
    plain = f"(CASE WHEN contains({a}, '.') THEN {a} ELSE {a} || '.0' END)"
    return (
        f"(CASE WHEN {x} = 0 THEN '0.0' ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || "
        f"(CASE WHEN abs({x}) >= 1e-3 AND abs({x}) < 1e7 THEN {plain} ELSE {sci} END) END)"
    )


DAILY_RECORDS_SQL = READINGS_SQL + f"""
, ws AS (SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
                max(value) AS max, CAST(sum(value) AS DOUBLE) / count(*) AS avg
         FROM lateness WHERE NOT is_late GROUP BY sensor_id, window_start)
SELECT sensor_id, window_start, strftime(make_timestamp(epoch_us(window_start)), '%Y-%m-%d') AS day,
       strftime(make_timestamp(epoch_us(window_start)), '%Y-%m-%d') || ' : ' || CAST(sum AS VARCHAR) || ' '
         || CAST(min AS VARCHAR) || ' ' || CAST(max AS VARCHAR) || ' ' || {_java_double_sql("avg")} AS text
FROM ws
"""
