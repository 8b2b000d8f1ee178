"""Fleet, gateway and approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import approx, clusters, faults, fleet, forecast, partials, stats
from eventide.plans.core import READINGS_SQL, classified_of, readings_of
from eventide.sources.tables import read_table


def _sensors(spark, root):
    return read_table(spark, root, "sensors")


def site_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per site, kind and six-hour window, merged on-time statistics."""
    return fleet.site_window_stats(stats.window_stats(classified_of(spark, root)), _sensors(spark, root))


def kind_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per kind and six-hour window across the fleet."""
    return fleet.kind_window_stats(stats.window_stats(classified_of(spark, root)), _sensors(spark, root))


def site_daily_stats_local(spark: SparkSession, root: str) -> DataFrame:
    """Per site, kind and local calendar day in the site's zone."""
    return fleet.site_daily_stats_local(
        classified_of(spark, root), _sensors(spark, root), read_table(spark, root, "sites")
    )


def ticket_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Window statistics around each maintenance ticket."""
    return fleet.ticket_window_stats(
        stats.window_stats(classified_of(spark, root)), read_table(spark, root, "maintenance_log")
    )


def site_top_sensors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Top three sensors by daily average per site, kind and UTC day."""
    return fleet.site_top_sensors_daily(stats.daily_stats(classified_of(spark, root)), _sensors(spark, root))


def window_zscore_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose average is more than three deviations off the sensor's mean."""
    return fleet.window_zscore_alerts(stats.window_stats(classified_of(spark, root)))


def sensor_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of sensors of a kind with similar daily profiles."""
    return clusters.sensor_profile_clusters(
        stats.window_stats(classified_of(spark, root)), _sensors(spark, root)
    )


def fault_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fault type per ticket predicted from the two days of readings before it."""
    features = faults.ticket_features(
        readings_of(spark, root), read_table(spark, root, "maintenance_log"), _sensors(spark, root)
    )
    return faults.fault_classifier(features)


def window_avg_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the next six-hour window's forecast average and back-test error."""
    return forecast.window_avg_forecast(stats.window_stats(classified_of(spark, root)))


def merge_partial_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gateway partials merged per sensor window as stored."""
    return partials.merge_partial_stats(read_table(spark, root, "gateway_partials"))


def partial_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Gateway partials left out of the merge, with the reason."""
    return partials.partial_rejects(read_table(spark, root, "gateway_partials"))


def gateway_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Merged on-grid, non-empty gateway partials with their label."""
    return partials.merge_gateway_partials(read_table(spark, root, "gateway_partials"))


def combined_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Queue-sensor and gateway-sensor window statistics in one table."""
    return partials.combined_window_stats(
        stats.window_stats(classified_of(spark, root)),
        partials.merge_gateway_partials(read_table(spark, root, "gateway_partials")),
    )


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate value percentiles per sensor and UTC day."""
    return approx.value_quantiles(readings_of(spark, root))


def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival-lag percentiles per sensor."""
    return approx.arrival_lag_quantiles(readings_of(spark, root))


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values per sensor and UTC day."""
    return approx.distinct_values(readings_of(spark, root))


_WINDOW_STATS_CTE = """
, ws AS (
  SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
         max(value) AS max, count(*) AS count, CAST(sum(value) AS DOUBLE) / count(*) AS avg
  FROM lateness WHERE NOT is_late GROUP BY sensor_id, window_start)
"""

SITE_WINDOW_STATS_SQL = READINGS_SQL + """
SELECT s.site_id, s.kind, l.window_start, count(DISTINCT l.sensor_id) AS sensors,
       CAST(sum(l.value) AS BIGINT) AS sum, min(l.value) AS min, max(l.value) AS max,
       count(*) AS count, CAST(sum(l.value) AS DOUBLE) / count(*) AS avg
FROM lateness l JOIN sensors s USING (sensor_id) WHERE NOT l.is_late
GROUP BY s.site_id, s.kind, l.window_start
"""

KIND_WINDOW_STATS_SQL = READINGS_SQL + """
SELECT s.kind, l.window_start, count(DISTINCT l.sensor_id) AS sensors,
       CAST(sum(l.value) AS BIGINT) AS sum, min(l.value) AS min, max(l.value) AS max,
       count(*) AS count, CAST(sum(l.value) AS DOUBLE) / count(*) AS avg
FROM lateness l JOIN sensors s USING (sensor_id) WHERE NOT l.is_late
GROUP BY s.kind, l.window_start
"""

SITE_DAILY_STATS_LOCAL_SQL = READINGS_SQL + """
SELECT s.site_id, s.kind,
       CAST(timezone(coalesce(z.tz, 'UTC'), l.ts) AS DATE) AS local_day,
       CAST(sum(l.value) AS BIGINT) AS sum, min(l.value) AS min, max(l.value) AS max,
       count(*) AS count, CAST(sum(l.value) AS DOUBLE) / count(*) AS avg
FROM lateness l JOIN sensors s USING (sensor_id) LEFT JOIN sites z ON z.site_id = s.site_id
WHERE NOT l.is_late GROUP BY ALL
"""

TICKET_WINDOW_STATS_SQL = READINGS_SQL + _WINDOW_STATS_CTE + """
SELECT t.ticket_id, ws.window_start, ws.sensor_id, t.fault, ws.sum, ws.min, ws.max, ws.count, ws.avg
FROM maintenance_log t JOIN ws ON ws.sensor_id = t.sensor_id
WHERE ws.window_start + INTERVAL 6 HOUR > t.opened_at - INTERVAL 48 HOUR
  AND (t.closed_at IS NULL OR ws.window_start < t.closed_at)
"""

SITE_TOP_SENSORS_DAILY_SQL = READINGS_SQL + """
, d AS (SELECT sensor_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
               CAST(sum(value) AS DOUBLE) / count(*) AS avg
        FROM lateness WHERE NOT is_late GROUP BY ALL),
r AS (SELECT s.site_id, s.kind, d.day, d.sensor_id, d.avg,
             row_number() OVER (PARTITION BY s.site_id, s.kind, d.day ORDER BY d.avg DESC, d.sensor_id) AS rank
      FROM d JOIN sensors s USING (sensor_id))
SELECT site_id, kind, day, CAST(rank AS INTEGER) AS rank, sensor_id, avg FROM r WHERE rank <= 3
"""

WINDOW_ZSCORE_ALERTS_SQL = READINGS_SQL + _WINDOW_STATS_CTE + """
, m AS (SELECT sensor_id, avg(avg) AS mean_avg, stddev_pop(avg) AS sd_avg FROM ws GROUP BY sensor_id)
SELECT ws.sensor_id, ws.window_start, ws.avg, m.mean_avg, m.sd_avg, (ws.avg - m.mean_avg) / m.sd_avg AS z
FROM ws JOIN m USING (sensor_id)
WHERE m.sd_avg > 0 AND abs(ws.avg - m.mean_avg) > 3 * m.sd_avg
"""

_DISTINCT_PARTIALS = """
WITH p AS (SELECT DISTINCT * FROM gateway_partials),
g AS (SELECT *, epoch_us(window_start) % 21600000000 = 0 AS on_grid FROM p)
"""

MERGE_PARTIAL_STATS_SQL = _DISTINCT_PARTIALS + """
SELECT sensor_id, window_start, CAST(sum(sum) AS BIGINT) AS sum, min(min) AS min, max(max) AS max,
       CAST(sum(count) AS BIGINT) AS count
FROM p WHERE count > 0 GROUP BY sensor_id, window_start
"""

PARTIAL_REJECTS_SQL = _DISTINCT_PARTIALS + """
SELECT partial_id, gateway, sensor_id, window_start, count,
       CASE WHEN NOT on_grid THEN 'off_grid' ELSE 'empty' END AS reason
FROM g WHERE NOT on_grid OR count = 0
"""

GATEWAY_WINDOW_STATS_SQL = _DISTINCT_PARTIALS + """
SELECT sensor_id, window_start, CAST(sum(sum) AS BIGINT) AS sum, min(min) AS min, max(max) AS max,
       CAST(sum(count) AS BIGINT) AS count, CAST(sum(sum) AS DOUBLE) / sum(count) AS avg,
       arg_max({'v': last_ts}, (coalesce(last_arrival, '-infinity'::TIMESTAMPTZ),
                        coalesce(last_ts, '-infinity'::TIMESTAMPTZ), partial_id)).v AS label_ts
FROM g WHERE on_grid AND count > 0 GROUP BY sensor_id, window_start
"""

COMBINED_WINDOW_STATS_SQL = READINGS_SQL + _WINDOW_STATS_CTE + """
, p AS (SELECT DISTINCT * FROM gateway_partials),
gw AS (SELECT sensor_id, window_start, CAST(sum(sum) AS BIGINT) AS sum, min(min) AS min, max(max) AS max,
              CAST(sum(count) AS BIGINT) AS count
       FROM p WHERE epoch_us(window_start) % 21600000000 = 0 AND count > 0
       GROUP BY sensor_id, window_start),
u AS (SELECT sensor_id, window_start, sum, min, max, count, 'queue' AS source FROM ws
      UNION ALL SELECT *, 'gateway' FROM gw)
SELECT sensor_id, window_start, CAST(sum(sum) AS BIGINT) AS sum, min(min) AS min, max(max) AS max,
       CAST(sum(count) AS BIGINT) AS count, CAST(sum(sum) AS DOUBLE) / sum(count) AS avg,
       CASE WHEN count(DISTINCT source) > 1 THEN 'both' ELSE any_value(source) END AS source
FROM u GROUP BY sensor_id, window_start
"""
