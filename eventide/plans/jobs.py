"""Batch jobs that write the service's tables.

Every job writes into the folder it is given (by default a fresh folder
under the session's checkpoint directory) as versioned tables: a rerun
writes the next version of each table it owns, which replaces the previous
one for every reader, and nothing is deleted. Each job returns its main
table read back from storage so callers see what was really written.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import iso_utc_millis, utc_day, utc_day_string
from eventide.operators import ingest, lateness, partials, stats
from eventide.operators.upsert import latest_per_key, merge_by_key
from eventide.plans.core import READINGS_SQL
from eventide.session import fresh_dir
from eventide.sources.sinks import (
    append_text_lines,
    latest_version_dir,
    read_latest,
    write_next_version,
)
from eventide.sources.tables import read_table

READINGS_SCHEMA = "msg_id BIGINT, sensor_id BIGINT, ts TIMESTAMP, value INT, received_at TIMESTAMP"
STATISTICS_SCHEMA = (
    "sensor_id BIGINT, window_start TIMESTAMP, sum BIGINT, min INT, max INT, avg DOUBLE, "
    "written_at TIMESTAMP"
)
LATE_SCHEMA = "sensor_id BIGINT, time TIMESTAMP, value INT, written_at TIMESTAMP"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


def _sources(spark: SparkSession, root: str):
    return read_table(spark, root, "queue_messages"), read_table(spark, root, "sensors")


def _classified(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings with lateness, de-duplicated and classified in one shuffle."""
    return lateness.classify_lateness(ingest.routed_readings(messages, sensors), deduplicate=True)


def message_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land raw messages as typed readings.

    Writes ``readings`` partitioned by UTC event day and ``rejects`` with the
    reason of each quarantined message; both are replaced on a rerun. Every
    distinct msg_id lands in exactly one of them. The two outputs come from
    two passes over the input: readings shuffle only their typed columns and
    rejects only the rejected rows, so no raw payload of a good message is
    ever shuffled or cached.
    """
    out = _out(spark, out_dir, "message_ingest")
    messages, sensors = _sources(spark, root)
    good = ingest.readings(messages, sensors).withColumn("day", utc_day(F.col("ts")))
    target = write_next_version(spark, good, os.path.join(out, "readings"), partition_by=["day"])
    write_next_version(spark, ingest.payload_rejects(messages, sensors), os.path.join(out, "rejects"))
    return spark.read.parquet(target).select("msg_id", "sensor_id", "ts", "value", "received_at")


def _late_table(classified: DataFrame) -> DataFrame:
    """Late readings keyed by (sensor_id, time), the last arrival's value winning."""
    late = classified.where(F.col("is_late")).withColumn("time", F.col("ts"))
    return latest_per_key(late, ["sensor_id", "time"], lateness.arrival_key(), ["value"])


def history_replay_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole message history in one batch.

    Writes ``statistics`` (one row per sensor window with on-time readings,
    each sensor's newest window included), ``late`` (one row per
    (sensor_id, time), last arrival winning) and ``rejects``. A rerun
    writes the next version of all three. Returns the statistics table.

    The classified readings feed two outputs and are kept (memory, then
    disk) between them; only their typed columns are kept, never payloads.
    """
    out = _out(spark, out_dir, "history_replay")
    messages, sensors = _sources(spark, root)
    write_next_version(spark, ingest.payload_rejects(messages, sensors), os.path.join(out, "rejects"))
    classified = _classified(messages, sensors).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target = write_next_version(
            spark, stats.window_stats(classified).drop("count"), os.path.join(out, "statistics")
        )
        write_next_version(spark, _late_table(classified), os.path.join(out, "late"))
    finally:
        classified.unpersist()
    return spark.read.parquet(target)


def daily_rollup_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily table partitioned by UTC day (``yyyy-MM-dd``).

    Only the days present in the input are replaced: the next version holds
    the new rows of those days and the previous version's other days, so a
    rerun rewrites the same days and never duplicates rows.
    """
    out = _out(spark, out_dir, "daily_rollup")
    messages, sensors = _sources(spark, root)
    classified = _classified(messages, sensors)
    daily = (
        lateness.on_time(classified)
        .withColumn("day", utc_day_string(F.col("ts")))
        .transform(lambda df: stats.summarize(df, ["sensor_id", "day"]))
        .drop("count")
    )
    path = os.path.join(out, "daily")
    schema = "sensor_id BIGINT, sum BIGINT, min INT, max INT, avg DOUBLE, day STRING"
    previous = latest_version_dir(spark, path)
    if previous is not None:
        kept = spark.read.schema(schema).parquet(previous).join(
            daily.select("day").distinct(), "day", "left_anti"
        )
        daily = daily.unionByName(kept)
    target = write_next_version(spark, daily, path, partition_by=["day"])
    return (
        spark.read.schema(schema)
        .parquet(target)
        .select("sensor_id", "day", "sum", "min", "max", "avg")
    )


def gateway_partial_merge_job(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    statistics_path: str | None = None,
) -> DataFrame:
    """Merge gateway partials into one row per sensor window.

    Off-grid partials go to ``partial_rejects``; the merged rows are written
    to ``gateway_stats`` and upserted by (sensor_id, window_start) into the
    statistics table (``statistics_path``, default inside ``out_dir``). A
    rerun changes nothing. Returns the merged rows.
    """
    out = _out(spark, out_dir, "gateway_partial_merge")
    raw = read_table(spark, root, "gateway_partials")
    merged = partials.merge_gateway_partials(raw)
    write_next_version(spark, partials.partial_rejects(raw), os.path.join(out, "partial_rejects"))
    written = spark.read.parquet(write_next_version(spark, merged, os.path.join(out, "gateway_stats")))
    stats_path = statistics_path or os.path.join(out, "statistics")
    _upsert_statistics(spark, written, stats_path)
    return written


def _upsert_statistics(spark: SparkSession, new_rows: DataFrame, path: str) -> str:
    stored = read_latest(spark, path, STATISTICS_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], STATISTICS_SCHEMA)
    merged = merge_by_key(
        stored,
        new_rows.select("sensor_id", "window_start", "sum", "min", "max", "avg"),
        ["sensor_id", "window_start"],
        ["sum", "min", "max", "avg"],
        F.current_timestamp(),
    )
    return write_next_version(spark, merged, path)


def statistics_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge freshly replayed window statistics into the stored statistics.

    The stored table is copied in as the first version of the job's table,
    then the replayed rows are merged as the next version; merging the same
    rows again changes nothing.
    """
    out = _out(spark, out_dir, "statistics_upsert")
    path = os.path.join(out, "statistics")
    if read_latest(spark, path, STATISTICS_SCHEMA) is None:
        write_next_version(spark, read_table(spark, root, "stored_stats"), path)
    messages, sensors = _sources(spark, root)
    new_rows = stats.window_stats(_classified(messages, sensors))
    target = _upsert_statistics(spark, new_rows, path)
    return spark.read.schema(STATISTICS_SCHEMA).parquet(target)


def late_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge newly found late readings into the stored late table by
    (sensor_id, time); the last-arrived new reading wins a shared key."""
    out = _out(spark, out_dir, "late_upsert")
    path = os.path.join(out, "late")
    if read_latest(spark, path, LATE_SCHEMA) is None:
        write_next_version(spark, read_table(spark, root, "stored_late"), path)
    stored = read_latest(spark, path, LATE_SCHEMA)
    messages, sensors = _sources(spark, root)
    new_rows = _late_table(_classified(messages, sensors))
    merged = merge_by_key(stored, new_rows, ["sensor_id", "time"], ["value"], F.current_timestamp())
    target = write_next_version(spark, merged, path)
    return spark.read.schema(LATE_SCHEMA).parquet(target)


def late_text_lines(classified: DataFrame) -> DataFrame:
    """``'(yyyy-MM-ddTHH:mm:ss.SSSZ,value)'`` for each late reading."""
    line = F.concat(F.lit("("), iso_utc_millis(F.col("ts")), F.lit(","), F.col("value").cast("string"), F.lit(")"))
    return classified.where(F.col("is_late")).select("msg_id", "sensor_id", line.alias("line"))


def readings_text_lines(readings: DataFrame) -> DataFrame:
    """``'(ms,value)'`` for each reading, late ones included."""
    line = F.format_string("(%d,%d)", F.unix_millis("ts"), F.col("value"))
    return readings.select("msg_id", "sensor_id", line.alias("line"))


def late_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append one text line per late reading to the ``late_text`` folder."""
    out = _out(spark, out_dir, "late_text")
    messages, sensors = _sources(spark, root)
    lines = late_text_lines(_classified(messages, sensors))
    path = os.path.join(out, "late_text")
    return _write_lines(spark, lines, path)


def readings_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append one text line per reading to the ``readings_text`` folder."""
    out = _out(spark, out_dir, "readings_text")
    messages, sensors = _sources(spark, root)
    lines = readings_text_lines(ingest.readings(messages, sensors))
    return _write_lines(spark, lines, os.path.join(out, "readings_text"))


def _write_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the keyed lines once (Parquet beside the log) and append the text;
    return the keyed lines as written."""
    written = spark.read.parquet(write_next_version(spark, lines, path + "_keyed"))
    append_text_lines(written.select("line"), path)
    return written


HISTORY_REPLAY_STATISTICS_SQL = READINGS_SQL + """
SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
       max(value) AS max, CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM lateness WHERE NOT is_late GROUP BY sensor_id, window_start
"""

DAILY_ROLLUP_SQL = READINGS_SQL + """
SELECT sensor_id, strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d') AS day,
       CAST(sum(value) AS BIGINT) AS sum, min(value) AS min, max(value) AS max,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM lateness WHERE NOT is_late GROUP BY ALL
"""

LATE_TEXT_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id,
       '(' || strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H:%M:%S.%g') || 'Z,' || CAST(value AS VARCHAR) || ')'
         AS line
FROM lateness WHERE is_late
"""

READINGS_TEXT_SQL = READINGS_SQL + """
SELECT msg_id, sensor_id, '(' || CAST(epoch_us(ts) // 1000 AS VARCHAR) || ',' || CAST(value AS VARCHAR) || ')'
         AS line
FROM readings
"""

STATISTICS_UPSERT_SQL = READINGS_SQL + """
, ws AS (SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
                max(value) AS max, CAST(sum(value) AS DOUBLE) / count(*) AS avg
         FROM lateness WHERE NOT is_late GROUP BY sensor_id, window_start)
SELECT coalesce(n.sensor_id, s.sensor_id) AS sensor_id, coalesce(n.window_start, s.window_start) AS window_start,
       CASE WHEN n.sensor_id IS NULL THEN s.sum ELSE n.sum END AS sum,
       CASE WHEN n.sensor_id IS NULL THEN s.min ELSE n.min END AS min,
       CASE WHEN n.sensor_id IS NULL THEN s.max ELSE n.max END AS max,
       CASE WHEN n.sensor_id IS NULL THEN s.avg ELSE n.avg END AS avg
FROM ws n FULL OUTER JOIN (SELECT DISTINCT * FROM stored_stats) s
  ON n.sensor_id = s.sensor_id AND n.window_start = s.window_start
"""

LATE_UPSERT_SQL = READINGS_SQL + """
, nl AS (SELECT sensor_id, ts AS time, arg_max(value, (received_at, msg_id)) AS value
         FROM lateness WHERE is_late GROUP BY ALL)
SELECT coalesce(n.sensor_id, s.sensor_id) AS sensor_id, coalesce(n.time, s.time) AS time,
       CASE WHEN n.sensor_id IS NULL THEN s.value ELSE n.value END AS value
FROM nl n FULL OUTER JOIN (SELECT DISTINCT * FROM stored_late) s
  ON n.sensor_id = s.sensor_id AND n.time = s.time
"""
