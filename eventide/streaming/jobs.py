"""The service's streams: start them, and read the tables that they keep.

Messages come from a Parquet landing folder or any streaming DataFrame. Spark's streaming
``dropDuplicates`` drops a ``msg_id`` seen in any earlier micro-batch (its state lives in
the checkpoint, so also one seen before a restart). Each micro-batch then runs batch
operators through ``foreachBatch``. What it writes is named after it and appears once, so a
micro-batch that is replayed after a failure adds nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import SIX_HOURS_MS
from eventide.operators import ingest, partials
from eventide.plans.core import READINGS_SQL
from eventide.session import fresh_dir
from eventide.sources.partitions import PartitionedTable
from eventide.sources.tables import read_table, stream_table, table_path
from eventide.streaming.live import SensorStreamBatch, live_table, write_log

#: Width of the live tables' partitions where months of messages come in at once.
HISTORY_DAYS = 30


def _open(
    spark: SparkSession, source: str | DataFrame, name: str, max_files_per_trigger: int | None
) -> DataFrame:
    """``source`` itself if it is a stream, else a stream over that Parquet folder."""
    if isinstance(source, DataFrame):
        return source
    return stream_table(spark, source, name, max_files_per_trigger)


def _new_messages(stream: DataFrame) -> DataFrame:
    """Each message once, with only the columns that readings and rejects are made of.

    All columns that are left go through a shuffle, and the others hold most of the bytes.
    """
    return stream.select("msg_id", "queue", "received_at", "payload").dropDuplicates(["msg_id"])


def _start(stream: DataFrame, work: Callable, checkpoint: str, available_now: bool):
    """Run ``work`` on each micro-batch: of what has arrived by now, or until stopped."""
    writer = stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _read_log(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """What all micro-batches wrote to log ``name``, with ``batch_id``."""
    return PartitionedTable(spark, os.path.join(root, name), "batch_id", schema).read()


def start_sensor_stream(
    spark: SparkSession,
    source: str | DataFrame,
    sensors: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    length_ms: int = SIX_HOURS_MS,
    sink: Callable[[DataFrame, int], None] | None = None,
    derived: Iterable[str] = ("late", "daily", "running"),
    follow: Callable[[DataFrame, int], None] | None = None,
    part_days: int = 1,
):
    """Start the live job over ``source``: a Parquet landing folder, or any streaming
    DataFrame with the columns of queue messages.

    Windows are ``length_ms`` long. For the parameters after it see
    :class:`eventide.streaming.live.SensorStreamBatch`.
    """
    stream = _open(spark, source, "queue_messages", max_files_per_trigger)
    work = SensorStreamBatch(spark, sensors, out, length_ms, sink, derived, follow, part_days)
    return _start(_new_messages(stream), work, checkpoint, available_now)


def statistics_table(spark: SparkSession, out: str) -> DataFrame:
    """Current statistics: one row per closed sensor window with on-time readings."""
    return live_table(spark, out, "statistics").read().drop("count", "part")


def late_table(spark: SparkSession, out: str) -> DataFrame:
    """Current late table: one row per (sensor_id, time), last arrival winning."""
    return live_table(spark, out, "late").read().drop("part")


def daily_table(spark: SparkSession, out: str) -> DataFrame:
    """Current daily table over the on-time readings of closed windows."""
    daily = live_table(spark, out, "daily").read()
    return daily.select("sensor_id", "day", "sum", "min", "max", "count", "avg")


def running_rows(spark: SparkSession, out: str) -> DataFrame:
    """Running rows so far, one per on-time reading of a closed window."""
    return live_table(spark, out, "running").read().drop("part")


def _run_sensor_stream(spark: SparkSession, root: str, name: str, derived: str) -> str:
    work = fresh_dir(spark, name)
    out = os.path.join(work, "tables")
    query = start_sensor_stream(
        spark,
        table_path(root, "queue_messages"),
        read_table(spark, root, "sensors"),
        out,
        os.path.join(work, "checkpoint"),
        derived=[derived],
        part_days=HISTORY_DAYS,
    )
    query.awaitTermination()
    return out


def sensor_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job over the message history; return the statistics table."""
    return statistics_table(spark, _run_sensor_stream(spark, root, "sensor_stream", "late"))


def stream_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job; return the late table it keeps."""
    return late_table(spark, _run_sensor_stream(spark, root, "stream_late_readings", "late"))


def stream_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job; return the daily table over closed windows."""
    return daily_table(spark, _run_sensor_stream(spark, root, "stream_daily_stats", "daily"))


def stream_running_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job; return the running rows released at window close."""
    return running_rows(spark, _run_sensor_stream(spark, root, "stream_running_stats", "running"))


class IngestBatch:
    """One micro-batch of the continuous ingest: readings and rejects."""

    def __init__(self, sensors: DataFrame, out: str):
        self.sensors = sensors
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_log(ingest.routed_readings(batch, self.sensors), self.out, "readings", batch_id)
        write_log(
            ingest.payload_rejects(batch, self.sensors, deduplicate=False),
            self.out,
            "rejects",
            batch_id,
        )


def start_message_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    sensors: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the continuous ingest over ``source``, a landing folder or a stream."""
    stream = _open(spark, source, "queue_messages", max_files_per_trigger)
    work = IngestBatch(sensors, out)
    return _start(_new_messages(stream), work, checkpoint, available_now)


def ingested_readings(spark: SparkSession, out: str) -> DataFrame:
    return _read_log(
        spark,
        out,
        "readings",
        "msg_id BIGINT, sensor_id BIGINT, ts TIMESTAMP, value INT, received_at TIMESTAMP, batch_id INT",
    ).drop("batch_id")


def stream_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the message history as a stream; return the readings table."""
    work = fresh_dir(spark, "stream_message_ingest")
    out = os.path.join(work, "tables")
    start_message_ingest(
        spark,
        table_path(root, "queue_messages"),
        read_table(spark, root, "sensors"),
        out,
        os.path.join(work, "checkpoint"),
    ).awaitTermination()
    return ingested_readings(spark, out)


class PartialMergeBatch:
    """One micro-batch of gateway shipments: quarantine and mergeable rows."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = partials.classify_partials(batch)
        write_log(
            classified.where(F.col("reason").isNotNull()).select(
                "partial_id", "gateway", "sensor_id", "window_start", "count", "reason"
            ),
            self.out,
            "partial_rejects",
            batch_id,
        )
        rows = classified.where(F.col("reason").isNull())
        merged = rows.groupBy("sensor_id", "window_start").agg(
            F.sum("sum").alias("sum"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.sum("count").alias("count"),
            F.max(F.struct("last_arrival", "last_ts", "partial_id")).alias("label_key"),
        )
        write_log(merged, self.out, "partial_log", batch_id)


def start_partial_merge(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start merging gateway shipments from ``source``, a landing folder or a stream."""
    stream = _open(spark, source, "gateway_partials", max_files_per_trigger)
    work = PartialMergeBatch(out)
    return _start(stream.dropDuplicates(["partial_id"]), work, checkpoint, available_now)


def merged_partials_table(spark: SparkSession, out: str) -> DataFrame:
    """Current merged gateway rows: per-batch merges combined once more."""
    log = _read_log(
        spark,
        out,
        "partial_log",
        "sensor_id BIGINT, window_start TIMESTAMP, sum BIGINT, min INT, max INT, count BIGINT, "
        "label_key STRUCT<last_arrival: TIMESTAMP, last_ts: TIMESTAMP, partial_id: BIGINT>, batch_id INT",
    )
    merged = log.groupBy("sensor_id", "window_start").agg(
        F.sum("sum").alias("sum"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("count").alias("count"),
        F.max("label_key").alias("label_key"),
    )
    return merged.select(
        "sensor_id",
        "window_start",
        "sum",
        "min",
        "max",
        "count",
        (F.col("sum") / F.col("count")).cast("double").alias("avg"),
        F.col("label_key.last_ts").alias("label_ts"),
    )


def stream_partial_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge gateway shipments as a stream; return the merged rows."""
    work = fresh_dir(spark, "stream_partial_merge")
    out = os.path.join(work, "tables")
    start_partial_merge(
        spark, table_path(root, "gateway_partials"), out, os.path.join(work, "checkpoint")
    ).awaitTermination()
    return merged_partials_table(spark, out)


_CLOSED = READINGS_SQL + """
, newest AS (SELECT sensor_id, max(window_start) AS last_window FROM windowed GROUP BY sensor_id),
closed AS (SELECT l.* FROM lateness l JOIN newest n USING (sensor_id)
           WHERE NOT l.is_late AND l.window_start < n.last_window)
"""

STREAM_STATISTICS_SQL = _CLOSED + """
SELECT sensor_id, window_start, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min,
       max(value) AS max, CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM closed GROUP BY sensor_id, window_start
"""

STREAM_LATE_TABLE_SQL = READINGS_SQL + """
SELECT sensor_id, ts AS time, arg_max(value, (received_at, msg_id)) AS value
FROM lateness WHERE is_late GROUP BY sensor_id, ts
"""

STREAM_DAILY_STATS_SQL = _CLOSED + """
SELECT sensor_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, CAST(sum(value) AS BIGINT) AS sum,
       min(value) AS min, max(value) AS max, count(*) AS count, CAST(sum(value) AS DOUBLE) / count(*) AS avg
FROM closed GROUP BY ALL
"""

STREAM_RUNNING_STATS_SQL = _CLOSED + """
SELECT msg_id, sensor_id, window_start,
  CAST(sum(value) OVER w AS BIGINT) AS sum, min(value) OVER w AS min, max(value) OVER w AS max,
  count(*) OVER w AS count, CAST(sum(value) OVER w AS DOUBLE) / count(*) OVER w AS avg
FROM closed
WINDOW w AS (PARTITION BY sensor_id, window_start ORDER BY received_at, msg_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _hour(col: str):
    from eventide.functions.timecols import floor_to_window

    return floor_to_window(F.col(col), 3600 * 1000)


class RowCountBatch:
    """Rows per (queue, arrival hour) of one raw micro-batch, copies included."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("queue", _hour("received_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        write_log(counts, self.out, "row_log", batch_id)


class MessageCountBatch:
    """Distinct new messages and rejects per (queue, arrival hour) of one batch."""

    def __init__(self, sensors: DataFrame, out: str):
        self.sensors = sensors
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rejected = ingest.is_rejected(batch, self.sensors)
        counts = rejected.groupBy("queue", _hour("received_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
        )
        write_log(counts, self.out, "message_log", batch_id)


def start_ingest_monitor(
    spark: SparkSession,
    source: str | DataFrame,
    sensors: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the two counting streams over ``source``, a landing folder or a stream.

    Rows are counted on the raw stream; messages and rejects after Spark's
    streaming de-duplication on ``msg_id``, so a repeat arriving in a later
    micro-batch adds a row but not a message. Returns both queries.
    """
    raw = _open(spark, source, "queue_messages", max_files_per_trigger)
    rows_q = _start(raw, RowCountBatch(out), os.path.join(checkpoint, "rows"), available_now)
    msgs_q = _start(
        _new_messages(raw),
        MessageCountBatch(sensors, out),
        os.path.join(checkpoint, "messages"),
        available_now,
    )
    return rows_q, msgs_q


def ingest_monitor_table(spark: SparkSession, out: str) -> DataFrame:
    """Current counts per (queue, hour): per-batch counts added up."""
    rows = _read_log(
        spark, out, "row_log", "queue STRING, hour TIMESTAMP, row_count BIGINT, batch_id INT"
    ).groupBy("queue", "hour").agg(F.sum("row_count").alias("row_count"))
    msgs = _read_log(
        spark,
        out,
        "message_log",
        "queue STRING, hour TIMESTAMP, messages BIGINT, rejected BIGINT, batch_id INT",
    ).groupBy("queue", "hour").agg(
        F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected")
    )
    joined = rows.join(msgs, ["queue", "hour"], "full_outer")
    return joined.select(
        "queue",
        "hour",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


def stream_ingest_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Count the message history as it streams in; return the hourly counts."""
    work = fresh_dir(spark, "stream_ingest_monitor")
    out = os.path.join(work, "tables")
    for q in start_ingest_monitor(
        spark,
        table_path(root, "queue_messages"),
        read_table(spark, root, "sensors"),
        out,
        os.path.join(work, "checkpoint"),
    ):
        q.awaitTermination()
    return ingest_monitor_table(spark, out)


_HOUR_SQL = (
    "make_timestamp(epoch_us(received_at) - ((epoch_us(received_at) % 3600000000) + 3600000000)"
    " % 3600000000)::TIMESTAMPTZ"
)

STREAM_INGEST_MONITOR_SQL = READINGS_SQL + f"""
, r AS (SELECT queue, {_HOUR_SQL} AS hour, count(*) AS row_count FROM queue_messages GROUP BY ALL),
m AS (SELECT queue, {_HOUR_SQL} AS hour, count(*) AS messages, count(reason) AS rejected
      FROM routed GROUP BY ALL)
SELECT r.queue, r.hour, r.row_count, m.messages, m.rejected FROM r JOIN m USING (queue, hour)
"""
