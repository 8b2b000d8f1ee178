"""A live table of every sensor's current value, signal and battery.

A micro-batch brings at most one row a sensor to the table: its newest reading by event time.
The greater of that and the stored row stays, so neither repeated messages nor the order of
arrival matter, no reading is read twice, and the stream has no state besides the table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.plans.core import READINGS_SQL
from eventide.session import fresh_dir
from eventide.sources.sinks import read_latest, write_next_version
from eventide.sources.tables import read_table, stream_table, table_path

STATE = (
    "sensor_id BIGINT, ts TIMESTAMP, value INT, received_at TIMESTAMP, firmware STRING, rssi INT, "
    "battery DOUBLE, msg_id BIGINT"
)


def newest_readings(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each sensor's reading of the greatest event time, with its device's properties.

    Readings dated over a day after their arrival don't count. Of equal times, the last to
    arrive wins. Properties are null where the message has none.
    """
    near = F.col("ts") <= F.col("received_at") + F.expr("INTERVAL 24 HOURS")
    routed = ingest.valid_readings(messages, "props").where(near).join(
        ingest.registered_queues(sensors), "queue"
    )
    last = F.max(F.struct("ts", "received_at", "msg_id", "value", "props")).alias("last")
    member = lambda name: F.get_json_object("props", f"$.{name}")
    return routed.groupBy("sensor_id").agg(last).select("sensor_id", "last.*").select(
        "sensor_id", "ts", "value", "received_at", member("fw").alias("firmware"),
        member("rssi").try_cast("int").alias("rssi"),
        member("bat").try_cast("double").alias("battery"), "msg_id",
    )


def _rank() -> Column:
    return F.struct("ts", "received_at", "msg_id")


class SensorStateBatch:
    """The work of one micro-batch (used by ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, sensors: DataFrame, out: str) -> None:
        self.spark, self.sensors, self.out = spark, sensors, out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = newest_readings(batch, self.sensors)
        stored = read_latest(self.spark, self.out, STATE)
        if stored is not None:
            both = rows.unionByName(stored)
            rows = both.groupBy("sensor_id").agg(F.max_by(F.struct(*both.columns), _rank()).alias("row"))
            rows = rows.select("row.*")
        write_next_version(self.spark, rows, self.out)


def start_sensor_state(
    spark: SparkSession,
    source: str | DataFrame,
    sensors: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the table in ``out`` up to date with ``source``, a landing folder or a stream.

    With ``available_now=False`` the stream runs until it is stopped.
    """
    if isinstance(source, str):
        source = stream_table(spark, source, "queue_messages", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(SensorStateBatch(spark, sensors, out))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def sensor_state(spark: SparkSession, out: str) -> DataFrame:
    """The current row of each sensor."""
    stored = read_latest(spark, out, STATE)
    return (spark.createDataFrame([], STATE) if stored is None else stored).drop("msg_id")


def live_sensor_state(spark: SparkSession, root: str) -> DataFrame:
    """Run the message history through the live table; return it."""
    work = fresh_dir(spark, "live_sensor_state")
    out = os.path.join(work, "state")
    start_sensor_state(
        spark, table_path(root, "queue_messages"), read_table(spark, root, "sensors"), out,
        os.path.join(work, "checkpoint"),
    ).awaitTermination()
    return sensor_state(spark, out)


LIVE_SENSOR_STATE_SQL = READINGS_SQL + """
, props AS (SELECT msg_id, any_value(props) AS props FROM queue_messages GROUP BY msg_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, received_at DESC, msg_id DESC)
             AS k FROM readings WHERE ts <= received_at + INTERVAL 24 HOUR)
SELECT sensor_id, ts, value, received_at, json_extract_string(props, '$.fw') AS firmware,
       CAST(json_extract_string(props, '$.rssi') AS INTEGER) AS rssi,
       CAST(json_extract_string(props, '$.bat') AS DOUBLE) AS battery
FROM ranked JOIN props USING (msg_id) WHERE k = 1
"""
