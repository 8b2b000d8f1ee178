"""From raw broker messages to typed readings and rejects.

A message is one ``msg_id``; a landing batch written twice repeats rows, so
every output keeps one row per ``msg_id``. A message becomes a reading when
its payload decodes and its queue names a registered sensor exactly (case
and white space count). Everything else is a reject with the first reason
that applies.

Plan shape: Parquet scan (only the needed columns) -> per-row decode (JVM
expressions, one codegen stage) -> join with the sensor registry on
``queue`` (the registry is tiny next to the messages, so Spark broadcasts it
under its size threshold and falls back to a shuffle join above it) ->
one hash-partitioned de-duplication on ``msg_id``, with map-side partial
aggregation. ``msg_id`` hashes evenly, so a hot queue does not skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.payload import decode_columns, reading_columns


def decode_messages(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Add ``value``, ``ts`` and ``reason`` decoded from ``payload``.

    Returns ``msg_id, queue, received_at, [payload,] ts, value, reason``, one
    row per input row (no de-duplication).
    """
    cols = decode_columns(F.col("payload"))
    out = [
        "msg_id",
        "queue",
        "received_at",
        cols["ts"].alias("ts"),
        cols["value"].alias("value"),
        cols["reason"].alias("reason"),
    ]
    if keep_payload:
        out.insert(3, "payload")
    return messages.select(*out)


def registered_queues(sensors: DataFrame) -> DataFrame:
    """``queue -> sensor_id`` for sensors that publish to a broker queue."""
    return sensors.where(F.col("queue").isNotNull()).select("queue", "sensor_id")


def classify_messages(
    messages: DataFrame,
    sensors: DataFrame,
    keep_payload: bool = False,
    deduplicate: bool = True,
) -> DataFrame:
    """One row per distinct ``msg_id`` with its sensor, reading and reason.

    ``reason`` is null for messages that become readings; otherwise it is the
    first of ``no_payload``, ``not_utf8``, ``bad_format``, ``value_range``,
    ``time_range`` and ``unknown_queue`` that applies. Pass
    ``deduplicate=False`` for input that already holds each msg_id once
    (a micro-batch after streaming de-duplication) to skip the shuffle.
    """
    decoded = decode_messages(messages, keep_payload=keep_payload)
    routed = decoded.join(registered_queues(sensors), "queue", "left").select(
        "msg_id",
        "queue",
        "received_at",
        *(["payload"] if keep_payload else []),
        "sensor_id",
        "ts",
        "value",
        F.coalesce(
            "reason", F.when(F.col("sensor_id").isNull(), F.lit("unknown_queue"))
        ).alias("reason"),
    )
    return routed.dropDuplicates(["msg_id"])


def valid_readings(messages: DataFrame, *more: str) -> DataFrame:
    """``msg_id, queue, received_at, ts, value`` and ``more`` of rows with a valid payload."""
    cols = reading_columns(F.col("payload"))
    return messages.where(cols["valid"]).select(
        "msg_id", "queue", "received_at", cols["ts"].alias("ts"), cols["value"].alias("value"), *more
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Valid payloads as ``msg_id, queue, received_at, ts, value``; queue unchecked."""
    return valid_readings(messages).dropDuplicates(["msg_id"])


def routed_readings(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Valid, routed readings before de-duplication (landed copies repeat)."""
    routed = valid_readings(messages).join(registered_queues(sensors), "queue", "inner")
    return routed.select("msg_id", "sensor_id", "ts", "value", "received_at")


def readings(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Typed readings: ``msg_id, sensor_id, ts, value, received_at``.

    One row per distinct ``msg_id`` whose payload is valid and whose queue is
    registered. Out-of-range values, retired sensors, error codes and late
    arrivals all stay readings.
    """
    return routed_readings(messages, sensors).dropDuplicates(["msg_id"])


def is_rejected(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """``msg_id, queue, received_at, rejected`` per row: whether the message
    fails to become a reading (bad payload or unregistered queue)."""
    fast = reading_columns(F.col("payload"))
    flagged = messages.select("msg_id", "queue", "received_at", fast["valid"].alias("_valid")).join(
        registered_queues(sensors), "queue", "left"
    )
    return flagged.select(
        "msg_id",
        "queue",
        "received_at",
        (~F.col("_valid") | F.col("sensor_id").isNull()).alias("rejected"),
    )


def payload_rejects(messages: DataFrame, sensors: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Messages that do not become readings, once each, with their reason.

    Returns ``msg_id, queue, received_at, payload, reason``; queue,
    received_at and payload as stored. Rejected rows are found with the
    cheap validity test and the registry join; the ordered reason is then
    worked out for those rows only. Copies of a message carry the same
    payload and queue, so only rejected rows (a small share) reach the
    de-duplication shuffle.
    """
    fast = reading_columns(F.col("payload"))
    flagged = messages.select(
        "msg_id", "queue", "received_at", "payload", fast["valid"].alias("_valid")
    ).join(registered_queues(sensors), "queue", "left")
    rejected = flagged.where(~F.col("_valid") | F.col("sensor_id").isNull())
    reason = F.coalesce(
        decode_columns(F.col("payload"))["reason"],
        F.when(F.col("sensor_id").isNull(), F.lit("unknown_queue")),
    )
    out = rejected.select("msg_id", "queue", "received_at", "payload", reason.alias("reason"))
    return out.dropDuplicates(["msg_id"]) if deduplicate else out


def plain_queue(queue: Column) -> Column:
    """A queue's name without white space at its ends, A-Z in lower case, dots as slashes."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(queue, F.lit(" \t\r\n")), f"{upper}.", f"{upper.lower()}/")


def misrouted_readings(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings sent to unregistered queues, with the sensor that was probably meant.

    That is the only one whose queue has the same plain name (see :func:`plain_queue`);
    ``sensor_id`` is null where there is none, or several. One row per ``msg_id``.
    """
    lost = valid_readings(messages).join(registered_queues(sensors), "queue", "left_anti")
    meant = registered_queues(sensors).groupBy(plain_queue(F.col("queue")).alias("plain")).agg(
        F.min("sensor_id").alias("sensor_id"), F.count("*").alias("n")
    ).where("n = 1")
    found = lost.dropDuplicates(["msg_id"]).withColumn("plain", plain_queue(F.col("queue")))
    return found.join(meant, "plain", "left").select(
        "msg_id", "queue", "sensor_id", "ts", "value", "received_at"
    )
