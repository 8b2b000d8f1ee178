"""Live alerts: runs of windows in which a sensor left its valid range.

Alerts follow the live job's statistics table. After each micro-batch only sensors with
changed windows are looked at, from the earliest change on, or from the opening of the alert
that it falls into or ends. So readings that come in late can lengthen, split, merge or
withdraw alerts, and everything before them stays as it is.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.core import READINGS_SQL
from eventide.session import fresh_dir
from eventide.sources.sinks import read_latest, write_next_version
from eventide.sources.tables import read_table, table_path
from eventide.streaming.jobs import HISTORY_DAYS, start_sensor_stream
from eventide.streaming.live import live_table

ALERTS = (
    "sensor_id BIGINT, opened TIMESTAMP, last_bad TIMESTAMP, cleared TIMESTAMP, windows BIGINT, "
    "min INT, max INT"
)
HOUR_MS = 3_600_000


def find_alerts(statistics: DataFrame, sensors: DataFrame) -> DataFrame:
    """Alerts in closed windows (sensor_id, window_start, min, max) of whole runs.

    A window is bad when its values leave the sensor's range (value_lo to value_hi); a null
    bound is never left. An alert is a run of bad windows, cleared by the next window.
    """
    order = Window.partitionBy("sensor_id").orderBy("window_start")
    bad = F.coalesce(F.col("min") < F.col("value_lo"), F.lit(False)) | F.coalesce(
        F.col("max") > F.col("value_hi"), F.lit(False)
    )
    runs = (
        statistics.join(sensors.select("sensor_id", "value_lo", "value_hi"), "sensor_id")
        .withColumn("bad", bad)
        .withColumns({
            "run": F.count_if(~F.col("bad")).over(order),
            "following": F.lead("window_start").over(order),
        })
        .where("bad")
    )
    return runs.groupBy("sensor_id", "run").agg(
        F.min("window_start").alias("opened"), F.max("window_start").alias("last_bad"),
        F.max_by("following", "window_start").alias("cleared"), F.count("*").alias("windows"),
        F.min("min").alias("min"), F.max("max").alias("max"),
    ).drop("run")


class AlertBatch:
    """Brings the alerts up to date after a micro-batch of the live job in ``out``.

    ``writer`` is called with the alerts that changed, and the micro-batch's number, before
    they are stored. ``change`` says what became of each: opened, cleared, changed (longer,
    or other values) or withdrawn. If a micro-batch fails, the writer may see changes again.
    """

    def __init__(
        self, spark: SparkSession, sensors: DataFrame, out: str,
        writer: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        self.spark, self.sensors, self.out, self.writer = spark, sensors, out, writer

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        since = changed.groupBy("sensor_id").agg(F.min("window_start").alias("since"))
        known = alerts_table(self.spark, self.out).join(since, "sensor_id", "left")
        reached = F.col("since").isNotNull() & (
            F.col("cleared").isNull() | (F.col("cleared") >= F.col("since"))
        )
        known = known.withColumn("old", F.coalesce(reached, F.lit(False))).persist()
        opened = known.where("old").groupBy("sensor_id").agg(F.min("opened").alias("first"))
        since = since.join(opened, "sensor_id", "left").select(
            "sensor_id", F.least("since", "first").alias("since")
        )
        windows = live_table(self.spark, self.out, "statistics").read().join(since, "sensor_id")
        found = find_alerts(windows.where("window_start >= since"), self.sensors).persist()
        if self.writer:
            self.writer(_changes(known.where("old").drop("old", "since"), found), batch_id)
        kept = known.where("not old").drop("old", "since")
        write_next_version(self.spark, kept.unionByName(found), _path(self.out))
        known.unpersist()
        found.unpersist()


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts that differ, as they are now (or were, if withdrawn), with ``change``."""
    keys = ["sensor_id", "opened"]
    values = [c for c in after.columns if c not in keys]
    old = before.select(*keys, F.struct(*values).alias("old"))
    new = after.select(*keys, F.struct(*values).alias("new"))
    change = (
        F.when(F.col("new").isNull(), "withdrawn")
        .when(F.col("new.cleared").isNotNull() & F.col("old.cleared").isNull(), "cleared")
        .when(F.col("old").isNull(), "opened")
        .otherwise("changed")
    )
    both = old.join(new, keys, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(*keys, F.coalesce("new", "old").alias("alert"), change.alias("change")).select(
        *keys, "alert.*", "change"
    )


def _path(out: str) -> str:
    return os.path.join(out, "alerts")


def alerts_table(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far, one row each; ``cleared`` is null while an alert is open."""
    stored = read_latest(spark, _path(out), ALERTS)
    return spark.createDataFrame([], ALERTS) if stored is None else stored


def start_alerts(
    spark: SparkSession,
    source: str | DataFrame,
    sensors: DataFrame,
    out: str,
    checkpoint: str,
    length_ms: int = HOUR_MS,
    writer: Callable[[DataFrame, int], None] | None = None,
    **options,
):
    """Start the live job over ``source`` with windows of ``length_ms``, and alerts on it.

    ``options`` go to :func:`eventide.streaming.jobs.start_sensor_stream`; with
    ``available_now=False`` the stream runs until it is stopped.
    """
    follow = AlertBatch(spark, sensors, out, writer)
    return start_sensor_stream(
        spark, source, sensors, out, checkpoint, length_ms=length_ms, follow=follow,
        **{"derived": ()} | options,
    )


def live_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """Run live alerting over the message history; return the alerts."""
    work = fresh_dir(spark, "live_alerts")
    out = os.path.join(work, "tables")
    start_alerts(
        spark, table_path(root, "queue_messages"), read_table(spark, root, "sensors"), out,
        os.path.join(work, "checkpoint"), part_days=HISTORY_DAYS,
    ).awaitTermination()
    return alerts_table(spark, out)


LIVE_ALERT_SQL = READINGS_SQL + """
, hours AS (SELECT *, epoch_us(ts) - ((epoch_us(ts) % 3600000000) + 3600000000) % 3600000000 AS start
            FROM readings),
seen AS (SELECT *, max(epoch_us(ts)) OVER (PARTITION BY sensor_id ORDER BY received_at, msg_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
           max(start) OVER (PARTITION BY sensor_id) AS newest FROM hours),
stats AS (SELECT sensor_id, start, min(value) AS lo, max(value) AS hi FROM seen
          WHERE (before IS NULL OR start + 3600000000 > before) AND start < newest GROUP BY ALL),
judged AS (SELECT t.*, coalesce(lo < value_lo, false) OR coalesce(hi > value_hi, false) AS bad
           FROM stats t JOIN sensors USING (sensor_id)),
runs AS (SELECT *, count(*) FILTER (NOT bad) OVER w AS run, lead(start) OVER w AS following
         FROM judged WINDOW w AS (PARTITION BY sensor_id ORDER BY start))
SELECT sensor_id, make_timestamp(min(start))::TIMESTAMPTZ AS opened,
       make_timestamp(max(start))::TIMESTAMPTZ AS last_bad,
       make_timestamp((list(following ORDER BY start DESC))[1])::TIMESTAMPTZ AS cleared,
       count(*) AS windows, min(lo) AS min, max(hi) AS max
FROM runs WHERE bad GROUP BY sensor_id, run
"""
