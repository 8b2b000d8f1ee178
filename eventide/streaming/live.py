"""The live job: statistics, late and daily tables that keep up with the message stream.

Spark's streaming ``dropDuplicates`` lets each message through once. A micro-batch lands
its readings by window and then brings the tables up to date. A reading is late when a
reading of a later window of its sensor arrived before it, so all that the tables depend on
is each window's readings and its earliest arrival. A micro-batch can therefore only change

* windows that it has readings of, and
* windows that an arrival closes earlier than was known: usually the one before.

The tables are partitioned by the time of the windows, by default by day. The partitions
with changed windows are worked out anew from their landed readings; others are not touched,
and their readings not read.
After each micro-batch the tables hold what a batch job would find in the messages so far,
however these were cut into micro-batches.

The earliest arrivals are written last. If a micro-batch fails before that, Spark runs it
again, and it finds the same changes as before.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import DAY_US, SIX_HOURS_MS, utc_day
from eventide.operators import ingest, lateness, stats
from eventide.operators.upsert import latest_per_key
from eventide.plans.jobs import late_text_lines, readings_text_lines
from eventide.sources.partitions import PartitionedTable, write_once

KEYS = ["sensor_id", "window_start"]

#: The tables by name, with their columns before ``part``, the one that parts them.
TABLES = {
    "readings": "msg_id BIGINT, sensor_id BIGINT, ts TIMESTAMP, value INT, received_at TIMESTAMP, "
    "window_start TIMESTAMP, window_end TIMESTAMP, batch_id BIGINT",
    "arrivals": "sensor_id BIGINT, window_start TIMESTAMP, first_arrival DECIMAL(38,0)",
    "statistics": "sensor_id BIGINT, window_start TIMESTAMP, sum BIGINT, min INT, max INT, "
    "count BIGINT, avg DOUBLE",
    "late": "sensor_id BIGINT, time TIMESTAMP, value INT",
    "running": "msg_id BIGINT, sensor_id BIGINT, window_start TIMESTAMP, sum BIGINT, min INT, "
    "max INT, count BIGINT, avg DOUBLE",
    "daily": "sensor_id BIGINT, day DATE, sum BIGINT, min INT, max INT, count BIGINT, avg DOUBLE",
}


def live_table(spark: SparkSession, out: str, name: str) -> PartitionedTable:
    """Table ``name`` of the live job that writes to ``out``."""
    return PartitionedTable(spark, os.path.join(out, name), "part", f"{TABLES[name]}, part BIGINT")


def write_log(rows: DataFrame, out: str, name: str, batch_id: int, fmt: str = "parquet") -> None:
    """Add a micro-batch's ``rows`` to the folder ``name``, once however often it is run."""
    write_once(
        rows.sparkSession, os.path.join(out, name), f"batch_id={batch_id}",
        lambda path: rows.write.format(fmt).save(path),
    )


class SensorStreamBatch:
    """The work of one micro-batch of the live job (used by ``foreachBatch``).

    ``part_days`` is the width of a partition: few days keep the work of a micro-batch small,
    many keep the number of folders small where long histories come in at once.
    ``derived`` names those of the tables late, daily and running that are kept besides
    the statistics. ``sink`` is called with the micro-batch's readings, ``is_late`` as known
    by then; ``follow`` with the changed windows (sensor_id, window_start), once the tables
    are up to date. Both also get the micro-batch's number, and see it again if it is replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        sensors: DataFrame,
        out: str,
        length_ms: int = SIX_HOURS_MS,
        sink: Callable[[DataFrame, int], None] | None = None,
        derived: Iterable[str] = ("late", "daily", "running"),
        follow: Callable[[DataFrame, int], None] | None = None,
        part_days: int = 1,
    ):
        self.sensors, self.out, self.length_ms = sensors, out, length_ms
        self.part_us = part_days * DAY_US
        self.sink, self.follow, self.derived = sink, follow, set(derived)
        if DAY_US % (length_ms * 1000):
            raise ValueError("a day must be a multiple of the windows")
        self.tables = {name: live_table(spark, out, name) for name in TABLES}

    def _parted(self, rows: DataFrame) -> DataFrame:
        """Add the partition of each row's window."""
        start = F.unix_micros("window_start")
        return rows.withColumn("part", F.floor(start / F.lit(self.part_us)).cast("bigint"))

    def _windows(self, fresh: list[str], batch_id: int) -> DataFrame:
        """All known windows: their earliest arrival, what closes them now and what did
        before (``was_closed_by``), and whether this micro-batch changes them."""
        landed = (
            self.tables["readings"].read(fresh)
            .groupBy(*KEYS, "part")
            .agg(
                F.min(lateness.arrival_rank()).alias("now_first"),
                F.max(F.col("batch_id") == batch_id).alias("fresh"),
            )
        )
        known = self.tables["arrivals"].read().withColumnRenamed("first_arrival", "was_first")
        merged = known.join(landed, [*KEYS, "part"], "full_outer").withColumn(
            "first_arrival", F.least("was_first", "now_first")
        )
        later = Window.partitionBy("sensor_id").orderBy(F.desc("window_start")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        closed = merged.withColumns({
            "closed_by": F.min("first_arrival").over(later),
            "was_closed_by": F.min("was_first").over(later),
        })
        moved = ~F.col("closed_by").eqNullSafe(F.col("was_closed_by"))
        return closed.withColumn("changed", F.coalesce("fresh", F.lit(False)) | moved)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tables = self.tables
        rejects = ingest.payload_rejects(batch, self.sensors, deduplicate=False).drop("payload")
        write_log(rejects, self.out, "rejects", batch_id)
        windowed = lateness.assign_windows(
            ingest.routed_readings(batch, self.sensors), self.length_ms
        )
        fresh = tables["readings"].add(
            self._parted(windowed).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            f"batch-{batch_id}",
        )
        own = F.col("batch_id") == batch_id
        landed = tables["readings"].read(fresh).where(own)
        write_log(readings_text_lines(landed).select("line"), self.out, "readings_text", batch_id, "text")

        windows = self._windows(fresh, batch_id).persist()
        parts = [r[0] for r in windows.where("changed").select("part").distinct().collect()]
        closers = windows.where(F.col("part").isin(parts))
        marked = lateness.mark_late(
            tables["readings"].read(parts), closers.select(*KEYS, "closed_by")
        ).persist()
        closed = marked.where("window_closed")
        tables["statistics"].replace(self._parted(stats.window_stats(closed)), parts)
        if "late" in self.derived:
            self._late(marked, closers, parts, own, batch_id)
        if "running" in self.derived:
            tables["running"].replace(self._parted(stats.running_window_stats(closed)), parts)
        if "daily" in self.derived:
            days = lateness.on_time(closed).withColumn("day", utc_day(F.col("window_start")))
            tables["daily"].replace(stats.summarize(days, ["sensor_id", "day", "part"]), parts)
        if self.sink:
            self.sink(marked.where(own).drop("batch_id", "part"), batch_id)
        if self.follow:
            self.follow(windows.where("changed").select(*KEYS), batch_id)
        tables["arrivals"].replace(
            closers.where(F.col("part").isin([int(x) for x in fresh]))
            .select(*KEYS, "first_arrival", "part"),
            fresh,
        )
        marked.unpersist()
        windows.unpersist()

    def _late(self, marked, closers, parts, own, batch_id: int) -> None:
        """The late table, and a text line for each reading that wasn't known to be late."""
        late = marked.where("is_late")
        rows = latest_per_key(
            late.withColumn("time", F.col("ts")), ["sensor_id", "time", "part"],
            lateness.arrival_key(), ["value"],
        )
        self.tables["late"].replace(rows.select("sensor_id", "time", "value", "part"), parts)
        was_late = F.coalesce(lateness.arrival_rank() > F.col("was_closed_by"), F.lit(False))
        newly = late.join(closers.select(*KEYS, "was_closed_by"), KEYS).where(own | ~was_late)
        write_log(late_text_lines(newly).select("line"), self.out, "late_text", batch_id, "text")
