"""Fixed schemas of the service's tables and their readers.

Every table is read with an explicit schema: nothing is inferred, so a stray
file with other columns fails loudly instead of silently widening a type.
Readers only name the table; Catalyst prunes columns and pushes filters down
to the Parquet scan on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Raw broker messages; copies of a landing batch repeat a msg_id.
    "queue_messages": (
        "msg_id BIGINT, queue STRING, received_at TIMESTAMP, redelivered BOOLEAN, "
        "priority INT, payload BINARY, props STRING"
    ),
    # Sensor registry.
    "sensors": (
        "sensor_id BIGINT, queue STRING, transport STRING, site_id INT, kind STRING, "
        "unit STRING, label STRING, interval_s INT, value_lo INT, value_hi INT, "
        "installed_at TIMESTAMP, retired_at TIMESTAMP"
    ),
    # Installation sites (a small fixed table).
    "sites": "site_id INT, name STRING, tz STRING, country STRING, opened_on DATE",
    # Per-window partial summaries shipped by edge gateways.
    "gateway_partials": (
        "partial_id BIGINT, gateway STRING, sensor_id BIGINT, window_start TIMESTAMP, "
        "sum BIGINT, count BIGINT, min INT, max INT, last_ts TIMESTAMP, "
        "last_arrival TIMESTAMP, shipped_at TIMESTAMP"
    ),
    # Statistics table as stored by an earlier run.
    "stored_stats": (
        "sensor_id BIGINT, window_start TIMESTAMP, sum BIGINT, min INT, max INT, "
        "avg DOUBLE, written_at TIMESTAMP"
    ),
    # Late-readings table as stored by an earlier run.
    "stored_late": "sensor_id BIGINT, time TIMESTAMP, value INT, written_at TIMESTAMP",
    # Field service tickets.
    "maintenance_log": (
        "ticket_id BIGINT, sensor_id BIGINT, site_id INT, opened_at TIMESTAMP, "
        "closed_at TIMESTAMP, fault STRING, notes STRING"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open the Parquet folder ``path`` as a stream of rows of table ``name``.

    Files are taken oldest first by modification time, which is how a landing
    folder preserves arrival order between micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        # A table stored as one file: stream its folder, keeping only that file.
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)
