"""Jobs that write evenly spaced series and daily energy."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import series
from eventide.plans.core import READINGS_SQL, messages_of
from eventide.session import fresh_dir
from eventide.sources.sinks import write_next_version
from eventide.sources.tables import read_table


def regular_series_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write a value per sensor and quarter hour to ``series``, interpolated over short gaps.

    A rerun replaces the table.
    """
    usable = series.usable_readings(messages_of(spark, root), read_table(spark, root, "sensors"))
    made = series.regular_series(usable)
    path = os.path.join(out_dir or fresh_dir(spark, "regular_series"), "series")
    return spark.read.schema(made.schema).parquet(write_next_version(spark, made, path))


def site_energy_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each site's energy per local day, from its power sensors, to ``energy``.

    A rerun replaces the table.
    """
    sensors = read_table(spark, root, "sensors").where("kind = 'power'")
    usable = series.usable_readings(messages_of(spark, root), sensors)
    made = series.daily_energy(usable, sensors, read_table(spark, root, "sites"))
    path = os.path.join(out_dir or fresh_dir(spark, "site_energy"), "energy")
    return spark.read.schema(made.schema).parquet(write_next_version(spark, made, path))


_USABLE_SQL = READINGS_SQL + """
, usable AS (
  SELECT sensor_id, ts, arg_max(value, (received_at, msg_id)) AS value FROM readings
  WHERE abs(epoch_us(ts) - epoch_us(received_at)) <= 86400000000
    AND value NOT IN (2147483647, -2147483648)
  GROUP BY sensor_id, ts),
steps AS (
  SELECT sensor_id, value, epoch_us(ts) AS a, lead(value) OVER w AS next_value,
         epoch_us(lead(ts) OVER w) AS b
  FROM usable WINDOW w AS (PARTITION BY sensor_id ORDER BY ts))
"""

REGULAR_SERIES_SQL = _USABLE_SQL + """
, grid AS (SELECT sensor_id, unnest(range((min(a) // 900000000) * 900000000, max(a) + 1, 900000000)) AS g
           FROM steps GROUP BY sensor_id)
SELECT g.sensor_id, make_timestamp(g)::TIMESTAMPTZ AS ts,
       CASE WHEN g = a THEN value::DOUBLE
            ELSE value + (next_value::DOUBLE - value) * (g - a) / (b - a) END AS value
FROM grid g ASOF JOIN steps s ON g.sensor_id = s.sensor_id AND g.g >= s.a
WHERE g = a OR b - a <= 21600000000
"""

SITE_ENERGY_SQL = _USABLE_SQL + """
, minutes AS (
  SELECT s.site_id, s.sensor_id, coalesce(tz, 'UTC') AS tz, value, a, b,
         unnest(range(a // 60000000, (b - 1) // 60000000 + 1)) * 60000000 AS m
  FROM steps JOIN sensors s USING (sensor_id) LEFT JOIN sites z ON z.site_id = s.site_id
  WHERE kind = 'power' AND b - a <= 21600000000)
SELECT site_id, CAST(timezone(tz, make_timestamp(m)::TIMESTAMPTZ) AS DATE) AS local_day,
       sum(value::DOUBLE * (least(b, m + 60000000) - greatest(a, m))) / 3.6e12 AS energy_kwh,
       sum(least(b, m + 60000000) - greatest(a, m)) / 3.6e9 AS metered_hours,
       count(DISTINCT sensor_id) AS sensors
FROM minutes GROUP BY ALL
"""
