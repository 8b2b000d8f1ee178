"""Reports and jobs about outages, service, firmware, repairs, clocks and old readings."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import utc_day
from eventide.operators import ingest, upkeep
from eventide.operators.revisions import window_revisions
from eventide.plans.core import READINGS_SQL, messages_of, readings_of
from eventide.session import fresh_dir
from eventide.sources.sinks import read_latest, write_next_version
from eventide.sources.tables import read_table

SUMMARY_SCHEMA = (
    "sensor_id BIGINT, level STRING, bucket_start TIMESTAMP, sum BIGINT, min INT, max INT, count BIGINT"
)


def outage_report(spark: SparkSession, root: str) -> DataFrame:
    """Silences of over twelve hours, each with the earliest ticket that covers it."""
    messages, sensors = messages_of(spark, root), read_table(spark, root, "sensors")
    as_of = messages.agg(F.max("received_at").alias("as_of"))
    found = upkeep.outages(ingest.routed_readings(messages, sensors), sensors, as_of)
    return upkeep.covering_tickets(found, read_table(spark, root, "maintenance_log"))


def site_blackout_report(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which at least half of a site's sensors were silent together."""
    messages, sensors = messages_of(spark, root), read_table(spark, root, "sensors")
    as_of = messages.agg(F.max("received_at").alias("as_of"))
    readings = ingest.routed_readings(messages, sensors)
    return upkeep.blackouts(upkeep.outages(readings, sensors, as_of), readings, sensors, as_of)


def misrouted_recovery_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Recover readings that were sent to misspelt queue names.

    Writes them to ``recovered``, which it returns, and those that fit no sensor or several
    to ``quarantine``. A rerun replaces both.
    """
    out = out_dir or fresh_dir(spark, "misrouted_recovery")
    found = ingest.misrouted_readings(messages_of(spark, root), read_table(spark, root, "sensors")).persist()
    write_next_version(
        spark, found.where("sensor_id is null").drop("sensor_id"), os.path.join(out, "quarantine")
    )
    target = write_next_version(spark, found.where("sensor_id is not null"), os.path.join(out, "recovered"))
    found.unpersist()
    return spark.read.schema(found.schema).parquet(target)


def window_revision_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each closed window's statistics to ``revisions``.

    A rerun changes nothing; after further messages it adds versions, and older ones change
    only in ``valid_to``.
    """
    readings = ingest.routed_readings(messages_of(spark, root), read_table(spark, root, "sensors"))
    made = window_revisions(readings)
    path = os.path.join(out_dir or fresh_dir(spark, "window_revisions"), "revisions")
    return spark.read.schema(made.schema).parquet(write_next_version(spark, made, path))


def sensor_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of the expected readings that came, per queue sensor and day in service."""
    sensors = read_table(spark, root, "sensors")
    return upkeep.daily_availability(messages_of(spark, root), sensors, readings_of(spark, root))


def firmware_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each firmware version sends malformed, late or misdated messages."""
    return upkeep.firmware_quality(messages_of(spark, root), read_table(spark, root, "sensors"))


def repair_effect_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings in the two days before each ticket and after its closing."""
    tickets = read_table(spark, root, "maintenance_log")
    return upkeep.repair_effects(tickets, readings_of(spark, root))


def clock_repair_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Repair event times of wrong device clocks and rebuild the window statistics.

    Writes ``readings`` with repaired times, those that can't be repaired to ``quarantine``,
    and ``statistics``, which it returns. A rerun replaces all three.
    """
    out = out_dir or fresh_dir(spark, "clock_repair")
    write = lambda df, name: spark.read.schema(df.schema).parquet(
        write_next_version(spark, df, os.path.join(out, name))
    )
    repaired = upkeep.repair_clocks(readings_of(spark, root)).persist()
    good = write(repaired.where("not bad"), "readings")
    write(repaired.where("bad").drop("bad", "changed"), "quarantine")
    repaired.unpersist()
    return write(upkeep.repaired_window_stats(good), "statistics")


def retention_rollup_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write all readings thinned out by age: raw, by the hour from 7 days, by the day from 21.

    Ages count from the day of the last arrival. A rerun replaces the table ``rollup``;
    :func:`age_rollup` thins it out further without the messages.
    """
    out = out_dir or fresh_dir(spark, "retention_rollup")
    as_of = messages_of(spark, root).agg(F.max(utc_day(F.col("received_at")))).head()[0]
    thinned = upkeep.thin_out(
        upkeep.as_summaries(readings_of(spark, root)), as_of or datetime.date(1970, 1, 1)
    )
    return spark.read.schema(SUMMARY_SCHEMA).parquet(
        write_next_version(spark, thinned, os.path.join(out, "rollup"))
    )


def age_rollup(spark: SparkSession, out_dir: str, as_of: datetime.date) -> DataFrame:
    """Thin out the table that :func:`retention_rollup_job` wrote, as of a later day."""
    path = os.path.join(out_dir, "rollup")
    stored = read_latest(spark, path, SUMMARY_SCHEMA)
    if stored is None:
        raise FileNotFoundError(f"no table at {path}")
    target = write_next_version(spark, upkeep.thin_out(stored, as_of), path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(target)


_OUTAGES_SQL = READINGS_SQL + """
, as_of AS (SELECT max(received_at) AS until FROM queue_messages),
gaps AS (SELECT sensor_id, received_at AS outage_start,
           lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at, msg_id) AS outage_end
         FROM readings),
outages AS (SELECT g.*, a.until FROM gaps g JOIN sensors s USING (sensor_id), as_of a
            WHERE coalesce(outage_end, until) - outage_start > INTERVAL 12 HOUR
              AND (outage_end IS NOT NULL OR retired_at IS NULL OR retired_at > until))
"""

OUTAGE_REPORT_SQL = _OUTAGES_SQL + """
SELECT o.sensor_id, o.outage_start, o.outage_end,
       arg_min(t.ticket_id, (t.opened_at, t.ticket_id)) AS ticket_id,
       (list(t.fault ORDER BY t.opened_at, t.ticket_id))[1] AS fault
FROM outages o LEFT JOIN maintenance_log t
  ON t.sensor_id = o.sensor_id AND t.opened_at <= coalesce(outage_end, until)
     AND (t.closed_at IS NULL OR t.closed_at >= outage_start)
GROUP BY ALL
"""

SENSOR_AVAILABILITY_DAILY_SQL = READINGS_SQL + """
, days AS (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM queue_messages),
came AS (SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n FROM readings GROUP BY ALL)
SELECT s.sensor_id, d.day, 86400.0::DOUBLE / interval_s AS expected, coalesce(n, 0) AS received,
       least(coalesce(n, 0) / (86400.0::DOUBLE / interval_s), 1) AS availability
FROM sensors s JOIN days d ON installed_at <= d.day::TIMESTAMPTZ
  AND (retired_at IS NULL OR retired_at >= (d.day + 1)::TIMESTAMPTZ)
LEFT JOIN came c ON c.sensor_id = s.sensor_id AND c.day = d.day
WHERE transport = 'queue' AND interval_s > 0
"""

FIRMWARE_QUALITY_REPORT_SQL = READINGS_SQL + """
, fw AS (SELECT msg_id, coalesce(any_value(json_extract_string(props, '$.fw')), 'unknown') AS firmware
         FROM queue_messages GROUP BY msg_id)
SELECT firmware, count(*) AS messages, count(DISTINCT r.sensor_id) AS sensors,
       count(decode_reason) AS malformed, count(l.msg_id) AS readings,
       count(*) FILTER (l.is_late) AS late,
       count(*) FILTER (abs(epoch_us(l.ts) - epoch_us(l.received_at)) > 86400000000) AS misdated
FROM routed r JOIN fw USING (msg_id) LEFT JOIN lateness l USING (msg_id) GROUP BY firmware
"""

REPAIR_EFFECT_REPORT_SQL = READINGS_SQL + """
SELECT ticket_id, t.sensor_id, fault,
  count(*) FILTER (r.ts < opened_at AND r.ts >= opened_at - INTERVAL 48 HOUR) AS before_readings,
  min(value) FILTER (r.ts < opened_at AND r.ts >= opened_at - INTERVAL 48 HOUR) AS before_min,
  max(value) FILTER (r.ts < opened_at AND r.ts >= opened_at - INTERVAL 48 HOUR) AS before_max,
  avg(value) FILTER (r.ts < opened_at AND r.ts >= opened_at - INTERVAL 48 HOUR) AS before_avg,
  count(*) FILTER (r.ts >= closed_at AND r.ts < closed_at + INTERVAL 48 HOUR) AS after_readings,
  min(value) FILTER (r.ts >= closed_at AND r.ts < closed_at + INTERVAL 48 HOUR) AS after_min,
  max(value) FILTER (r.ts >= closed_at AND r.ts < closed_at + INTERVAL 48 HOUR) AS after_max,
  avg(value) FILTER (r.ts >= closed_at AND r.ts < closed_at + INTERVAL 48 HOUR) AS after_avg
FROM maintenance_log t LEFT JOIN readings r ON r.sensor_id = t.sensor_id
WHERE t.sensor_id IS NOT NULL AND closed_at IS NOT NULL GROUP BY ALL
"""

CLOCK_REPAIR_SQL = READINGS_SQL + """
, seconds AS (
  SELECT *, epoch_us(ts) AS sent, epoch_us(received_at) AS came,
    CASE WHEN abs(CAST(epoch_us(ts) // 1000 AS HUGEINT) * 1000000 - epoch_us(received_at)) <= 86400000000
         THEN epoch_us(ts) // 1000 * 1000000 ELSE epoch_us(ts) END AS told
  FROM readings),
ranked AS (SELECT sensor_id, told - came AS off, count(*) OVER (PARTITION BY sensor_id) AS n,
             row_number() OVER (PARTITION BY sensor_id ORDER BY told - came) AS k FROM seconds),
offsets AS (SELECT sensor_id, CAST(floor((off + 450000000) / 900000000.0) AS BIGINT) * 900000000 AS off
            FROM ranked WHERE k = (n + 1) // 2),
repaired AS (SELECT s.*, told - off AS fixed FROM seconds s JOIN offsets USING (sensor_id)
             WHERE abs(told - off - came) <= 86400000000),
w AS (SELECT *, fixed - ((fixed % 21600000000) + 21600000000) % 21600000000 AS start,
        max(fixed) OVER (PARTITION BY sensor_id ORDER BY received_at, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM repaired)
SELECT sensor_id, make_timestamp(start)::TIMESTAMPTZ AS window_start, CAST(sum(value) AS BIGINT) AS sum,
       min(value) AS min, max(value) AS max, count(*) AS count,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg, count(*) FILTER (fixed <> sent) AS repaired
FROM w WHERE seen IS NULL OR start + 21600000000 > seen GROUP BY ALL
"""

RETENTION_ROLLUP_SQL = READINGS_SQL + """
, aged AS (SELECT *, (SELECT CAST(max(received_at) AS DATE) FROM queue_messages) - CAST(ts AS DATE) AS age
           FROM readings)
SELECT sensor_id, CASE WHEN age < 7 THEN 'raw' WHEN age < 21 THEN 'hour' ELSE 'day' END AS level,
       CASE WHEN age < 7 THEN ts WHEN age < 21 THEN date_trunc('hour', ts) ELSE date_trunc('day', ts) END
         AS bucket_start,
       CAST(sum(value) AS BIGINT) AS sum, min(value) AS min, max(value) AS max, count(*) AS count
FROM aged GROUP BY ALL
"""

SITE_BLACKOUT_REPORT_SQL = _OUTAGES_SQL + """
, served AS (SELECT sensor_id, site_id, min(received_at) AS first,
               CASE WHEN retired_at <= (SELECT until FROM as_of) THEN max(received_at) END AS last
             FROM readings JOIN sensors USING (sensor_id) GROUP BY sensor_id, site_id, retired_at),
points AS (SELECT site_id, unnest([outage_start, outage_end]) AS moment
           FROM outages JOIN sensors USING (sensor_id)
           UNION SELECT site_id, unnest([first, last]) FROM served),
states AS (
  SELECT p.site_id, p.moment,
    (SELECT count(*) FROM outages o JOIN served s USING (sensor_id)
     WHERE s.site_id = p.site_id AND outage_start <= p.moment AND (outage_end IS NULL OR outage_end > p.moment)) AS silent,
    (SELECT count(*) FROM served s
     WHERE s.site_id = p.site_id AND first <= p.moment AND (last IS NULL OR last > p.moment)) AS watched
  FROM points p WHERE p.moment IS NOT NULL),
marked AS (SELECT *, silent >= 2 AND 2 * silent >= watched AS dark, lead(moment) OVER w AS until
           FROM states WINDOW w AS (PARTITION BY site_id ORDER BY moment)),
runs AS (SELECT *, count(*) FILTER (NOT dark) OVER (PARTITION BY site_id ORDER BY moment) AS run FROM marked)
SELECT site_id, min(moment) AS dark_from,
       CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS dark_to, max(silent) AS silent
FROM runs WHERE dark GROUP BY site_id, run
"""

MISROUTED_RECOVERY_SQL = READINGS_SQL + r"""
, plain AS (SELECT sensor_id, regexp_replace(queue, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS name
            FROM sensors WHERE queue IS NOT NULL),
folded AS (SELECT translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ.', 'abcdefghijklmnopqrstuvwxyz/') AS name,
                  any_value(sensor_id) AS sensor_id
           FROM plain GROUP BY 1 HAVING count(*) = 1)
SELECT msg_id, queue, f.sensor_id, make_timestamp(ms * 1000)::TIMESTAMPTZ AS ts, v AS value, received_at
FROM routed r JOIN folded f
  ON f.name = translate(regexp_replace(r.queue, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ.', 'abcdefghijklmnopqrstuvwxyz/')
WHERE reason = 'unknown_queue'
"""

WINDOW_REVISION_SQL = READINGS_SQL + """
, closed AS (
  SELECT l.*, (SELECT min(r.received_at) FROM readings r
               WHERE r.sensor_id = l.sensor_id AND r.ts >= l.window_end) AS closed_at FROM lateness l),
published AS (
  SELECT sensor_id, window_start, is_late, msg_id, received_at AS valid_from,
    sum(value) OVER w AS sum, min(value) OVER w AS min, max(value) OVER w AS max, count(*) OVER w AS count
  FROM closed WHERE closed_at IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id, window_start ORDER BY is_late, received_at, msg_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), kept AS (
  SELECT p.* REPLACE (CASE WHEN p.is_late THEN p.valid_from ELSE c.closed_at END AS valid_from)
  FROM published p JOIN closed c USING (msg_id)
  QUALIFY p.is_late OR row_number() OVER (PARTITION BY p.sensor_id, p.window_start, p.is_late
                                          ORDER BY p.count DESC) = 1)
SELECT sensor_id, window_start, row_number() OVER v AS version, valid_from, lead(valid_from) OVER v AS valid_to,
       CAST(sum AS BIGINT) AS sum, min, max, count, CAST(sum AS DOUBLE) / count AS avg
FROM kept WINDOW v AS (PARTITION BY sensor_id, window_start ORDER BY count)
"""
