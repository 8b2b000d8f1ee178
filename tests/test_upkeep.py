"""Upkeep reports and jobs against DuckDB statements and rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import upkeep as ops
from eventide.plans import series, upkeep
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

REPORTS = ["outage_report", "sensor_availability_daily", "firmware_quality_report", "repair_effect_report",
           "site_blackout_report"]
JOBS = {
    "clock_repair_job": (upkeep, upkeep.CLOCK_REPAIR_SQL, "statistics"),
    "retention_rollup_job": (upkeep, upkeep.RETENTION_ROLLUP_SQL, "rollup"),
    "misrouted_recovery_job": (upkeep, upkeep.MISROUTED_RECOVERY_SQL, "recovered"),
    "window_revision_job": (upkeep, upkeep.WINDOW_REVISION_SQL, "revisions"),
    "regular_series_job": (series, series.REGULAR_SERIES_SQL, "series"),
    "site_energy_job": (series, series.SITE_ENERGY_SQL, "energy"),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_duckdb(spark, name):
    root = data_dir("odd")
    got = getattr(upkeep, name)(spark, root)
    assert_same_rows(got, duck(root), getattr(upkeep, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb_also_when_run_again(spark, scratch_dir, name):
    root = data_dir("odd")
    module, sql, table = JOBS[name]
    getattr(module, name)(spark, root, scratch_dir)
    got = getattr(module, name)(spark, root, scratch_dir)
    assert_same_rows(got, duck(root), sql)
    assert spark.read.parquet(f"{scratch_dir}/{table}").count() == got.count()


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(rows_of_spark(df), key=repr)


def test_outages_by_hand(spark):
    readings = spark.createDataFrame(
        [(1, at(1)), (1, at(1, 12)), (1, at(2, 0, 1)), (1, at(2, 0, 1)), (2, at(1)), (3, at(1))],
        "sensor_id bigint, received_at timestamp",
    )
    sensors = spark.createDataFrame(
        [(1, None), (2, at(2)), (3, at(9))], "sensor_id bigint, retired_at timestamp"
    )
    as_of = spark.createDataFrame([(at(2, 12, 1),)], "as_of timestamp")
    tickets = spark.createDataFrame(
        [(7, 3, at(2), None, "offline"), (6, 3, at(2), at(2, 1), None), (5, 3, at(3), None, "clock"),
         (4, None, at(1), None, "stuck"), (8, 1, at(1), at(1, 11), "drift")],
        "ticket_id bigint, sensor_id bigint, opened_at timestamp, closed_at timestamp, fault string",
    )
    got = ops.covering_tickets(ops.outages(readings, sensors, as_of), tickets)
    # Exactly twelve hours are no outage, and sensor 2 had been retired.
    assert [tuple(r) for r in got.select("sensor_id", "ticket_id", "fault").orderBy("sensor_id").collect()] == [
        (1, None, None), (3, 6, None),
    ]


def test_clocks_by_hand(spark):
    ms = lambda t: int(t.timestamp() * 1000)
    late = dt.timedelta(hours=3, minutes=8)
    sent = [(1, 1, at(5, h) + late, h, at(5, h)) for h in range(3)]  # three hours ahead
    seconds = dt.datetime.fromtimestamp(ms(at(5)) / 1e6, dt.timezone.utc)  # seconds, read as milliseconds
    sent += [(10, 2, seconds, 5, at(5)), (11, 2, at(5, 1), 6, at(5, 1)), (12, 2, at(1), 7, at(5, 2))]
    readings = spark.createDataFrame(
        sent, "msg_id bigint, sensor_id bigint, ts timestamp, value int, received_at timestamp"
    )
    fixed = ops.repair_clocks(readings)
    off = F.unix_seconds("ts") - F.unix_seconds("received_at")
    got = fixed.select("msg_id", off, "changed", "bad").orderBy("msg_id").collect()
    assert [tuple(r)[2:] for r in got] == [(True, False)] * 3 + [(True, False), (False, False), (False, True)]
    assert {r[1] for r in got[:3]} == {-7 * 60}  # 3:08 is nearest to 3:15
    assert [r[1] for r in got[3:5]] == [0, 0]


def test_rollup_ages_from_the_written_table_alone(spark, scratch_dir):
    """Ageing day by day ends where thinning all readings at once does."""
    root = data_dir("sf0.001")
    upkeep.retention_rollup_job(spark, root, scratch_dir).count()
    last = dt.date(2026, 4, 20)
    for day in (dt.date(2026, 4, 5), last):
        got = upkeep.age_rollup(spark, scratch_dir, day)
    readings = upkeep.readings_of(spark, root)
    assert rows(got) == rows(ops.thin_out(ops.as_summaries(readings), last))
    totals = got.agg(F.sum("sum"), F.sum("count")).head()
    assert tuple(totals) == tuple(readings.agg(F.sum("value"), F.count("*")).head())


def test_repairs_and_firmware_by_hand(spark):
    tickets = spark.createDataFrame(
        [(1, 1, at(5), at(6), "stuck"), (2, 1, at(5, 12), at(6), None), (3, 9, at(5), at(6), "drift"),
         (4, 1, at(5), None, "open")],
        "ticket_id bigint, sensor_id bigint, opened_at timestamp, closed_at timestamp, fault string",
    )
    readings = spark.createDataFrame(
        [(1, at(3), 10), (1, at(5), 20), (1, at(6), 30), (1, at(8), 40)],
        "sensor_id bigint, ts timestamp, value int",
    )
    got = ops.repair_effects(tickets, readings).orderBy("ticket_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, 1, "stuck", 1, 10, 10, 10.0, 1, 30, 30, 30.0),
        (2, 1, None, 1, 20, 20, 20.0, 1, 30, 30, 30.0),
        (3, 9, "drift", 0, None, None, None, 0, None, None, None),
    ]


def test_firmware_report_counts_times_beyond_any_timestamp_as_malformed(spark):
    # Payloads made up for this test: nanoseconds, and the ends of what 64 bits hold.
    sent = ["5 1772323200000", "5 1772323200000000000", f"5 {2**63 - 1}", f"5 {-2**63}", "5 -9223372036854775"]
    messages = spark.createDataFrame(
        [(i, "q", at(1), bytearray(text.encode()), '{"fw": "1.2"}') for i, text in enumerate(sent)],
        "msg_id bigint, queue string, received_at timestamp, payload binary, props string",
    )
    sensors = spark.createDataFrame([("q", 1)], "queue string, sensor_id bigint")
    assert [tuple(r) for r in ops.firmware_quality(messages, sensors).collect()] == [("1.2", 5, 1, 4, 1, 0, 0)]
