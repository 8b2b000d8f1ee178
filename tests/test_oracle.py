"""Each report against its DuckDB statement, on the small and the odd tables.

The DuckDB statements decide lateness with a plain per-sensor running
maximum, a different method from the Spark operators.
"""

from __future__ import annotations

import pytest

from eventide.plans import core, fleet, jobs, quality
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (core, "decode_readings"),
    (core, "payload_rejects"),
    (core, "message_readings"),
    (core, "late_split"),
    (core, "watermark_progress"),
    (core, "late_events"),
    (core, "late_records"),
    (core, "tumbling_windows"),
    (core, "closed_window_rows"),
    (core, "value_buckets"),
    (core, "window_stats"),
    (core, "running_window_stats"),
    (core, "incremental_window_stats"),
    (core, "daily_stats"),
    (core, "daily_records"),
    (core, "bucket_window_stats"),
    (core, "hourly_window_stats"),
    (core, "corrected_window_stats"),
    (core, "late_impact_by_window"),
    (core, "open_windows_at_end"),
    (core, "stored_stats_reconciliation"),
    (quality, "late_rate_by_sensor_day"),
    (quality, "late_delay_profile"),
    (quality, "duplicate_messages"),
    (quality, "unknown_queue_messages"),
    (quality, "clock_skew_by_sensor"),
    (quality, "reporting_interval_stats"),
    (quality, "queue_daily_volume"),
    (quality, "out_of_range_readings"),
    (quality, "retired_sensor_messages"),
    (quality, "sensor_freshness"),
    (quality, "window_gaps"),
    (quality, "stuck_sensor_detection"),
    (fleet, "site_window_stats"),
    (fleet, "kind_window_stats"),
    (fleet, "site_daily_stats_local"),
    (fleet, "ticket_window_stats"),
    (fleet, "site_top_sensors_daily"),
    (fleet, "window_zscore_alerts"),
    (fleet, "merge_partial_stats"),
    (fleet, "partial_rejects"),
    (fleet, "gateway_window_stats"),
    (fleet, "combined_window_stats"),
]

JOB_CASES = [
    ("message_ingest_job", core.MESSAGE_READINGS_SQL),
    ("history_replay_job", jobs.HISTORY_REPLAY_STATISTICS_SQL),
    ("daily_rollup_job", jobs.DAILY_ROLLUP_SQL),
    ("gateway_partial_merge_job", fleet.GATEWAY_WINDOW_STATS_SQL),
    ("statistics_upsert", jobs.STATISTICS_UPSERT_SQL),
    ("late_upsert", jobs.LATE_UPSERT_SQL),
    ("late_text", jobs.LATE_TEXT_SQL),
    ("readings_text", jobs.READINGS_TEXT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_duckdb(spark, folder, module, name):
    df = getattr(module, name)(spark, folder)
    assert_same_rows(df, duck(folder), getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[n for n, _ in JOB_CASES])
def test_job_matches_duckdb(spark, folder, scratch_dir, name, sql):
    df = getattr(jobs, name)(spark, folder, out_dir=scratch_dir)
    if "written_at" in df.columns:
        df = df.drop("written_at")
    assert_same_rows(df, duck(folder), sql)
