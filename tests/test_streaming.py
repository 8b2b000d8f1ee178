"""Streams cut into several micro-batches, with a restart, equal the batch answers."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from eventide.operators import lateness, stats
from eventide.plans.core import readings_of
from eventide.plans.jobs import LATE_TEXT_SQL, READINGS_TEXT_SQL
from eventide.sources.tables import SCHEMAS, read_table, stream_table, table_path
from eventide.streaming import alerts, sensor_state
from eventide.streaming import jobs as sj
from tests.conftest import assert_same_rows, data_dir, duck


def _land(src: str, name: str, order: list[str], parts: int) -> list[str]:
    """Cut table ``name`` into ``parts`` files in ``order`` (none: as stored), oldest first."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    if order:
        table = table.sort_by([(c, "ascending") for c in order])
    step = -(-table.num_rows // parts)
    folder = tempfile.mkdtemp(prefix="eventide-land-")
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        files.append(path)
    return files


def _stage(files: list[str], upto: int, landing: str) -> None:
    for f in files[:upto]:
        target = os.path.join(landing, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)
            st = os.stat(f)
            os.utime(target, (st.st_mtime, st.st_mtime))


@pytest.fixture(scope="module")
def streamed(spark):
    """Messages in stored order, so that micro-batches overlap in their arrival times."""
    src = data_dir("odd")
    files = _land(src, "queue_messages", [], 6)
    landing = tempfile.mkdtemp(prefix="eventide-landing-")
    work = tempfile.mkdtemp(prefix="eventide-stream-")
    out, ckpt = os.path.join(work, "tables"), os.path.join(work, "checkpoint")
    sensors = read_table(spark, src, "sensors")
    # First run sees half the files, then stops; the restart picks up the rest.
    _stage(files, 3, landing)
    sj.start_sensor_stream(spark, landing, sensors, out, ckpt, max_files_per_trigger=1, part_days=30).awaitTermination()
    _stage(files, 6, landing)
    sj.start_sensor_stream(spark, landing, sensors, out, ckpt, max_files_per_trigger=2, part_days=30).awaitTermination()
    return src, out


def test_stream_statistics(spark, streamed):
    src, out = streamed
    assert_same_rows(sj.statistics_table(spark, out), duck(src), sj.STREAM_STATISTICS_SQL)


def test_stream_late_table(spark, streamed):
    src, out = streamed
    assert_same_rows(sj.late_table(spark, out), duck(src), sj.STREAM_LATE_TABLE_SQL)


def test_stream_daily(spark, streamed):
    src, out = streamed
    assert_same_rows(sj.daily_table(spark, out), duck(src), sj.STREAM_DAILY_STATS_SQL)


def test_stream_running_rows(spark, streamed):
    src, out = streamed
    assert_same_rows(sj.running_rows(spark, out), duck(src), sj.STREAM_RUNNING_STATS_SQL)


def test_stream_ingest_exactly_once(spark):
    from eventide.plans.core import MESSAGE_READINGS_SQL

    src = data_dir("odd")
    files = _land(src, "queue_messages", ["received_at", "msg_id"], 4)
    landing = tempfile.mkdtemp(prefix="eventide-landing-")
    work = tempfile.mkdtemp(prefix="eventide-ingest-")
    out, ckpt = os.path.join(work, "tables"), os.path.join(work, "checkpoint")
    sensors = read_table(spark, src, "sensors")
    _stage(files, 2, landing)
    sj.start_message_ingest(spark, landing, sensors, out, ckpt, 1).awaitTermination()
    _stage(files, 4, landing)
    sj.start_message_ingest(spark, landing, sensors, out, ckpt, 1).awaitTermination()
    assert_same_rows(sj.ingested_readings(spark, out), duck(src), MESSAGE_READINGS_SQL)


def test_stream_partial_merge(spark):
    from eventide.plans.fleet import GATEWAY_WINDOW_STATS_SQL

    src = data_dir("odd")
    files = _land(src, "gateway_partials", ["shipped_at", "partial_id"], 4)
    landing = tempfile.mkdtemp(prefix="eventide-landing-")
    work = tempfile.mkdtemp(prefix="eventide-partials-")
    out, ckpt = os.path.join(work, "tables"), os.path.join(work, "checkpoint")
    # Stop after two shipments' files, restart for the rest.
    _stage(files, 2, landing)
    sj.start_partial_merge(spark, landing, out, ckpt, 1).awaitTermination()
    _stage(files, 4, landing)
    sj.start_partial_merge(spark, landing, out, ckpt, 1).awaitTermination()
    assert_same_rows(sj.merged_partials_table(spark, out), duck(src), GATEWAY_WINDOW_STATS_SQL)


def test_stream_ingest_monitor_counts_repeats_once(spark):
    src = data_dir("odd")
    files = _land(src, "queue_messages", ["received_at", "msg_id"], 4)
    landing = tempfile.mkdtemp(prefix="eventide-landing-")
    work = tempfile.mkdtemp(prefix="eventide-monitor-")
    out, ckpt = os.path.join(work, "tables"), os.path.join(work, "checkpoint")
    sensors = read_table(spark, src, "sensors")
    _stage(files, 2, landing)
    for q in sj.start_ingest_monitor(spark, landing, sensors, out, ckpt, 1):
        q.awaitTermination()
    _stage(files, 4, landing)
    for q in sj.start_ingest_monitor(spark, landing, sensors, out, ckpt, 1):
        q.awaitTermination()
    assert_same_rows(sj.ingest_monitor_table(spark, out), duck(src), sj.STREAM_INGEST_MONITOR_SQL)


def test_replayed_micro_batch_adds_nothing(spark):
    src = data_dir("odd")
    batch = read_table(spark, src, "queue_messages").dropDuplicates(["msg_id"])
    sensors = read_table(spark, src, "sensors")
    out = tempfile.mkdtemp(prefix="eventide-replay-")
    run = sj.SensorStreamBatch(spark, sensors, out, part_days=10)
    run(batch, 0)
    once = sorted(map(repr, sj.statistics_table(spark, out).collect()))
    late_once = sorted(map(repr, sj.late_table(spark, out).collect()))
    # The same micro-batch executed again, as after a failure before commit.
    run(batch, 0)
    assert sorted(map(repr, sj.statistics_table(spark, out).collect())) == once
    assert sorted(map(repr, sj.late_table(spark, out).collect())) == late_once
    assert sj.running_rows(spark, out).count() == sj.running_rows(spark, out).dropDuplicates(["msg_id"]).count()


def test_live_job_from_a_stream_with_hourly_windows_and_a_sink(spark):
    src, hour = data_dir("odd"), 3_600_000
    work = tempfile.mkdtemp(prefix="eventide-stream-")
    out = os.path.join(work, "tables")
    seen = []
    sj.start_sensor_stream(
        spark,
        stream_table(spark, table_path(src, "queue_messages"), "queue_messages"),
        read_table(spark, src, "sensors"),
        out,
        os.path.join(work, "checkpoint"),
        length_ms=hour,
        part_days=30,
        sink=lambda readings, batch_id: seen.append((batch_id, readings.count())),
    ).awaitTermination()
    readings = readings_of(spark, src)
    assert seen == [(0, readings.count())]
    closed = lateness.classify_lateness(readings, hour).where("window_closed")
    columns = ["sensor_id", "window_start", "sum", "min", "max", "avg"]
    want = stats.window_stats(closed).select(columns).collect()
    assert len(want) > 0
    assert sorted(sj.statistics_table(spark, out).collect()) == sorted(want)


def test_text_logs_hold_each_reading_once(spark, streamed):
    """Plain reads of the log folders, after five micro-batches and a restart."""
    src, out = streamed
    con = duck(src)
    for name, sql in (("readings_text", READINGS_TEXT_SQL), ("late_text", LATE_TEXT_SQL)):
        lines = sorted(r.value for r in spark.read.text(os.path.join(out, name)).select("value").collect())
        assert lines == sorted(r[0] for r in con.sql(f"SELECT line FROM ({sql})").fetchall())


@pytest.mark.parametrize("parts", [1, 4])
def test_alerts_and_state_however_arrivals_are_cut(spark, parts):
    src = data_dir("sf0.001")
    files = _land(src, "queue_messages", [], parts)
    files = files[::-1]  # later parts arrive first
    for k, path in enumerate(files):
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))
    landing, work = tempfile.mkdtemp(prefix="eventide-landing-"), tempfile.mkdtemp(prefix="eventide-live-")
    sensors, seen = read_table(spark, src, "sensors"), {}

    def write(changes, batch_id):
        for r in changes.collect():
            key = (r["sensor_id"], r["opened"])
            if r["change"] == "withdrawn":
                del seen[key]
            else:
                assert (r["change"] == "opened") <= (key not in seen)
                seen[key] = tuple(r)[:-1]

    for upto in sorted({parts // 2, parts} - {0}):
        _stage(files, upto, landing)
        alerts.start_alerts(
            spark, landing, sensors, os.path.join(work, "tables"), os.path.join(work, "a"),
            writer=write, part_days=60, max_files_per_trigger=1,
        ).awaitTermination()
        sensor_state.start_sensor_state(
            spark, landing, sensors, os.path.join(work, "state"), os.path.join(work, "s"),
            max_files_per_trigger=1,
        ).awaitTermination()
    got = alerts.alerts_table(spark, os.path.join(work, "tables"))
    assert_same_rows(got, duck(src), alerts.LIVE_ALERT_SQL)
    assert sorted(seen.values(), key=repr) == sorted(map(tuple, got.collect()), key=repr)
    state = sensor_state.sensor_state(spark, os.path.join(work, "state"))
    assert_same_rows(state, duck(src), sensor_state.LIVE_SENSOR_STATE_SQL)
    assert spark.read.parquet(os.path.join(work, "state")).count() == state.count()


def test_alert_runs_by_hand(spark):
    """Sensor 1 may send 0 to 9; sensor 2 has no upper bound."""
    hour = lambda h: datetime.datetime(2026, 3, 1, h)
    windows = [(1, 0, 0, 9), (1, 1, -1, 5), (1, 4, 2, 12), (1, 5, 3, 3), (1, 6, 0, 10), (2, 0, 1, 99), (2, 1, -5, 1)]
    table = spark.createDataFrame(
        [(s, hour(h), lo, hi) for s, h, lo, hi in windows], "sensor_id bigint, window_start timestamp, min int, max int"
    )
    sensors = spark.createDataFrame([(1, 0, 9), (2, 0, None)], "sensor_id bigint, value_lo int, value_hi int")
    got = alerts.find_alerts(table, sensors).orderBy("sensor_id", "opened").collect()
    assert [tuple(r) for r in got] == [
        (1, hour(1), hour(4), hour(5), 2, -1, 12), (1, hour(6), hour(6), None, 1, 0, 10),
        (2, hour(1), hour(1), None, 1, -5, 1),
    ]


def test_streams_shuffle_only_the_columns_they_use(spark):
    at = datetime.datetime(2026, 3, 1)
    messages = spark.createDataFrame(
        [(i, "q", at, False, 4, bytearray(b"5 1772323200000"), "{}") for i in (1, 2, 2)], SCHEMAS["queue_messages"]
    )
    once = sj._new_messages(messages)
    assert once.columns == ["msg_id", "queue", "received_at", "payload"]
    assert sorted(r["msg_id"] for r in once.collect()) == [1, 2]
