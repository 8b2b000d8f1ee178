"""Properties of lateness and running statistics on random small inputs.

Lateness is compared with its literal definition - a running maximum of
event time over each sensor's arrivals - computed by a plain loop.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import lateness, stats

UTC = dt.timezone.utc
EPOCH = dt.datetime(2026, 3, 1, tzinfo=UTC)
WINDOW_MS = 10_000

reading = st.tuples(
    st.integers(1, 3),  # sensor
    st.integers(-30, 120),  # event time, seconds from the epoch above
    st.integers(-5, 5),  # value
    st.integers(0, 40),  # arrival, seconds (ties are broken by msg_id)
)


def _frame(spark, rows, copies=()):
    data = []
    for i, (s, t, v, a) in enumerate(rows):
        data.append((i, s, EPOCH + dt.timedelta(seconds=t), v, EPOCH + dt.timedelta(seconds=a)))
    data += [data[i % len(data)] for i in copies] if data else []
    return spark.createDataFrame(
        data, "msg_id BIGINT, sensor_id BIGINT, ts TIMESTAMP, value INT, received_at TIMESTAMP"
    )


def _brute(rows):
    late, seen_max = {}, {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][3], i))
    for i in order:
        s, t, _, _ = rows[i]
        t_ms = t * 1000
        start = t_ms - (t_ms % WINDOW_MS)
        prev = seen_max.get(s)
        late[i] = prev is not None and start + WINDOW_MS <= prev
        seen_max[s] = t_ms if prev is None else max(prev, t_ms)
    return late


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=25), st.lists(st.integers(0, 24), max_size=4))
def test_lateness_and_running_rows(spark, rows, copies):
    df = _frame(spark, rows, copies)
    classified = lateness.classify_lateness(df, WINDOW_MS, deduplicate=True, salt_buckets=3).cache()
    got = {r["msg_id"]: r["is_late"] for r in classified.select("msg_id", "is_late").collect()}
    assert got == _brute(rows)

    ws = {(r["sensor_id"], r["window_start"]): (r["sum"], r["count"]) for r in stats.window_stats(classified).collect()}
    last = {}
    for r in stats.running_window_stats(classified, block_ms=3000).collect():
        key = (r["sensor_id"], r["window_start"])
        if key not in last or r["count"] > last[key][1]:
            last[key] = (r["sum"], r["count"])
    assert last == ws

    progress = lateness.watermark_progress(_frame(spark, rows), block_ms=4000)
    wm = {
        r["msg_id"]: r["ms"]
        for r in progress.select("msg_id", F.unix_millis("max_seen_before").alias("ms")).collect()
    }
    order = sorted(range(len(rows)), key=lambda i: (rows[i][3], i))
    best = {}
    for i in order:
        s, t = rows[i][0], rows[i][1]
        want = best.get(s)
        have = wm[i]
        base_ms = int(EPOCH.timestamp() * 1000)
        assert (have is None and want is None) or have == base_ms + want * 1000
        best[s] = t if want is None else max(want, t)
    classified.unpersist()


def test_repartitioning_changes_nothing(spark):
    from eventide.operators import ingest
    from eventide.sources.tables import read_table
    from tests.conftest import data_dir

    root = data_dir("odd")
    messages = read_table(spark, root, "queue_messages")
    sensors = read_table(spark, root, "sensors")

    def answer(msgs, salts):
        c = lateness.classify_lateness(
            ingest.routed_readings(msgs, sensors), deduplicate=True, salt_buckets=salts
        )
        return sorted(map(repr, stats.window_stats(c).collect()))

    base = answer(messages, 16)
    assert answer(messages.repartition(7), 16) == base
    assert answer(messages.repartition(3, "queue"), 5) == base


def test_repeated_window_table_is_not_broadcast(spark):
    readings = spark.range(1000).selectExpr(
        "id as msg_id", "id % 7 as sensor_id", "timestamp_seconds(id * 600) as ts",
        "cast(id as int) as value", "timestamp_seconds(id * 600 + 5) as received_at",
    )
    marked = lateness.classify_lateness(readings)
    assert len(marked.collect()) == 1000
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
