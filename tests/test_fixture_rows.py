"""Hand-built readings with known answers: decoding, lateness and statistics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import ingest, lateness, stats
from eventide.operators.stats import merge_partial_stats

UTC = dt.timezone.utc
QUEUE = "site1/test/one"


def _messages(spark, rows):
    """Rows of (msg_id, payload bytes, received_at) on one registered queue."""
    data = [(m, QUEUE, at, False, 4, p, None) for m, p, at in rows]
    return spark.createDataFrame(
        data,
        "msg_id BIGINT, queue STRING, received_at TIMESTAMP, redelivered BOOLEAN, "
        "priority INT, payload BINARY, props STRING",
    )


def _sensors(spark):
    return spark.createDataFrame(
        [(7, QUEUE, "queue", 1, "temperature", "dC", None, 60, None, None,
          dt.datetime(2020, 1, 1, tzinfo=UTC), None)],
        "sensor_id BIGINT, queue STRING, transport STRING, site_id INT, kind STRING, unit STRING, "
        "label STRING, interval_s INT, value_lo INT, value_hi INT, installed_at TIMESTAMP, "
        "retired_at TIMESTAMP",
    )


# Payloads made up for the test, valid and malformed.
PAYLOADS = [
    (b"42 1000", (42, 1000)),
    (b"1000 42", (1000, 42)),
    (b"42 1000 x", (42, 1000)),
    (b"42 1000 ", (42, 1000)),
    (b"+7 +1000", (7, 1000)),
    (b"-7 -1", (-7, -1)),
    (b"007 1000", (7, 1000)),
    (b"", "no_payload"),
    (None, "no_payload"),
    (b"\xff\xfe 12", "not_utf8"),
    (b"42", "bad_format"),
    (b" 42 1000", "bad_format"),
    (b"42  1000", "bad_format"),
    (b"42\t1000", "bad_format"),
    (b"42 1000\n", "bad_format"),
    (b"42 1000\r\n", "bad_format"),
    (b"4.2 1000", "bad_format"),
    ("٣ 1000".encode(), "bad_format"),
    (b'{"v": 1}', "bad_format"),
    (b"2147483648 1000", "value_range"),
    (b"-2147483649 1000", "value_range"),
    (b"42 9223372036854775808", "time_range"),
    (b"42 253402300800000", "time_range"),
    (b"2147483647 -62135596800000", (2147483647, -62135596800000)),
]


def test_decoding_cases(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    msgs = _messages(spark, [(i, p, at) for i, (p, _) in enumerate(PAYLOADS)])
    got = {
        r["msg_id"]: r
        for r in ingest.classify_messages(msgs, _sensors(spark))
        .select("msg_id", "reason", "value", F.unix_millis("ts").alias("ms"))
        .collect()
    }
    for i, (_, want) in enumerate(PAYLOADS):
        row = got[i]
        if isinstance(want, str):
            assert row["reason"] == want, (i, row)
        else:
            assert row["reason"] is None, (i, row)
            assert row["value"] == want[0]
            assert row["ms"] == want[1]


def _twelve(spark):
    """Twelve readings on 2024-01-01 with disorder, late rows and a repeat."""
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    ms = lambda h, m=0, s=0, f=0: int((base + dt.timedelta(hours=h, minutes=m, seconds=s, milliseconds=f)).timestamp() * 1000)
    events = [
        (1, ms(0), 10), (2, ms(3), 30), (3, ms(1), 20), (4, ms(5, 59, 59, 999), 0),
        (5, ms(2), 40), (6, ms(6), 99), (7, ms(5, 45), 50), (8, ms(6), 1),
        (9, ms(18), 7), (10, ms(13), 5), (11, ms(5, 45), 60), (12, ms(24), 8),
    ]
    arrive = dt.datetime(2024, 2, 1, tzinfo=UTC)
    rows = [(i, f"{v} {t}".encode(), arrive + dt.timedelta(seconds=i)) for i, t, v in events]
    rows.append((5, b"40 %d" % ms(2), arrive + dt.timedelta(seconds=5)))  # a landed copy
    return lateness.classify_lateness(ingest.readings(_messages(spark, rows), _sensors(spark)))


def test_late_set_and_window_stats(spark):
    c = _twelve(spark)
    late = sorted(r["msg_id"] for r in c.where("is_late").collect())
    assert late == [7, 10, 11]
    ws = {
        r["window_start"].astimezone(UTC).hour + 24 * (r["window_start"].astimezone(UTC).day - 1): r
        for r in stats.window_stats(c).collect()
    }
    assert (ws[0]["sum"], ws[0]["min"], ws[0]["max"], ws[0]["count"], ws[0]["avg"]) == (100, 0, 40, 5, 20.0)
    assert (ws[6]["sum"], ws[6]["count"], ws[6]["avg"]) == (100, 2, 50.0)
    assert (ws[18]["sum"], ws[24]["sum"]) == (7, 8)
    assert 12 not in ws


def test_running_rows_end_in_window_stats(spark):
    c = _twelve(spark)
    run = {r["msg_id"]: r for r in stats.running_window_stats(c, block_ms=2000).collect()}
    assert (run[4]["sum"], run[4]["min"], run[4]["max"], run[4]["avg"]) == (60, 0, 30, 15.0)
    assert (run[5]["sum"], run[5]["count"]) == (100, 5)
    assert (run[8]["sum"], run[8]["min"], run[8]["avg"]) == (100, 1, 50.0)
    assert set(run) == {1, 2, 3, 4, 5, 6, 8, 9, 12}


def test_label_daily_buckets_and_merge(spark):
    c = _twelve(spark)
    inc = {r["count"]: r for r in stats.incremental_window_stats(c).collect()}
    assert inc[5]["label_ts"].astimezone(UTC).hour == 2
    daily = {str(r["day"]): r for r in stats.daily_stats(c).collect()}
    assert (daily["2024-01-01"]["sum"], daily["2024-01-01"]["avg"]) == (207, 25.875)
    buckets = {}
    for r in stats.value_buckets(c).collect():
        buckets[r["bucket"]] = buckets.get(r["bucket"], 0) + r["value"]
    assert buckets == {0: 128, 1: 6, 2: 90, 3: 106}
    ws = stats.window_stats(c)
    halves = [ws.where(F.col("sum") > 50), ws.where(F.col("sum") <= 50)]
    merged = merge_partial_stats(halves[0].unionByName(halves[1]), ["sensor_id", "window_start"])
    assert sorted(merged.select("sum").collect()) == sorted(ws.select("sum").collect())


def test_records_text(spark):
    c = _twelve(spark)
    rec = {r["msg_id"]: r["text"] for r in lateness.late_records(c).collect()}
    assert rec[10] == "1704114000000 : 5"
    text = {r["window_start"].astimezone(UTC).hour: r["text"] for r in stats.daily_records(stats.window_stats(c)).collect() if r["day"] == "2024-01-01"}
    assert text[0] == "2024-01-01 : 100 0 40 20.0"


@pytest.mark.parametrize("value,bucket", [(7, 3), (-7, -3), (-8, 0), (2147483647, 3), (-2147483648, 0)])
def test_bucket_sign(spark, value, bucket):
    df = spark.createDataFrame([(value,)], "value INT")
    assert df.select(stats.value_bucket(F.col("value"))).first()[0] == bucket


def test_fast_validity_agrees_with_reasons(spark):
    from eventide.functions.payload import decode_columns, reading_columns

    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "payload BINARY")
    slow = decode_columns(F.col("payload"))
    fast = reading_columns(F.col("payload"))
    rows = df.select(
        slow["reason"].isNull().alias("ok"),
        fast["valid"].alias("valid"),
        slow["value"].eqNullSafe(F.when(fast["valid"], fast["value"])).alias("same_value"),
        F.unix_millis(slow["ts"]).eqNullSafe(F.when(fast["valid"], F.unix_millis(fast["ts"]))).alias("same_ts"),
    ).collect()
    for (payload, _), r in zip(PAYLOADS, rows):
        assert r["ok"] == r["valid"] and r["same_value"] and r["same_ts"], payload
