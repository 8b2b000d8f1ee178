"""Text formats at their edges: before 1970, year 0001 and Java double text."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.timecols import floor_to_window, iso_utc_millis, java_double_string, utc_day


def test_iso_time_text_and_windows_before_1970(spark):
    df = spark.createDataFrame([(-1,), (0,), (-62135596800000,), (1772323200042,)], "ms BIGINT")
    rows = df.select(
        "ms",
        iso_utc_millis(F.timestamp_millis("ms")).alias("iso"),
        F.unix_millis(floor_to_window(F.timestamp_millis("ms"))).alias("w"),
        F.date_format(utc_day(F.timestamp_millis("ms")), "yyyy-MM-dd").alias("day"),
    ).collect()
    got = {r["ms"]: (r["iso"], r["w"], r["day"]) for r in rows}
    assert got[-1] == ("1969-12-31T23:59:59.999Z", -21600000, "1969-12-31")
    assert got[0] == ("1970-01-01T00:00:00.000Z", 0, "1970-01-01")
    assert got[-62135596800000][0] == "0001-01-01T00:00:00.000Z"
    assert got[1772323200042] == ("2026-03-01T00:00:00.042Z", 1772323200000, "2026-03-01")


def test_java_double_text(spark):
    values = [20.0, 25.875, 1e7, 2147483647.0, 0.0005, -3.25, 9999999.5]
    want = ["20.0", "25.875", "1.0E7", "2.147483647E9", "5.0E-4", "-3.25", "9999999.5"]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    assert [r[0] for r in df.select(java_double_string(F.col("x"))).collect()] == want
