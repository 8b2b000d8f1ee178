"""Approximate summaries stay within their allowed error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eventide.functions.timecols import utc_day
from eventide.plans import core, fleet
from tests.conftest import data_dir


def _rank_ok(readings, keys, value_col, result, picks):
    """Every picked value's rank interval in its group meets q*n +- 0.01*n."""
    joined = readings.join(result, keys)
    checks = []
    for name, q in picks.items():
        agg = joined.groupBy(*keys).agg(
            F.first("n").alias("n"),
            F.count(F.when(F.col(value_col) < F.col(name), 1)).alias("below"),
            F.count(F.when(F.col(value_col) <= F.col(name), 1)).alias("upto"),
        )
        for r in agg.collect():
            n = r["n"]
            # The band q*n +- 0.01*n, widened to whole positions so that the
            # exact quantile (position ceil(q*n)) always passes.
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            # Positions below+1 .. upto hold the picked value; one of them
            # must lie within the band.
            ok = r["below"] + 1 <= hi and r["upto"] >= lo
            checks.append((ok, name, n, r["below"], r["upto"]))
    bad = [c for c in checks if not c[0]]
    assert checks and not bad, bad[:5]


def test_value_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    readings = core.readings_of(spark, root).withColumn("day", utc_day(F.col("ts")))
    result = fleet.approx_value_quantiles(spark, root)
    counts = readings.groupBy("sensor_id", "day").count()
    assert result.join(counts, ["sensor_id", "day"]).where(F.col("n") != F.col("count")).count() == 0
    _rank_ok(readings, ["sensor_id", "day"], "value", result, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def test_arrival_lag_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    readings = core.readings_of(spark, root).withColumn(
        "lag_ms", F.unix_millis("received_at") - F.unix_millis("ts")
    )
    result = fleet.approx_arrival_lag_quantiles(spark, root)
    _rank_ok(readings, ["sensor_id"], "lag_ms", result, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})


def test_distinct_values_within_five_percent(spark):
    root = data_dir("sf0.01")
    readings = core.readings_of(spark, root).withColumn("day", utc_day(F.col("ts")))
    exact = readings.groupBy("sensor_id", "day").agg(F.count_distinct("value").alias("exact"))
    result = fleet.approx_distinct_values(spark, root).join(exact, ["sensor_id", "day"])
    bad = result.where(
        (F.abs(F.col("distinct_values") - F.col("exact")) > 0.05 * F.col("exact"))
        | (F.col("distinct_values") > F.col("n"))
    )
    assert result.count() > 0 and bad.count() == 0


def test_few_distinct_values_are_exact(spark):
    from eventide.operators.approx import distinct_values

    rows = [(1, "2026-03-02 10:00:00", v) for v in (46, 174, *range(1000, 1008), 46)]
    readings = spark.createDataFrame(rows, "sensor_id long, ts string, value int")
    found = distinct_values(readings.withColumn("ts", readings.ts.cast("timestamp"))).collect()
    assert [(r["n"], r["distinct_values"]) for r in found] == [(11, 10)]
