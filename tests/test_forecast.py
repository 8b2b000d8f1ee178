"""The window forecast against a direct computation on hand-built windows."""

from __future__ import annotations

import datetime as dt

from eventide.operators.forecast import window_avg_forecast

UTC = dt.timezone.utc


def test_forecast_matches_direct_rule(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    step = dt.timedelta(hours=6)
    # Window statistics made up for the test: (sum, count) per window.
    history = {1: [(10, 2), (40, 4), (9, 3), (100, 10), (7, 1)], 2: [(5, 5)]}
    rows = []
    for sensor, wins in history.items():
        for i, (s, c) in enumerate(wins):
            rows.append((sensor, start + i * step, s, 0, 0, c, s / c))
    df = spark.createDataFrame(
        rows, "sensor_id BIGINT, window_start TIMESTAMP, sum BIGINT, min INT, max INT, count BIGINT, avg DOUBLE"
    )
    got = {r["sensor_id"]: r for r in window_avg_forecast(df, lookback=3).collect()}

    def rule(wins, upto):
        part = wins[max(0, upto - 2): upto + 1]
        return sum(s for s, _ in part) / sum(c for _, c in part)

    wins = history[1]
    assert abs(got[1]["forecast_avg"] - rule(wins, 4)) < 1e-12
    errs = [abs(rule(wins, i) - wins[i + 1][0] / wins[i + 1][1]) for i in range(len(wins) - 1)]
    assert abs(got[1]["backtest_mae"] - sum(errs) / len(errs)) < 1e-12
    assert got[1]["history_windows"] == 5
    assert got[1]["target_window_start"].astimezone(UTC) == start + 5 * step
    assert got[2]["forecast_avg"] == 1.0 and got[2]["backtest_mae"] is None
