"""Physical plans stay on the JVM, prune columns and never funnel into one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventide.plans import core, fleet, quality
from tests.conftest import data_dir

QUERIES = [
    (core, "window_stats"),
    (core, "late_split"),
    (core, "running_window_stats"),
    (core, "watermark_progress"),
    (core, "daily_stats"),
    (quality, "clock_skew_by_sensor"),
    (quality, "stuck_sensor_detection"),
    (quality, "window_gaps"),
    (fleet, "site_window_stats"),
    (fleet, "combined_window_stats"),
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_plan_shape(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan
    # Message scans read only what decoding and routing need.
    for line in plan.splitlines():
        if line.startswith("ReadSchema:") and "payload" in line:
            assert "props" not in line and "priority" not in line and "redelivered" not in line
