"""Fault features on hand-built readings, and held-out accuracy on real tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from eventide.plans import fleet
from eventide.sources.tables import read_table
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_held_out_accuracy_beats_majority_class(spark):
    out = fleet.fault_classifier(spark, data_dir("sf0.1")).cache()
    tickets = read_table(spark, data_dir("sf0.1"), "maintenance_log")
    assert out.count() == tickets.where("sensor_id is not null").select("ticket_id").distinct().count()
    train = out.where(~F.col("held_out"))
    test = out.where(F.col("held_out"))
    majority = train.groupBy("fault").count().orderBy(F.desc("count"), "fault").first()["fault"]
    n = test.count()
    assert n > 0
    accuracy = test.where(F.col("fault") == F.col("predicted")).count() / n
    baseline = test.where(F.col("fault") == majority).count() / n
    assert accuracy > baseline, (accuracy, baseline)
