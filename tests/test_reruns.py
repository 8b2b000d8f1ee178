"""Running a job again over the same input leaves the same tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.plans import core, jobs
from eventide.sources.sinks import read_latest
from tests.conftest import data_dir, rows_of_spark


def _same(a, b):
    ra, rb = sorted(rows_of_spark(a), key=repr), sorted(rows_of_spark(b), key=repr)
    assert ra == rb


def test_history_replay_twice(spark, scratch_dir):
    root = data_dir("odd")
    first = rows_of_spark(jobs.history_replay_job(spark, root, out_dir=scratch_dir))
    late_schema = "sensor_id BIGINT, time TIMESTAMP, value INT"
    late_first = rows_of_spark(read_latest(spark, os.path.join(scratch_dir, "late"), late_schema))
    second = jobs.history_replay_job(spark, root, out_dir=scratch_dir)
    assert sorted(first, key=repr) == sorted(rows_of_spark(second), key=repr)
    late_second = rows_of_spark(read_latest(spark, os.path.join(scratch_dir, "late"), late_schema))
    assert sorted(late_first, key=repr) == sorted(late_second, key=repr)


def test_statistics_upsert_twice_changes_nothing(spark, scratch_dir):
    root = data_dir("odd")
    first = jobs.statistics_upsert(spark, root, out_dir=scratch_dir).cache()
    first.count()  # the next run puts a new version in the place of this one
    second = jobs.statistics_upsert(spark, root, out_dir=scratch_dir)
    _same(first, second)
    # Stored rows that no new row touches keep their stored written_at.
    keys = ["sensor_id", "window_start"]
    stored = spark.read.parquet(os.path.join(root, "stored_stats.parquet")).dropDuplicates(keys)
    untouched = stored.join(core.window_stats(spark, root).select(*keys), keys, "left_anti")
    compared = untouched.join(first.select(*keys, F.col("written_at").alias("after")), keys)
    assert compared.count() == untouched.count() > 0
    assert compared.where(F.col("written_at") != F.col("after")).count() == 0


def test_late_upsert_twice_changes_nothing(spark, scratch_dir):
    root = data_dir("odd")
    first = jobs.late_upsert(spark, root, out_dir=scratch_dir).cache()
    first.count()  # the next run puts a new version in the place of this one
    second = jobs.late_upsert(spark, root, out_dir=scratch_dir)
    _same(first, second)
    versions = read_latest(spark, os.path.join(scratch_dir, "late"), jobs.LATE_SCHEMA)
    assert versions is not None


def test_daily_rollup_twice(spark, scratch_dir):
    root = data_dir("odd")
    first = rows_of_spark(jobs.daily_rollup_job(spark, root, out_dir=scratch_dir))
    second = rows_of_spark(jobs.daily_rollup_job(spark, root, out_dir=scratch_dir))
    assert sorted(first, key=repr) == sorted(second, key=repr)


def test_a_plain_read_sees_each_reading_once_after_two_runs(spark, scratch_dir):
    root = data_dir("sf0.001")
    jobs.message_ingest_job(spark, root, out_dir=scratch_dir)
    second = jobs.message_ingest_job(spark, root, out_dir=scratch_dir)
    for table in ("readings", "rejects"):
        plain = spark.read.parquet(os.path.join(scratch_dir, table))
        assert plain.count() == plain.select("msg_id").distinct().count() > 0
    assert second.count() == spark.read.parquet(os.path.join(scratch_dir, "readings")).count()
