"""k-means by group against a plain Lloyd's loop with the same seeds."""

from __future__ import annotations

import math
import random

import pytest

from eventide.operators.clusters import kmeans_by_group


def _lloyd(points, k, iterations=20):
    """Plain k-means for one group, seeded like the Spark version."""
    order = sorted(points, key=lambda p: (sum(p[1]), p[0]))
    n = len(order)
    kk = min(k, n)
    cents = [list(order[math.floor((c + 0.5) * n / kk)][1]) for c in range(kk)]
    for _ in range(iterations):
        assign = {}
        for pid, f in points:
            d = [(sum((a - b) ** 2 for a, b in zip(f, c)), i) for i, c in enumerate(cents)]
            assign[pid] = min(d)[1]
        new = []
        for i, c in enumerate(cents):
            members = [f for pid, f in points if assign[pid] == i]
            new.append([sum(x) / len(members) for x in zip(*members)] if members else c)
        if new == cents:
            break
        cents = new
    return assign


def test_kmeans_matches_lloyd(spark):
    rng = random.Random(11)
    rows = []
    for g in ("a", "b"):
        for i in range(30):
            centre = [0, 0] if i % 3 == 0 else ([10, 10] if i % 3 == 1 else [0, 20])
            rows.append((f"{g}{i}", g, centre[0] + rng.random(), centre[1] + rng.random()))
    rows.append(("c0", "c", 1.0, 1.0))
    df = spark.createDataFrame(rows, "id STRING, grp STRING, x DOUBLE, y DOUBLE")
    got = {r["id"]: r["cluster"] for r in kmeans_by_group(df, "id", "grp", ["x", "y"], k=3).collect()}
    for g in ("a", "b"):
        pts = [(r[0], (r[2], r[3])) for r in rows if r[1] == g]
        want = _lloyd(pts, 3)
        assert {p: got[p] for p, _ in pts} == want
        # Three well separated blobs end in three distinct clusters.
        assert len({got[p] for p, _ in pts}) == 3
    assert got["c0"] == 0


def test_unsettled_clusters_raise_an_error(spark):
    df = spark.createDataFrame([(i, "a", float(i * i)) for i in range(40)], "id INT, grp STRING, x DOUBLE")
    with pytest.raises(RuntimeError):
        kmeans_by_group(df, "id", "grp", ["x"], k=3, max_iterations=1)


def test_iterations_take_few_jobs(spark):
    """Points aren't stored or joined with each other anew in each iteration."""
    df = spark.createDataFrame([(i, "a", float(i * i)) for i in range(200)], "id INT, grp STRING, x DOUBLE")
    context = spark.sparkContext
    context.setJobGroup("clusters", "k-means of one group")
    try:
        assert kmeans_by_group(df, "id", "grp", ["x"], k=3).count() == 200
        jobs = len(context.statusTracker().getJobIdsForGroup("clusters"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 60
