"""The two-level running aggregate against a brute-force loop."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_aggregate
from eventide.operators.rank import lower_quantiles


def test_prefix_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 3), i, rng.randint(0, 50), rng.randint(-5, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "k INT, pos INT, t INT, v INT")
    out = prefix_aggregate(
        df, ["k"], (F.col("t") / 7).cast("bigint"), [F.col("t"), F.col("pos")],
        {"s": ("sum", "v"), "lo": ("min", "v"), "hi": ("max", "v"), "n": ("count", "v")},
        inclusive=True,
    )
    excl = prefix_aggregate(
        df, ["k"], (F.col("t") / 7).cast("bigint"), [F.col("t"), F.col("pos")],
        {"hi": ("max", "v")}, inclusive=False,
    )
    got = {r["pos"]: (r["s"], r["lo"], r["hi"], r["n"]) for r in out.collect()}
    got_ex = {r["pos"]: r["hi"] for r in excl.collect()}
    for k in (1, 2, 3):
        seq = sorted([r for r in rows if r[0] == k], key=lambda r: (r[2], r[1]))
        for j, r in enumerate(seq):
            vals = [x[3] for x in seq[: j + 1]]
            assert got[r[1]] == (sum(vals), min(vals), max(vals), len(vals))
            before = [x[3] for x in seq[:j]]
            assert got_ex[r[1]] == (max(before) if before else None)


def test_lower_quantiles_exact(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 4), rng.randint(-1000, 1000)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k INT, v BIGINT")
    got = {r["k"]: (r["n"], r["med"], r["p9"]) for r in lower_quantiles(df, ["k"], "v", {"med": 0.5, "p9": 0.9}, block_width=64).collect()}
    import math

    for k in got:
        vals = sorted(v for kk, v in rows if kk == k)
        n = len(vals)
        assert got[k] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])
