"""Mixes against targets shared out step by step, and against the words they should take."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from eventide.llm.mixing import mix_sources, repeat_documents


def plain_targets(sizes, weights, share, most):
    """Share by weight, stop what is above its limit, share the rest anew."""
    targets, left = {}, share * sum(sizes.values())
    open_ = {s for s in sizes if weights[s]}
    while open_:
        part = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if part * weights[s] > most * sizes[s]}
        if not over:
            return targets | {s: part * weights[s] for s in open_}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return targets


def weigh(weights):
    def apply(sources):
        made = F.lit(0)
        for source, weight in weights.items():
            made = F.when(F.col("source").eqNullSafe(F.lit(source)), weight).otherwise(made)
        return sources.withColumn("weight", made)

    return apply


@pytest.fixture(scope="module")
def mixed_docs(spark):
    """One source holds most rows, one only a few, one has no words and one no name."""
    rows = [(i, "big", "w " * (1 + i % 40)) for i in range(6000)]
    rows += [(10_000 + i, "mid", "some words here " * (1 + i % 9)) for i in range(1500)]
    rows += [(20_000 + i, None, "nameless " * 10) for i in range(800)]
    rows += [(30_000, "few", "a b\tc\nd"), (30_001, "few", None), (30_002, "blank", " \n")]
    rows += [(30_003, "blank", None), (30_004, "unwanted", "left out")]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn(
        "target", F.lit("kept under another name")
    )


WEIGHTS = {"big": 1, "mid": 3, None: 2, "few": 4, "blank": 1, "unwanted": 0}


def test_targets_and_taken_words(mixed_docs):
    mixed = mix_sources(mixed_docs, weigh(WEIGHTS), share=1.5, most=2.0).cache()
    rows = mixed.collect()
    assert len(rows) == mixed_docs.count()
    sizes = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    want = plain_targets(sizes, WEIGHTS, 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want.get(r["source"], 0))
        assert r["copies"] <= 2
        taken[r["source"]] += r["size"] * r["copies"]
    for source in ("big", "mid", None):
        assert taken[source] == pytest.approx(want[source], rel=0.06)
    assert taken["few"] == 2 * sizes["few"]
    assert taken["unwanted"] == taken["blank"] == 0

    whole = repeat_documents(mixed)
    assert whole.count() == sum(r["copies"] for r in rows)
    assert whole.columns == [c for c in mixed.columns if c != "copies"]


def test_same_draws_in_any_order_and_others_for_another_seed(mixed_docs):
    def copies(docs, seed=0):
        return set(mix_sources(docs, weigh(WEIGHTS), 1.5, 2.0, seed).select("doc_id", "copies").collect())

    once = copies(mixed_docs)
    assert copies(mixed_docs.repartition(9)) == once
    assert copies(mixed_docs, seed=1) != once


def test_more_asked_for_than_all_sources_may_give(mixed_docs):
    mixed = mix_sources(mixed_docs.where("source = 'mid'"), weigh(WEIGHTS), share=5, most=2)
    assert {r["copies"] for r in mixed.select("copies").collect()} == {2}


def test_empty_table(mixed_docs):
    assert mix_sources(mixed_docs.limit(0), weigh(WEIGHTS), 1.5, 2.0).collect() == []
