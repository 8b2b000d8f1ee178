"""Ranked search against scores of every document for every query, worked out plainly."""

from __future__ import annotations

import re
from collections import Counter
from math import log

import pytest

from eventide.llm import ranked_search
from eventide.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lowered)


def plain_ranks(texts, items, k):
    counts = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 100 - 25 + 25 * c.total() * n // total
            score = sum(
                int(1000 * log((2 * n + 2) / (2 * holding[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if t in c
            )
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        out += [(item, r + 1, doc, -s) for r, (s, _, _, doc) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def items(spark, texts):
    some = [(0, texts[0][1]), (1, "Light LIGHT light seven1 unknown"), (2, None), (3, "?!"),
            (4, texts[18][1]), (4, texts[18][1]), (None, "one two words"), (5, "ßtraße 日本語 x")]
    some += [(10 + i, " ".join(t.split()[5:25])) for i, (_, t) in enumerate(texts) if t]
    return some


@pytest.mark.parametrize("k,entries,first,query_bytes", [
    (20, 2_000_000, 64, 4_000_000), (3, 40, 1, 4_000_000), (1, 200, 2, 500),
])
def test_ranks(spark, docs, texts, items, monkeypatch, k, entries, first, query_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first)
    asked = spark.createDataFrame(items, "item_id int, text string")
    got = search(docs.repartition(3), asked, k, max_query_bytes=query_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranks(texts, items, k)


def test_ties_go_to_the_smaller_id(spark):
    docs = spark.createDataFrame([(i, "same words") for i in range(50, 0, -1)] + [(99, "rest")],
                                 "doc_id bigint, text string")
    asked = spark.createDataFrame([("a", "same")], "item_id string, text string")
    rows = search(docs.repartition(7), asked, 5).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in rows] == [(i, i) for i in range(1, 6)]


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert search(docs, none).collect() == []
    asked = spark.createDataFrame([("a", "light")], "item_id string, text string")
    assert search(docs.limit(0), asked).collect() == []
