"""Token groups against common ends found one by one, with the libraries' own encodings."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import token_alignment
from eventide.llm.token_alignment import (
    ByteTokens,
    PieceTokens,
    align_tokens,
    link_counts,
    score_links,
)


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizers():
    made = []
    for kind, name in ((ByteTokens, "byte_bpe_50k.json"), (PieceTokens, "piece_bpe_32k.model")):
        with open(model(name), "rb") as file:
            made.append(kind(file.read()))
    return made


def plain_groups(text, a, b, lib_a, lib_b):
    if not text:
        return []
    raw = f" {text}".encode()
    ids_a = lib_a.encode(f" {text}", add_special_tokens=False).ids
    ids_b = lib_b.encode(text)
    if any(b"".join(t.surfaces[i] for i in ids) != raw for t, ids in ((a, ids_a), (b, ids_b))):
        return []
    groups, i, j = [], 0, 0
    while i < len(ids_a):
        group, end_a, end_b = ([ids_a[i]], [ids_b[j]]), len(a.surfaces[ids_a[i]]), len(b.surfaces[ids_b[j]])
        i, j = i + 1, j + 1
        while end_a != end_b:
            if end_a < end_b:
                group[0].append(ids_a[i])
                end_a, i = end_a + len(a.surfaces[ids_a[i]]), i + 1
            else:
                group[1].append(ids_b[j])
                end_b, j = end_b + len(b.surfaces[ids_b[j]]), j + 1
        groups.append(group)
    return groups


@pytest.mark.parametrize("chunk,large,common", [(1 << 20, 1 << 12, 500_000), (300, 1, 20)])
def test_groups_links_and_counts(spark, docs, texts, tokenizers, monkeypatch, chunk, large, common):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", large)
    a, b = tokenizers
    lib_a = Tokenizer.from_file(model("byte_bpe_50k.json"))
    lib_a.encode_special_tokens = True
    lib_b = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    odd = [(900, "x" + " " * 5000 + "\n\n y<|endoftext|></s>"), (901, "é😀ﬁ \t12 345's")]
    more = spark.createDataFrame([(i, t, "", 0) for i, t in odd], docs.schema)
    aligned = align_tokens(docs.union(more), a, b)
    assert [c for c in docs.columns if c not in aligned.columns] == []
    got = score_links(aligned, link_counts(aligned), common).collect()

    held, found = Counter(), []
    for doc_id, text in texts + odd:
        groups = plain_groups(text, a, b, lib_a, lib_b)
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        held.update(links.keys())
        found.append((doc_id, text, groups, links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    want = [
        (doc_id, text, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups),
         links.total(), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
         sum(n * held[p] for p, n in links.items()),
         sum(n for p, n in links.items() if held[p] == best[p[0]]))
        for doc_id, text, groups, links in found
    ]
    columns = ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "groups", "count_sum", "n_best"]
    assert sorted((tuple(r[c] for c in columns) for r in got), key=repr) == sorted(want, key=repr)
    assert sum(len(w[6]) > 0 for w in want) > 15  # the odd texts with U+2581 have no tokens


def test_empty_table(docs, tokenizers):
    aligned = align_tokens(docs.limit(0), *tokenizers)
    assert score_links(aligned, link_counts(aligned)).collect() == []
