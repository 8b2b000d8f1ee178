"""How likely documents are under a bigram model of the whole corpus.

Stupid backoff (Brants et al., 2007): a word that was seen after the word before it
scores by the share of that pair, else by its own share times 0.4. Every word and pair of
the corpus counts, but a text is scored by what all others hold: its own counts are
subtracted first. One is added to a word's count where its own share is taken, so that
words of no other text have a score too, the lowest.

Some megabytes of texts make a block. Each block counts its words and pairs and sends every
distinct one once, with its count, to where those of all blocks are added up. The sums come
back in the same order, without the words, and meet the block's texts. So what is shuffled
grows with the texts, and a word or pair that is in all of them comes once from each block.

Words and pairs are told apart by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import slices, unused_name
from eventide.llm.shingles import hashed_words

BACKOFF = 0.4

#: Bytes of text that are counted in common, in a block, on average; and its most texts.
COMMON = 1 << 23
BLOCK_ROWS = 1 << 16

#: Sums are taken in parts, by the first bits of the hashes: one part for so many bytes of
#: text, but at least 2 ** ``LEAST_BITS``.
PART_BYTES = 1 << 24
LEAST_BITS = 8

#: Joins two numbers to one key, modulo 2^64.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: The last bit, set in the keys of words only.
_WORD = np.uint64(1)

#: Stands before each text's first word. It is counted, but not as a word.
START = np.uint64(0x5354415254)


def _key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * _SPREAD + second) & ~_WORD


def _pairs(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
    """For some texts at a time: the word before each word, the word, and where each text's
    begin."""
    for words, first in hashed_words(texts):
        before = np.roll(words, 1)
        before[first[:-1][np.diff(first) > 0]] = START
        yield before, words, first


def _count(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of all words and pairs, and how often each comes."""
    keys = [np.empty(0, np.uint64)]
    for before, words, _ in _pairs(texts):
        keys += words | _WORD, _key(before, words), before[before == START]
    return np.unique(np.concatenate(keys), return_counts=True)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit integers, all their first bytes first: these compress better, as most of the
    last bytes are 0."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _block_counts(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """For each block of (block, text) its counts, in a row for each part of the keys, even
    an empty one."""
    parts = np.arange(1 << bits)
    borders = parts[1:].astype(np.uint64) << np.uint64(64 - bits)
    rows = (
        row for batch in batches for some in slices(batch)
        for row in zip(*(column.to_pylist() for column in some.columns))
    )
    for block, texts in groupby(rows, itemgetter(0)):
        keys, n = _count(text for _, text in texts)
        at = np.searchsorted(keys, borders)
        steps = [_packed(np.diff(own, prepend=np.uint64(0))) for own in np.split(keys, at)]
        counts = [_packed(own) for own in np.split(n, at)]
        yield pa.RecordBatch.from_pydict(
            {"block": np.full(len(parts), block), "part": parts, "keys": steps, "n": counts}
        )


def _add_up(counts: pa.Table) -> pa.Table:
    """For each block's keys of one part, how often they come in all blocks; and, for the
    whole part, the number of words plus that of distinct words."""
    keys = [np.cumsum(_unpacked(steps), dtype=np.uint64) for steps in counts["keys"].to_pylist()]
    n = np.concatenate([_unpacked(own) for own in counts["n"].to_pylist()])
    found, to = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(to, n, len(found)).astype(np.uint64)
    word = (found & _WORD) > 0
    sums = np.split(total[to], np.cumsum([len(own) for own in keys])[:-1])
    return pa.table({
        "block": counts["block"], "part": counts["part"], "n": [*map(_packed, sums)],
        "words": np.full(len(keys), int(total[word].sum()) + int(word.sum())),
    })


def _repeats(keys: np.ndarray) -> np.ndarray:
    """For every key, how often it comes."""
    _, to, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[to]


def _score_block(docs: pa.Table, sums: pa.Table) -> pa.Table:
    """The scores of a block's texts by the sums for its keys."""
    texts = docs["text"].to_pylist()
    sums = sums.sort_by("part")
    keys, _ = _count(texts)
    n = np.concatenate([_unpacked(own) for own in sums["n"].to_pylist()]).astype(np.int64)
    all_words = sum(sums["words"].to_pylist())
    find = lambda wanted: n[np.searchsorted(keys, wanted)]
    sizes, scores = [], []
    for before, words, first in _pairs(texts):
        n_words = np.diff(first)
        of = np.repeat(np.arange(len(n_words)), n_words)
        text = of.astype(np.uint64)
        pair = _key(before, words)
        # What the other texts hold.
        alone = find(words | _WORD) - _repeats(words * _SPREAD + text)
        both = find(pair) - _repeats(pair * _SPREAD + text)
        begins = before == START
        ahead = np.roll(alone, 1)
        ahead[begins] = find(before[begins]) - 1
        score = np.log(np.where(
            both > 0, both / np.maximum(ahead, 1), BACKOFF * (alone + 1) / (all_words - n_words[of])
        ))
        sizes.append(n_words)
        scores.append(np.bincount(of, score, len(n_words)) / np.maximum(n_words, 1))
    size, score = np.concatenate(sizes), np.concatenate(scores)
    return pa.table({"row": docs["row"], "size": size, "score": pa.array(score, mask=size == 0)})


def score_documents(
    docs: DataFrame, keep: list[str], text: str = "text", common: int = COMMON
) -> DataFrame:
    """The columns ``keep`` of all ``docs``, with ``n_words`` and ``log_score``, the mean
    natural logarithm of the words' scores. Columns of these names are replaced.

    Words are lower-cased (A-Z) and parted by ASCII white space. A text without words, or
    null, has 0 words and no score; an empty table gives an empty one. ``common`` changes the
    way to the scores, not them. ``docs`` is read several times and must give its rows in the
    same order each time, as stored tables do.
    """
    size = docs.agg(
        F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")
    ).head()
    rows = min(BLOCK_ROWS, max(1, common * size["rows"] // max(1, size["bytes"])))
    bits = max(LEAST_BITS, (size["bytes"] // PART_BYTES).bit_length())
    # As many tasks as the texts need, so that none grows with them.
    tasks = 1 + size["bytes"] // COMMON

    row = unused_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    block = F.floor(F.col(row) / rows).alias("block")
    counts = numbered.select(block, text).mapInArrow(
        lambda batches: _block_counts(batches, bits), "block bigint, part bigint, keys binary, n binary"
    )
    sums = counts.repartition(tasks, "part").groupBy("part").applyInArrow(
        _add_up, "block bigint, part bigint, n binary, words bigint"
    )
    texts = numbered.select(block, F.col(row).alias("row"), F.col(text).alias("text"))
    texts, sums = (df.repartition(tasks, "block").groupBy("block") for df in (texts, sums))
    scores = texts.cogroup(sums).applyInArrow(
        _score_block, "row bigint, size bigint, score double"
    )
    kept = F.struct(*(c for c in keep if c not in ("n_words", "log_score"))).alias("kept")
    return numbered.select(F.col(row).alias("row"), kept).join(scores, "row").select(
        "kept.*", F.col("size").alias("n_words"), F.col("score").alias("log_score")
    )
