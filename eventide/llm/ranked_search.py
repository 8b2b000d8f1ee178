"""The best documents of a corpus for each of many queries, by exact lexical scores.

Documents lie in blocks, each with its own index: for every term of the queries a list of
the documents that hold it, highest impact first. A query reads the lists of its terms
from the top, side by side, and never looks a document up (NRA, Fagin et al., 2001). What
was read of a document is the least that it scores; that plus the next impact of each list
in which it hasn't come up is the most. Reading goes on until no document that can be
among the best has an open score. The best of earlier blocks set the bar for later ones.

Impacts depend on corpus-wide counts, so these are taken first, over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import stored
from eventide.llm.contamination import normalised_words

#: Bytes of query text that are searched for together; more are searched for in turns.
MAX_QUERY_BYTES = 4_000_000

#: List entries that a block has at most, unless one document has more.
BLOCK_ENTRIES = 2_000_000

#: Entries read from each list at first; each further read takes four times as many.
FIRST_READ = 64

#: Weight of a document's length in hundredths, and scale of a term's weight.
LENGTH_SHARE, SCALE = 25, 1000


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have."""
    return int(SCALE * log((2 * documents + 2) / (2 * holding + 1)))


class Searcher:
    """Finds the ``k`` best documents for each query, block by block.

    ``queries`` are lists of (term number, occurrences), ``weights`` those of all terms.
    """

    def __init__(
        self, queries: list[list[tuple[int, int]]], weights: np.ndarray, documents: int,
        words: int, k: int,
    ) -> None:
        self.queries, self.weights, self.k = queries, weights, k
        self.documents, self.words = documents, words
        none = np.empty(0, np.int64)
        self.best = [(none, none, none.astype(bool)) for _ in queries]

    def read(self, ids: np.ndarray, unnamed: np.ndarray, n: np.ndarray, doc: np.ndarray,
             term: np.ndarray, times: np.ndarray) -> None:
        """Take in a block: each document's id, whether that is null, and its number of
        terms; then for each entry the document's place, the term and its occurrences."""
        # Python's integers, as the product can be above 64 bits.
        length = (LENGTH_SHARE * n.astype(object) * self.documents // self.words).astype(np.int64)
        length += 100 - LENGTH_SHARE
        impact = self.weights[term] * (10**9 * times // (1000 * times + 12 * length[doc]))
        order = np.lexsort((-impact, term))
        doc, impact = doc[order], impact[order]
        edges = np.searchsorted(term[order], np.arange(len(self.weights) + 1))
        for i, query in enumerate(self.queries):
            lists = [(doc[a:b], impact[a:b] * m) for t, m in query
                     for a, b in [edges[t : t + 2]] if a < b]
            if lists:
                self._search(i, lists, ids, unnamed)

    def _search(self, i: int, lists: list, ids: np.ndarray, unnamed: np.ndarray) -> None:
        known, known_ids, known_unnamed = self.best[i]
        least = np.zeros(len(ids), np.int64)
        seen = np.zeros((len(lists), len(ids)), bool)
        at, step = 0, FIRST_READ
        while True:
            following = np.zeros(len(lists), np.int64)
            for t, (doc, impact) in enumerate(lists):
                part = doc[at : at + step]
                least[part] += impact[at : at + step]
                seen[t, part] = True
                if at + step < len(doc):
                    following[t] = impact[at + step]
            at, step = at + step, step * 4
            scores = np.concatenate([known, least])
            bar = max(1, np.partition(scores, -self.k)[-self.k] if len(scores) >= self.k else 1)
            able = np.flatnonzero(least + following.sum() >= bar)
            most = least[able] + following @ ~seen[:, able]
            able, most = able[most >= bar], most[most >= bar]
            if (most == least[able]).all():
                break
        scores = np.concatenate([known, least[able]])
        ids = np.concatenate([known_ids, ids[able]])
        unnamed = np.concatenate([known_unnamed, unnamed[able]])
        top = np.lexsort((ids, unnamed, -scores))[: self.k]
        self.best[i] = scores[top], ids[top], unnamed[top]


def _index(docs: DataFrame, terms: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Each document with terms: its id, the number ``n`` of all its terms, and those in
    ``terms`` with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            n, sizes, found, times = [], [0], [], []
            for value in batch.column(1):
                words = normalised_words(value.as_py())
                counts = Counter(map(number, words))
                counts.pop(None, None)
                n.append(len(words))
                found += counts.keys()
                times += counts.values()
                sizes.append(len(found))
            lists = (pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x, t))
                     for x, t in ((found, pa.int32()), (times, pa.int64())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), *lists], names=["id", "n", "terms", "times"]
            )

    made = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id bigint, n bigint, terms array<int>, times array<bigint>"
    )
    return stored(made.where("n > 0"), "term-index")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """What :meth:`Searcher.read` takes, of up to ``BLOCK_ENTRIES`` entries at a time."""
    held, size = [], 0
    for batch in batches:
        entries = np.cumsum([0, *batch.column(2).value_lengths().to_numpy()])
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(entries, entries[start] + BLOCK_ENTRIES - size, "right")) - 1
            end = max(end, start if held else start + 1)
            if end > start:
                held.append(batch.slice(start, end - start))
                size += int(entries[end] - entries[start])
            if end < batch.num_rows:
                yield _entries(held)
                held, size = [], 0
            start = end
    if held:
        yield _entries(held)


def _entries(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    ids, n, terms, times = pa.Table.from_batches(batches).combine_chunks().columns
    ids, terms, times = (c.combine_chunks() for c in (ids, terms, times))
    doc = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
    return (
        ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), n.to_numpy(),
        doc, terms.flatten().to_numpy(), times.flatten().to_numpy(),
    )


def _search_part(docs: DataFrame, items: DataFrame, k: int, key: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    rows = items.collect()
    item_id = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    if not rows:
        return spark.createDataFrame([], f"{item_id}, rank int, doc_id bigint, score bigint")
    counts = [Counter(normalised_words(row["text"])) for row in rows]
    terms = {term: i for i, term in enumerate(dict.fromkeys(t for c in counts for t in c))}
    index = _index(docs, terms, key, text)
    documents, words = index.agg(F.count("*"), F.sum("n")).head()
    holding = np.zeros(len(terms), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    queries = [[(terms[t], m) for t, m in c.items()] for c in counts]
    shared = spark.sparkContext.broadcast((queries, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*shared.value, documents, words, k)
        for block in _blocks(batches):
            searcher.read(*block)
        scores, ids, unnamed = map(np.concatenate, zip(*searcher.best))
        item = np.repeat(np.arange(len(queries)), [len(x[0]) for x in searcher.best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(ids, mask=unnamed), pa.array(scores)],
            names=["item", "doc_id", "score"],
        )

    found = index.where("size(terms) > 0").mapInArrow(run, "item bigint, doc_id bigint, score bigint")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    names = spark.createDataFrame(
        [(i, row["item_id"]) for i, row in enumerate(rows)], f"item bigint, {item_id}"
    )
    return stored(names.join(ranked, "item").select("item_id", "rank", "doc_id", "score"), "ranks")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    key: str = "doc_id",
    text: str = "text",
    max_query_bytes: int = MAX_QUERY_BYTES,
) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Terms are runs of letters, digits
    and non-ASCII characters, with A-Z lower-cased. A document's score sums, over all
    terms of the query, the term's weight (see :func:`term_weight`) times a share that
    grows with its occurrences and falls with the document's length. Equal scores are
    ranked by ascending id, null ids last; rows of equal ids each have a rank. Documents
    that share no term with the query, texts without terms and null texts aren't ranked,
    and an item without terms finds nothing.

    Queries of more than ``max_query_bytes`` are searched for in parts, one after another.
    """
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text").cast("bigint"))).head()[0] or 0
    parts = -(-size // max_query_bytes) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(
        DataFrame.unionByName,
        [_search_part(docs, items.where(part == i), k, key, text) for i in range(parts)],
    )
