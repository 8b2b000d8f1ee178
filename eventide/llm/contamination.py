"""Find passages of benchmark items in documents.

Items are cut into windows of ten consecutive words. One Aho-Corasick automaton
holds all windows and reads each document once. A large benchmark is cut into parts, each
with its own automaton, and their hits are merged by document. Documents and items are compared
as words: A-Z lower-cased, ASCII marks and white space as separators.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import stored, unused_name, with_results

WINDOW_WORDS = 10

#: Bytes of benchmark text that one automaton is made of at most. It takes about a
#: hundred times as much memory in each Python worker.
MAX_BENCHMARK_BYTES = 4_000_000

#: Letters, digits and bytes of other characters stay; all else separates words.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class WindowFinder:
    """The windows of all items, by the ids of the items that they are from."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.windows: dict[str, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = normalised_words(text)
            for k in range(max(1, len(words) - window + 1) if words else 0):
                part = b" ".join(words[k : k + window]).decode("latin-1")
                self.windows[f" {part} "].update([] if item_id is None else [str(item_id)])
        self.automaton = None

    def __getstate__(self) -> dict:
        return {"windows": self.windows, "automaton": None}

    def find(self, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Number of words and of hit words, item ids, and hit spans of ``text``."""
        n_words, items, runs = self.scan(text)
        return n_words, sum(b - a for a, b in runs), items, _spans(text, runs)

    def scan(self, text: str | None) -> tuple[int, list[str], list[list[int]]]:
        """Number of words, item ids, and runs of hit words (first, one after the last)."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for part, ids in self.windows.items():
                self.automaton.add_word(part, (len(part), part.count(" ") - 1, ids))
            if self.windows:
                self.automaton.make_automaton()
        words = normalised_words(text)
        if not self.windows or not words:
            return len(words), [], []
        line = f" {b' '.join(words).decode('latin-1')} "
        items: set[str] = set()
        runs: list[list[int]] = []
        seen = counted = 0
        for last, (length, n, ids) in self.automaton.iter(line):
            seen += line.count(" ", counted, last)
            counted = last
            items |= ids
            first = seen - n
            while runs and runs[-1][1] >= first:
                first = min(first, runs.pop()[0])
            runs.append([first, seen])
        return len(words), sorted(items), runs


def _spans(text: str | None, runs: list[list[int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of runs of words."""
    if not runs:
        return []
    raw = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_PLAIN))]
    spans, at, chars = [], 0, 0
    for a, b in runs:
        start, end = words[a][0], words[b - 1][1]
        chars += len(raw[at:start].decode())
        spans.append((chars, chars + len(raw[start:end].decode())))
        at, chars = end, spans[-1][1]
    return spans


def _pieces(text: str, window: int, most: int) -> Iterator[str]:
    """``text``, or if it has over ``most`` bytes, pieces that hold all its windows."""
    if len(text.encode()) <= most:
        yield text
        return
    words, start, end = normalised_words(text), 0, 0
    while end < len(words):
        size, end = 0, start
        while end < len(words) and (end - start < window or size + len(words[end]) < most):
            size, end = size + len(words[end]) + 1, end + 1
        yield b" ".join(words[start:end]).decode()
        start = end - window + 1


def _parts(
    items: Iterable[tuple[str | None, str | None]], window: int, most: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Items in lists of about ``most`` bytes of text."""
    part, size = [], 0
    for item_id, text in items:
        for piece in _pieces(text or "", window, most):
            n = len(piece.encode())
            if part and size + n > most:
                yield part
                part, size = [], 0
            part.append((item_id, piece))
            size += n
    yield part


def _finder(docs: DataFrame, benchmark: DataFrame, window: int) -> Callable[[], Callable]:
    items = [(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(WindowFinder(items, window))
    return lambda: shared.value.find


def _is_large(benchmark: DataFrame, most: int) -> bool:
    size = benchmark.agg(F.sum(F.octet_length("text").cast("bigint")).alias("n")).head()["n"]
    return (size or 0) > most


def _hits_by_part(
    docs: DataFrame, benchmark: DataFrame, text: str, window: int, most: int
) -> tuple[DataFrame, DataFrame, str]:
    """``docs`` with a row number, the hits (row, items, runs) of each part of the
    benchmark in them, and the number's name. One part at a time is in memory."""
    row = unused_name(docs, "row")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    texts = keyed.select(F.col(row).alias("row"), F.col(text).alias("text"))
    hits = []
    items = benchmark.select("item_id", "text").toLocalIterator()
    for part in _parts(items, window, most):
        shared = docs.sparkSession.sparkContext.broadcast(WindowFinder(part, window))
        found = with_results(
            texts, "text", lambda shared=shared: lambda value: shared.value.scan(value)[1:],
            "items array<string>, runs array<array<int>>",
        )
        hits.append(stored(found.where("size(runs) > 0").drop("text"), "hits"))
        shared.destroy()
    return keyed, reduce(DataFrame.unionByName, hits), row


def _merged(value: dict) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """What ``WindowFinder.find`` gives, from the hits of all parts in a text."""
    runs: list[list[int]] = []
    for first, last in sorted(run for part in value["hits"] or [] for run in part["runs"]):
        if runs and runs[-1][1] >= first:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    items = {item for part in value["hits"] or [] for item in part["items"]}
    text = value["text"]
    n_hit = sum(b - a for a, b in runs)
    return len(normalised_words(text)), n_hit, sorted(items), _spans(text, runs)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add what each document shares with ``benchmark`` (item_id, text).

    New columns (any of the same names are replaced): ``n_words``; ``n_hit``, the
    words that lie in a window of an item; ``items``, the sorted ids of items
    with such windows; ``spans``, the character offsets of the passages.

    An item with fewer words than a window is one window; one without words has
    none. A null text has no words. Items of a null id mark words, but aren't
    listed. The benchmark is sent to all workers, and documents stay in their
    partitions. One of more than ``max_benchmark_bytes`` is sent in parts, for each of
    which the documents are read again.
    """
    results = (
        "n_words bigint, n_hit bigint, items array<string>, "
        "spans array<struct<start: int, end: int>>"
    )
    if not _is_large(benchmark, max_benchmark_bytes):
        return with_results(docs, text, _finder(docs, benchmark, window), results)
    keyed, hits, row = _hits_by_part(docs, benchmark, text, window, max_benchmark_bytes)
    name = unused_name(keyed, "hits")
    by_row = hits.groupBy(F.col("row").alias(row)).agg(
        F.collect_list(F.struct("items", "runs")).alias(name)
    )
    both = F.struct(F.col(text).alias("text"), F.col(name).alias("hits"))
    joined = keyed.join(by_row, row, "left")
    return with_results(joined, both, lambda: _merged, results).drop(row, name)


def without_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the documents that hold a window of a benchmark item.

    All other rows stay, with all their columns.
    """
    if _is_large(benchmark, max_benchmark_bytes):
        keyed, hits, row = _hits_by_part(docs, benchmark, text, window, max_benchmark_bytes)
        return keyed.join(hits.select(F.col("row").alias(row)), row, "left_anti").drop(row)
    start = _finder(docs, benchmark, window)

    def hit():
        find = start()
        return lambda value: (find(value)[1] > 0,)

    name = unused_name(docs, "hit")
    return with_results(docs, text, hit, f"{name} boolean").where(~F.col(name)).drop(name)
