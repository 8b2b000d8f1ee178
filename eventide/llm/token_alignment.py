"""How the tokens of two vocabularies line up in the texts of a corpus.

Both tokenizers cut the same bytes. Their tokens are intervals: sorted by start, with a
running maximum of the ends, a group of tokens breaks off where a start reaches that
maximum. So a group is the shortest run of bytes that both vocabularies cover with whole
tokens, and within it every token of one is linked to every token of the other. Over a
corpus, linked ids show which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from eventide.llm.batches import stored, unused_name

#: Bytes of text that are aligned together; a longer text is aligned alone.
CHUNK_BYTES = 1 << 18

#: A group with more links than this is first reduced to its distinct ids.
LARGE_GROUP = 1 << 12

#: Links that every worker knows the counts of; those of all others are found by a join.
COMMON = 500_000

#: How byte-level BPE parts a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile(r"\s{2000}")

RESULTS = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "links array<struct<a: int, b: int, n: bigint>>"
)


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters are themselves, all other bytes follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Tokens:
    """A tokenizer and the bytes of each of its tokens; it is loaded once a worker."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self._load()

    def __getstate__(self) -> dict:
        return {"model": self.model}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)


class ByteTokens(_Tokens):
    """Byte-level BPE from a tokenizer's JSON file. Special tokens count as text."""

    def _load(self) -> None:
        made = json.loads(self.model)
        byte_of = _byte_of()
        special = {t["id"] for t in made["added_tokens"]}
        vocabulary = made["model"]["vocab"]
        self.surfaces = [b""] * (max([*vocabulary.values(), *special]) + 1)
        for token, i in vocabulary.items():
            if i not in special:
                self.surfaces[i] = bytes(map(byte_of.__getitem__, token))
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in made["model"]["merges"]]
        ids = [vocabulary[token] for token in merged]
        if ids != sorted(ids):
            raise ValueError("the ids of the vocabulary don't follow its merge order")
        ranks = {token: i for i, token in enumerate(self.surfaces) if token}
        self.fast = tiktoken.Encoding(
            "own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self.slow = None

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``. The faster encoder can't take long runs of white space."""
        if _LONG_SPACE.search(text):
            if self.slow is None:
                self.slow = Tokenizer.from_str(self.model.decode())
                self.slow.encode_special_tokens = True
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens(_Tokens):
    """SentencePiece BPE with byte fallback, which puts a space before each text."""

    def _load(self) -> None:
        lib = self.lib = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        ids = range(lib.vocab_size())
        self.surfaces = [
            bytes([int(lib.id_to_piece(i)[3:-1], 16)]) if lib.is_byte(i)
            else b"" if lib.is_control(i) or lib.is_unknown(i)
            else lib.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]

    def encode(self, text: str) -> list[int]:
        return self.lib.encode(text)


class Aligner:
    """Aligns the tokens of ``a``, which gets a space before each text, and ``b``."""

    def __init__(self, a: ByteTokens, b: PieceTokens) -> None:
        self.a, self.b = a, b
        self._prepare()

    def __getstate__(self) -> dict:
        return {"a": self.a, "b": self.b}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _prepare(self) -> None:
        self.lengths = [np.array(list(map(len, t.surfaces))) for t in (self.a, self.b)]
        # An id's text after each mark that can stand before it.
        self.marked = [f"{m}{i}" for m in ";," for i in range(len(self.a.surfaces))]
        self.marked += [f"{m}{i}" for m in "|," for i in range(len(self.b.surfaces))]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both; none if the text is empty or the tokens' bytes differ from it."""
        if not text:
            return [], []
        whole = f" {text}"
        found = self.a.encode(whole), self.b.encode(text)
        raw = whole.encode()
        same = (
            b"".join(map(t.surfaces.__getitem__, ids)) == raw
            for t, ids in zip((self.a, self.b), found)
        )
        return found if all(same) else ([], [])

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """The fields of ``RESULTS`` for each text, found for all texts at once."""
        pairs = [self.tokens(text) for text in texts]
        n = [np.array([len(p[side]) for p in pairs], np.int64) for side in (0, 1)]
        ids = [np.array([i for p in pairs for i in p[side]], np.int64) for side in (0, 1)]
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        starts = np.concatenate([end - length[i] for end, length, i in zip(ends, self.lengths, ids)])
        side = np.repeat([0, 1], [len(i) for i in ids])
        doc = np.concatenate([np.repeat(np.arange(len(texts)), k) for k in n])

        # All texts lie behind one another, so groups also break between them.
        order = np.lexsort((side, starts))
        reach = np.maximum.accumulate(np.concatenate(ends)[order])
        breaks = starts[order] >= np.concatenate(([0], reach[:-1]))
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(breaks) - 1
        doc_of = doc[order][breaks]
        in_a, in_b = group[side == 0], group[side == 1]
        n_a, n_b = (np.bincount(g, minlength=len(doc_of)) for g in (in_a, in_b))

        by_doc = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64)
        n_links = by_doc(doc_of, n_a * n_b)
        links, sizes = self._links(ids, (in_a, in_b), (n_a, n_b), doc_of, len(texts))
        return pa.StructArray.from_arrays(
            [pa.array(n[0]), pa.array(n[1]), pa.array(by_doc(doc_of)), pa.array(n_links),
             pa.array(self._written(ids, group, side, doc, len(texts))),
             pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), links)],
            names=["n_a", "n_b", "n_groups", "n_links", "groups", "links"],
        )

    def _written(self, ids, group, side, doc, n_docs: int) -> list[str]:
        """Each text's groups: ids of a, ``|``, ids of b; groups are parted by ``;``."""
        order = np.lexsort((side, group))
        g, s = group[order], side[order]
        first = np.concatenate(([True], (g[1:] != g[:-1]) | (s[1:] != s[:-1])))[: len(order)]
        size_a, size_b = map(len, (self.a.surfaces, self.b.surfaces))
        at = np.concatenate(ids)[order] + np.where(
            s == 0, np.where(first, 0, size_a), 2 * size_a + np.where(first, 0, size_b)
        )
        parts = list(map(self.marked.__getitem__, at.tolist()))
        upto = np.cumsum([0, *np.bincount(doc, minlength=n_docs)])
        return ["".join(parts[i:j])[1:] for i, j in zip(upto[:-1], upto[1:])]

    def _links(self, ids, groups, sizes, doc_of, n_docs: int) -> tuple[pa.StructArray, np.ndarray]:
        """Each text's distinct pairs of linked ids, how often each occurs, and their number."""
        (a, b), (in_a, in_b), (n_a, n_b) = ids, groups, sizes
        large = n_a * n_b > LARGE_GROUP
        (a, in_a, times_a), (b, in_b, times_b) = (
            _distinct(i, g, large) for i, g in ((a, in_a), (b, in_b))
        )
        n_b = np.bincount(in_b, minlength=len(n_b))
        repeats = n_b[in_a]
        nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        to = np.repeat((np.cumsum(n_b) - n_b)[in_a], repeats) + nth
        of = np.repeat(np.arange(len(a)), repeats)
        wide = len(self.b.surfaces)
        key = (doc_of[in_a[of]] * len(self.a.surfaces) + a[of]) * wide + b[to]
        order = np.argsort(key, kind="stable")
        key, times = key[order], (times_a[of] * times_b[to])[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[: len(key)])
        pair = key[first]
        made = pa.StructArray.from_arrays(
            [pa.array((pair // wide % len(self.a.surfaces)).astype(np.int32)),
             pa.array((pair % wide).astype(np.int32)),
             pa.array(np.add.reduceat(times, first) if len(first) else times)],
            names=["a", "b", "n"],
        )
        return made, np.bincount(pair // wide // len(self.a.surfaces), minlength=n_docs)


def _distinct(ids: np.ndarray, group: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens with their group and a weight: in ``large`` groups, equal ids are one."""
    inside = large[group]
    times = np.ones(len(ids), np.int64)
    if not inside.any():
        return ids, group, times
    both, n = np.unique(np.stack([group[inside], ids[inside]]), axis=1, return_counts=True)
    group = np.concatenate([group[~inside], both[0]])
    order = np.argsort(group, kind="stable")
    ids = np.concatenate([ids[~inside], both[1]])[order]
    return ids, group[order], np.concatenate([times[~inside], n])[order]


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text or "") > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text or "")
    if chunk:
        yield chunk


def align_tokens(docs: DataFrame, a: ByteTokens, b: PieceTokens, text: str = "text") -> DataFrame:
    """Add how ``a`` and ``b`` cut each text; columns of these names are replaced.

    ``n_a`` and ``n_b`` are the tokens, ``n_groups`` the shortest runs that both cover,
    ``n_links`` the pairs of tokens that share a group, ``groups`` the ids of each group
    as text (``a1,a2|b1;a3|b2,b3``), and ``links`` the distinct pairs of linked ids, each
    with the number ``n`` of its links.

    ``a`` is given a space before the text, as ``b`` adds one. A text that is null or
    empty, or that either tokenizer doesn't keep byte for byte, has no tokens. Rows stay
    where they are, and texts are never cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))
    fields = StructType.fromDDL(RESULTS)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            yield from map(aligner.align, _chunks(x.as_py() for x in batch))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    held = unused_name(docs, "results")
    made = docs.withColumn(held, F.arrow_udf(run, fields)(text))
    return made.withColumns({f.name: F.col(held)[f.name] for f in fields}).drop(held)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Over all rows of :func:`align_tokens`: ``docs``, the documents that hold each pair
    of ids linked, and ``best``, whether no other pair of this ``a`` is in more."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(
        F.count("*").alias("docs")
    )
    pairs = stored(pairs, "links")
    highest = pairs.groupBy("a").agg(F.max("docs").alias("highest"))
    return pairs.join(highest, "a").select(
        "a", "b", "docs", (F.col("docs") == F.col("highest")).alias("best")
    )


def score_links(aligned: DataFrame, counts: DataFrame, common: int = COMMON) -> DataFrame:
    """Replace ``links`` by what the corpus says of them: ``count_sum``, the sum of their
    ``docs`` in ``counts`` (see :func:`link_counts`), and ``n_best``, those that are best.

    The counts of the ``common`` most frequent pairs are known to every worker. Other
    pairs are joined to ``counts``; ``common`` changes the way to the sums, not them.
    """
    spark = aligned.sparkSession
    counts = stored(counts, "link-counts")
    top = counts.orderBy(F.desc("docs"), "a", "b").limit(common).toPandas()
    key = _key(top["a"].to_numpy(), top["b"].to_numpy())
    order = np.argsort(key)
    facts = [key[order], *(top[c].to_numpy(np.int64)[order] for c in ("docs", "best"))]
    shared = spark.sparkContext.broadcast(facts)
    fields = StructType.fromDDL(
        "count_sum bigint, n_best bigint, rare array<struct<a: int, b: int, n: bigint>>"
    )

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys, docs, best = shared.value
        for batch in batches:
            rows, links = batch.value_lengths().fill_null(0).to_numpy(), batch.flatten()
            row = np.repeat(np.arange(len(rows)), rows)
            a, b, n = (links.field(c).to_numpy() for c in ("a", "b", "n"))
            key = _key(a, b)
            at = np.searchsorted(keys, key)
            known = (np.append(keys, 0)[at] == key) & (at < len(keys))
            at, of, times = at[known], row[known], n[known]
            sums = []
            for values in (docs, best):
                upto = np.concatenate(([0], np.cumsum(values[at] * times)))
                edges = np.searchsorted(of, np.arange(len(rows) + 1))
                sums.append(pa.array(np.diff(upto[edges])))
            left = np.cumsum([0, *np.bincount(row[~known], minlength=len(rows))])
            rare = pa.ListArray.from_arrays(
                pa.array(left, pa.int32()), links.filter(pa.array(~known))
            )
            yield pa.StructArray.from_arrays([*sums, rare], names=fields.names)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    row, held = unused_name(aligned, "row"), unused_name(aligned, "held")
    scored = aligned.withColumn(row, F.monotonically_increasing_id()).withColumn(
        held, F.arrow_udf(run, fields)("links")
    )
    scored = stored(scored.drop("links"), "scored-links")
    rare = scored.select(row, F.explode(f"{held}.rare").alias("link")).select(row, "link.*")
    more = rare.join(counts, ["a", "b"]).groupBy(row).agg(
        F.sum(F.col("n") * F.col("docs")).alias("_sum"),
        F.sum(F.when(F.col("best"), F.col("n"))).alias("_best"),
    )
    total = lambda name, rest: F.col(f"{held}.{name}") + F.coalesce(rest, F.lit(0))
    return scored.join(more, row, "left").withColumns(
        {"count_sum": total("count_sum", "_sum"), "n_best": total("n_best", "_best")}
    ).drop(row, held, "_sum", "_best")


def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b
