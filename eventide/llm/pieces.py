"""Exact SentencePiece BPE encoding by backtracking, and decoding.

A sequence of pieces is the BPE encoding of its text exactly when every two
neighbours stay as they are when their joined text is merged anew. So a text is
encoded from left to right: at each position take the longest piece that an
Aho-Corasick automaton found there and that agrees with the piece before it,
else a shorter one, else step back. A bitfield marks positions from which the
rest can't be encoded, so that none is tried twice.

No piece holds a space after another character, so texts are cut there (and at
other such borders), and the encodings of frequent parts are kept.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from math import inf

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.batches import read_bytes, with_results

SPACE = "▁"  # stands for a space in pieces
REPLACEMENT = "�"
UNKNOWN_TEXT = " ⁇ "  # what an unknown id decodes to

#: Entries that each memo of a worker may hold before it starts again.
MEMO_ENTRIES = 150_000


def _boundaries(pieces: Iterable[str]) -> str:
    """A pattern for parts of a text that no piece reaches out of.

    A part ends before a space, before a mark that follows no letter in any
    piece, and at characters that are in no piece.
    """
    marks = {chr(c) for c in range(128) if not chr(c).isalnum()}
    inside = {b for piece in pieces for a, b in zip(piece, piece[1:]) if a not in marks}
    used = {c for piece in pieces for c in piece}
    lone = re.escape("".join(sorted(marks - used)))
    cut = re.escape("".join(sorted((marks & used) - inside)))
    rest = f"[^{SPACE}{cut}{lone}]"
    return f"[{lone}]|{SPACE}*[{cut}]*{rest}+|{SPACE}*[{cut}]+|{SPACE}+"


class _Pairs(dict):
    """Remembers which pieces agree with which."""

    def __init__(self, agree: Callable[[str, str], bool]) -> None:
        self.agree = agree

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        known = self[pair] = self.agree(*pair)
        return known


class PieceModel:
    """Vocabulary and merge order of a BPE model with byte fallback.

    ``model`` holds the bytes of a SentencePiece model file. Models that rewrite
    characters or white space before encoding are refused.
    """

    def __init__(self, model: bytes) -> None:
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        if lib.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("the model rewrites texts before it encodes them")
        ids = range(lib.vocab_size())
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.byte_ids = [i for i in ids if lib.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        special = {i for i in ids if lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)}
        plain = [i for i in ids if i not in special and not lib.is_byte(i)]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece of the model goes on after a space")
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        surface = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        surface |= {i: bytes([k]) for k, i in enumerate(self.byte_ids)}
        surface |= {i: UNKNOWN_TEXT.encode() for i in ids if lib.is_unknown(i)}
        self.surfaces = [surface.get(i, b"") for i in ids]
        self.leading = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.words_of = re.compile(_boundaries(self.ids)).findall
        parts = {piece: self._halves(piece) for piece in self.ids if len(piece) > 1}
        #: How each piece is made; pieces that no merge makes are left out.
        self.halves = {piece: made for piece, made in parts.items() if made}
        self.ranks = {piece: -self.scores[piece] for piece in self.halves}
        #: Pieces that don't come after their parts in the merge order (runs of spaces).
        self.early = {
            piece
            for piece, made in self.halves.items()
            if any(self.ranks.get(part, -inf) >= self.ranks[piece] for part in made)
        }
        self.shorter = {piece: self._prefix(piece) for piece in self.halves}
        self._reset()

    def _reset(self) -> None:
        self.automaton = None
        self.words: dict[str, bytes] = {}
        self.pairs = _Pairs(self.agree)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "words", "pairs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def merge(self, parts: list[str], until: int = 1) -> list[str]:
        """BPE by its definition: join the best-scored neighbours, leftmost first,
        while more than ``until`` parts are left."""
        while len(parts) > until:
            scores = [self.scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])]
            at = scores.index(max(scores))
            if scores[at] == -inf:
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    def _halves(self, piece: str) -> tuple[str, str] | None:
        made = self.merge(list(piece), until=2)
        return tuple(made) if len(made) == 2 else None

    def _prefix(self, piece: str) -> str:
        """The longest shorter piece that ``piece`` begins with, or one character."""
        ends = range(len(piece) - 1, 1, -1)
        return next((piece[:end] for end in ends if piece[:end] in self.halves), piece[0])

    def agree(self, left: str, right: str) -> bool:
        """Whether the encoding of ``left + right`` is these two pieces.

        The merges that made both are undone, latest first. The two parts that
        meet at the border then must never have been due to merge before one of
        them was taken into its own piece.
        """
        ranks, halves = self.ranks, self.halves
        left_rank, right_rank = ranks.get(left, -inf), ranks.get(right, -inf)
        left_taken = right_taken = inf
        while True:
            joined = ranks.get(left + right)
            if joined is not None and joined < left_taken and joined <= right_taken:
                return False
            if left_rank > right_rank:
                left_taken, left = left_rank, halves[left][1]
                left_rank = ranks.get(left, -inf)
            elif right_rank > -inf:
                right_taken, right = right_rank, halves[right][0]
                right_rank = ranks.get(right, -inf)
            else:
                return True

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; a character outside the vocabulary is one of its own."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for piece in self.halves:
                self.automaton.add_word(piece, len(piece) - 1)
            self.automaton.make_automaton()
        # The longest piece at each position: matches come in the order of their ends.
        longest = {last - length: last + 1 for last, length in self.automaton.iter(text)}
        failed = bytearray(len(text) + 1)
        pieces: list[str] = []
        agree = self.pairs
        at = 0
        while at < len(text):
            piece = text[at : longest.get(at, at + 1)]
            while failed[at + len(piece)] or pieces and not agree[pieces[-1], piece]:
                if len(piece) > 1:
                    piece = self.shorter[piece]
                    continue
                failed[at] = 1
                if not pieces:
                    raise ValueError(f"no encoding found for {text[:50]!r}")
                piece = pieces.pop()
                at -= len(piece)
            pieces.append(piece)
            at += len(piece)
        return pieces

    def _encode_word(self, word: str) -> bytes:
        ids = array("I")
        for piece in self.split(word):
            known = self.ids.get(piece)
            if known is None:
                ids.extend(self.byte_ids[b] for b in piece.encode())
            else:
                ids.append(known)
        if len(self.words) >= MEMO_ENTRIES:
            self.words.clear()
        packed = ids.tobytes()
        if len(word) <= 40:
            self.words[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` between the begin and end ids, as unsigned 32-bit integers."""
        parts = [array("I", [self.begin]).tobytes()]
        if text:
            known, make = self.words.get, self._encode_word
            marked = SPACE + text.replace(" ", SPACE)
            parts += [known(word) or make(word) for word in self.words_of(marked)]
        parts.append(array("I", [self.end]).tobytes())
        return b"".join(parts)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, without the space that encoding put before it.

        Bytes that aren't UTF-8 become one replacement character each.
        """
        ids = array("I", packed)
        raw = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if self.surfaces[i]), None)
        raw = raw[first in self.leading :]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _lenient(raw)


def _lenient(raw: bytes) -> str:
    out = []
    while raw:
        try:
            out.append(raw.decode())
            break
        except UnicodeDecodeError as wrong:
            out += [raw[: wrong.start].decode(), REPLACEMENT]
            raw = raw[wrong.start + 1 :]
    return "".join(out)


def read_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model file from any path that Spark or this process can read."""
    return PieceModel(read_bytes(spark, path))


def encode_and_decode(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``ids`` (packed little-endian unsigned 32-bit ids with begin and end),
    ``n_tokens`` and ``decoded``, the text that the ids decode to.

    A null text counts as empty: two ids and an empty decoded text. Columns of
    these names are replaced, others stay. The vocabulary, of a fixed size, is
    broadcast; texts are never cut, and no rows are moved.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value

        def apply(value: str | None) -> tuple:
            ids = own.encode(value or "")
            return ids, len(ids) // 4, own.decode(ids)

        return apply

    return with_results(docs, text, start, "ids binary, n_tokens bigint, decoded string")
