"""Hashed word shingles of whole texts, computed for a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5

#: Bytes of text hashed together; a longer text is hashed alone.
CHUNK_BYTES = 1 << 19

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array(
    [pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, kept for usual chunks."""

    def __init__(self) -> None:
        self.kept = None

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > 2 * CHUNK_BYTES:
            return self._made(n)
        if self.kept is None:
            self.kept = self._made(2 * CHUNK_BYTES)
        return self.kept

    def _made(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = (np.full(n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        up[0] = down[0] = 1
        return np.cumprod(up, out=up), np.cumprod(down, out=down)


_POWERS = _Powers()


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of each word (a run of bytes other than
    ASCII white space) of UTF-8 text."""
    raw = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    up, down = _POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(raw * up[: len(raw)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        raw = (text or "").encode().translate(_LOWER)
        if chunk and size + len(raw) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(raw)
        size += len(raw) + 1
    if chunk:
        yield chunk


def hashed_words(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of ``texts``: the hashes of all words, and where each text's begin
    (with the end of the last)."""
    for chunk in _chunks(texts):
        starts, hashes = word_hashes(b" ".join(chunk))
        yield hashes, np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in chunk)]))


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    A-Z are lower-cased. A text of one to four words has one shingle, the whole
    sequence; a text without words, or null, has none.
    """
    for hashes, first in hashed_words(texts):
        n = max(0, len(hashes) - SHINGLE_WORDS + 1)
        total = np.zeros(n, np.uint64)
        for k, place in enumerate(_PLACES):
            total += hashes[k : k + n] * place
        total = mix(total)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                found = np.sort(total[a : b - SHINGLE_WORDS + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield mix(np.sum(hashes[a:b] * _PLACES[: b - a], keepdims=True))[: b - a]
