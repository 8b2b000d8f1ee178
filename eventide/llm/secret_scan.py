"""Find credentials in texts.

Fixed patterns find common forms. Beyond them, a string in a sensitive context is
reported if it is new: compressed after the text before it, with a dictionary of
identifiers, it takes nearly as many bytes as it has. Names and repeated strings
take few. A string of letters alone must also be unlike words in its pairs of letters,
since the dictionary can't hold all long words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import with_results

#: Each kind's pattern; the secret itself is the last group, or else the match.
PATTERNS = {
    "assign": re.compile(
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
ASSIGNED_CHARS = 6

#: Strings that may be secrets, and words that make their context sensitive.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(
    r"(?ai)key|secret|token|passw|passphrase|pwd|auth|bearer|credential|private|signature"
)
CONTEXT_CHARS = 60
SURROUNDING_CHARS = 2_000

#: New bytes for each character of a candidate from which it is reported.
NOVELTY = 0.8

#: Long candidates are measured in pieces of about so many characters: over more, the
#: compressor also gains from the small alphabet of random keys.
PIECE_CHARS = 40

#: Parts of names in code and configuration that aren't secrets.
IDENTIFIERS = """
abstract access account action address admin algorithm api application args array async
attribute authentication authorization await base64 bearer binary boolean buffer build byte
cache callback certificate channel character class client cluster column command component
config configuration connection const constant constructor container content context controller
cookie count create credential current database date debug default delete description
development directory document domain element email enable encoding encryption endpoint engine
environment error event exception expected export factory false field file filter format
function generate get handler header hostname http https identifier implementation import index
initialize input instance integer interface internal invalid iterator json key label language
length library list listener local location login manager mapping message metadata method
middleware model module name namespace network node null number object option output package
parameter parent parser password path pattern permission pipeline placeholder policy port
prefix private process production profile project property protocol provider proxy public query
queue random read record reference refresh region registry release remote repository request
required resource response result return role route runtime sample schema scope secret
security select sequence serialize server service session set settings signature size source
staging start state static status storage stream string structure system table target task
template temporary test thread time timeout timestamp token transaction true type undefined
unique update upload url user username utility validate value variable vector version view
visible warning width window worker workspace write your_api_key_here example changeme
ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789
"""

#: Ordinary words of several languages, for the pairs of letters that words have.
WORDS = """
although answer because between bought building children country daughter different enough
evening everything example family following friend government height however important journey
knowledge language laughter light little machine measure misunderstanding morning mountain nothing
people picture question quickly reason responsibility school science something straightforward
strength thought through together tomorrow uncharacteristically understand weather whether without
abschluss arbeit aufgabe bedeutung beispiel bewusstsein deutschland entwicklung erfahrung freundschaft
geschwindigkeit gesellschaft gesundheit jahrhundert krankenhaus landwirtschaft menschen nachricht
rechtsschutz schiffahrt selbstverständlich sprache straße unabhängigkeit verantwortung versicherung
wirtschaft wissenschaft zeitung zukunft zwischen
aujourd beaucoup bibliothèque changement connaissance développement environnement gouvernement
heureusement jeunesse longtemps malheureusement naissance pourquoi quelque rapidement toujours
travail vraiment
ahora ayuntamiento ciudad conocimiento desarrollo español funcionamiento gobierno izquierda mujer
pequeño pueblo responsabilidades siempre también trabajo universidad verdadero
"""

#: Share of a string's pairs of letters that words have, from which it is like them.
LIKE_WORDS = 0.8


class SecretFinder:
    """Finds spans (kind, start, end, start of the secret itself), in characters."""

    def __init__(self, novelty: float = NOVELTY, identifiers: str = IDENTIFIERS) -> None:
        words = identifiers.split()
        forms = (str.lower, str.upper, str.capitalize)
        known = "_".join(words) + "".join(f(w) for f in forms for w in words)
        primer = zstandard.ZstdCompressionDict(
            known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.pack = zstandard.ZstdCompressor(level=3, dict_data=primer).compress
        self.novelty = novelty
        self.letter_pairs = {
            word[k : k + 2] for word in re.findall("[a-z]+", (identifiers + WORDS).lower())
            if word != "abcdefghijklmnopqrstuvwxyz" for k in range(len(word) - 1)
        }

    def like_words(self, letters: str) -> bool:
        """Whether ``letters`` has the pairs of letters of words, in whatever case."""
        low = letters.lower()
        known = sum(low[k : k + 2] in self.letter_pairs for k in range(len(low) - 1))
        return known >= LIKE_WORDS * (len(low) - 1)

    def new_bytes(self, before: str, candidate: str) -> int:
        """Bytes that the pieces of ``candidate`` each add to the compressed text before it."""
        n = max(1, round(len(candidate) / PIECE_CHARS))
        cuts = [k * len(candidate) // n for k in range(n + 1)]
        packed = sum(len(self.pack((before + candidate[a:b]).encode())) for a, b in zip(cuts, cuts[1:]))
        return packed - n * len(self.pack(before.encode()))

    def find(self, text: str | None) -> list[tuple[str, int, int, int]]:
        if not text:
            return []
        found = []
        for kind, pattern in PATTERNS.items():
            for m in pattern.finditer(text):
                secret = m.start(pattern.groups)
                if kind != "assign" or m.end() - secret >= ASSIGNED_CHARS:
                    found.append((kind, m.start(), m.end(), secret))
        starts, ends = _covered((a, b) for _, a, b, _ in found)
        for m in _CANDIDATE.finditer(text):
            start, end = m.span()
            k = bisect_right(ends, start)
            if k < len(ends) and starts[k] < end:
                continue
            if not _SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), start):
                continue
            before = text[max(0, start - SURROUNDING_CHARS) : start]
            if self.new_bytes(before, m[0]) >= self.novelty * len(m[0]) and not (
                m[0].isalpha() and self.like_words(m[0])
            ):
                found.append(("novel", start, end, start))
        order = [*PATTERNS, "novel"]
        return sorted(found, key=lambda x: (x[1], order.index(x[0])))


def _covered(spans: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover, in order."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_secrets(docs: DataFrame, text: str = "text", novelty: float = NOVELTY) -> DataFrame:
    """Add ``secrets``: kind, start, end (exclusive) and secret_start, in characters.

    They are ordered by start, then kind (assign, access, hex, novel). Spans of
    different kinds may overlap, but ``novel`` ones only add to the others. A null or
    empty text has none. A column ``secrets`` of the input is replaced.
    """
    return with_results(
        docs,
        text,
        lambda: lambda value, find=SecretFinder(novelty).find: (find(value),),
        "secrets array<struct<kind: string, start: int, end: int, secret_start: int>>",
    )


def mask(text: str | None, spans: list[tuple[str, int, int, int]], by: str) -> str | None:
    """Replace each secret by ``by``; overlapping ones together."""
    out, done = [], 0
    for start, end in sorted((secret, end) for _, _, end, secret in spans):
        if end > done:
            if start >= done:
                out += [text[done:start], by]
            done = end
    return "".join(out) + text[done:] if out else text


def mask_secrets(
    docs: DataFrame, text: str = "text", by: str = "[SECRET]", novelty: float = NOVELTY
) -> DataFrame:
    """Replace the secrets in ``text`` by a mark. Rows and other columns stay."""

    def start():
        find = SecretFinder(novelty).find
        return lambda value: (mask(value, find(value), by),)

    return with_results(docs, text, start, f"`{text}` string").select(docs.columns)
