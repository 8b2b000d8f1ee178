"""Allow and block URLs by host and path."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from eventide.llm.batches import with_results

_URL = re.compile(r"[^/?#]*")
_PATH = re.compile(r"[^?#]*")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

#: Rules that may be sent to all workers; about 1 kB of memory each.
MAX_RULES = 1_000_000


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    host = _URL.match(rest)[0] if mark else ""
    return host.translate(_LOWER), _PATH.match(rest, len(host))[0] if mark else ""


class _Node:
    __slots__ = ("next", "paths", "rule", "starts")

    def __init__(self) -> None:
        self.next: dict[str, _Node] = {}  # by host label, or by path segment
        self.paths: _Node | None = None  # below a host: its path segments
        self.rule: tuple[int, str, str] | None = None
        self.starts: dict[str, tuple[int, str, str]] = {}  # rules that end inside a segment


def _segments(path: str) -> list[str]:
    """Parts of a path, each with the slash that ends it."""
    return re.findall(r"[^/]*/|[^/]+$", path)


class UrlRules:
    """A trie over reversed host labels, then path segments.

    Each rule is (verdict, host, path). It fits its host and all subdomains, where
    the URL's path starts with the rule's. Of the rules that fit, the one with the
    longest text wins, then the one with the longer host, then a block.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> None:
        self.root, self.default = _Node(), default
        for n, (verdict, host, path) in enumerate(rules):
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule's verdict is allow or block, not {verdict!r}")
            if n >= MAX_RULES:
                raise ValueError(f"over {MAX_RULES} rules")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.next.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *whole, last = _segments(path) or [""]
            for segment in [*whole, last] if last.endswith("/") else whole:
                node = node.next.setdefault(segment, _Node())
            rule = (len(host) + len(path), host + path, verdict)
            if last.endswith("/"):
                node.rule = max(node.rule or rule, rule, key=lambda r: r[2])
            else:
                node.starts[last] = max(node.starts.get(last, rule), rule, key=lambda r: r[2])

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        """Host, path, the winning rule's text (or None) and the verdict."""
        host, path = split_url(url)
        segments = _segments(path)
        best, found = (-1,), (None, self.default)
        node = self.root
        for depth, label in enumerate(reversed(host.split("."))):
            node = node.next.get(label)
            if node is None:
                break
            if node.paths is None:
                continue
            for length, text, verdict in self._fitting(node.paths, segments):
                rank = (length, depth, verdict)
                if rank > best:
                    best, found = rank, (text, verdict)
        return host, path, *found

    @staticmethod
    def _fitting(node: _Node, segments: list[str]) -> Iterable[tuple[int, str, str]]:
        for segment in [*segments, ""]:
            if node.rule:
                yield node.rule
            if node.starts:
                starts = (segment[:k] for k in range(len(segment) + 1))
                yield from (node.starts[s] for s in starts if s in node.starts)
            node = node.next.get(segment)
            if node is None:
                return


def judge_urls(pages: DataFrame, rules: UrlRules, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``.

    A null URL, or one without ``://``, has an empty host and path and gets the
    default verdict. Columns of these names are replaced. The trie, of at most
    ``MAX_RULES`` rules, is broadcast; rows stay where they are.
    """
    shared = pages.sparkSession.sparkContext.broadcast(rules)
    fields = "host string, path string, rule string, verdict string"
    return with_results(pages, url, lambda: shared.value.judge, fields)
