"""Documents that the tests build: ordinary, repeated, empty, null and odd ones."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone light under seven walk green paper open cold idea north sound table glass".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (20, 90, 150)]
    far = " ".join(base[:100] + prose(2, 100).split())
    made = [
        prose(3, 60), prose(3, 60), *near, " ".join(base), far, None, None, "", " \n\t", "one",
        "One", "two words", "ßtraße ﬁ 日本語 😀 \x00 \u2581x", "a " * 3000, prose(4, 9) + "\n" + prose(4, 9),
        "same line here\nsame line here\n\n\nother", "X" * 5000, "#$% <tag> | &", prose(5, 4000),
    ]
    return [(k + 1, text) for k, text in enumerate(made)] + [(None, prose(6, 30)), (3, near[0])]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with more columns, whose names the operators also use."""
    rows = [(i, t, "kept", k) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, items string, n_words int")
