"""Learned decision lists over text statistics.

Sequential covering: grow a conjunction of thresholds that best separates bad from
good labelled documents, prune it on rows held out for that, keep it if it is precise
enough, set aside what it covers, and go on. The list is one conditional expression,
so every document is judged by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import stored, unused_name

#: Labelled rows that rules are learned from; of more, a share by hash is taken.
MAX_LABELLED = 200_000
CUTS = 24
MAX_RULES, MAX_CONDITIONS = 10, 3
#: Share of bad ones among held-out rows that a rule must reach, and fewest rows.
PRECISION, FEWEST = 0.97, 5

WINDOW = 8
_SPACE = r"[ \t-\r]+"

#: Repeated 8-word windows, from the array ``words``: each window is hashed. If all
#: hashes differ, no word counts; else windows are sorted by hash, those with an equal
#: neighbour keep their places, and the words that these cover are summed up. (A
#: ``transform`` over an array of one element names a value that is used often.)
_REPEATED = f"""
transform(array(transform(words, w -> xxhash64(w))), h ->
  transform(array(transform(sequence(1, greatest(1, size(h) - {WINDOW - 1})),
                            i -> xxhash64(slice(h, i, {WINDOW})))), found ->
    if(size(h) < {WINDOW} or size(array_distinct(found)) = size(found), 0L,
      transform(array(array_sort(transform(found, (x, i) -> struct(x as x, i as i)))), s ->
        aggregate(
          array_sort(transform(
            filter(s, (e, i) -> coalesce(get(s, i - 1).x = e.x, false)
                             or coalesce(get(s, i + 1).x = e.x, false)),
            e -> e.i)),
          struct(0L as n, {-WINDOW} as last),
          (sum, i) -> struct(sum.n + least({WINDOW}, i - sum.last) as n, i as last)).n
      )[0]))[0])[0]
"""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = [
    "n_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
    "distinct_share", "upper_share", "mark_share",
]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns ``COUNTS`` and ``FEATURES``; columns of their names are replaced.

    ``n_words`` are parted by ASCII white space; ``n_symbols`` are any of
    ``#*$%&|<>``; ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` lie in 8-word windows that occur twice or more. A null text counts
    as empty. Shares of nothing are 0.
    """
    whole, found, lines = (unused_name(docs, x) for x in ("whole", "found", "lines"))
    words = f"filter(split({whole}, '[ \\\\t-\\\\r]+'), w -> w <> '')"
    rest = lambda chars: F.length(F.regexp_replace(whole, chars, ""))
    share = lambda part, of: F.coalesce(F.try_divide(part, of), F.lit(0.0))
    spoken = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(r"[^ \t-\r]")))
    counted = docs.withColumn(whole, F.coalesce(text, F.lit(""))).withColumns({
        found: F.expr(f"""transform(array({words}), words -> struct(
            size(words) as n, size(array_distinct(words)) as kinds, {_REPEATED} as repeated))[0]"""),
        lines: F.transform(F.array(spoken), lambda x: F.struct(
            F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))[0],
        "word_chars": rest(r"[ \t-\r]+").cast("bigint"),
        "n_symbols": (F.length(whole) - rest(r"[#*$%&|<>]+")).cast("bigint"),
        "upper_share": F.length(whole) - rest(r"\p{Lu}+"),
        "mark_share": F.length(whole) - rest(r"\p{Punct}+"),
    })
    return counted.withColumns({
        "n_words": F.col(found).n.cast("bigint"),
        "n_dup_lines": (F.col(lines).n - F.col(lines).kinds).cast("bigint"),
        "n_repeat_words": F.col(found).repeated,
        "word_length": share("word_chars", F.col(found).n),
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share(F.col(lines).n - F.col(lines).kinds, F.col(lines).n),
        "repeat_share": share(F.col(found).repeated, F.col(found).n),
        "distinct_share": share(F.col(found).kinds, F.col(found).n),
        "upper_share": share("upper_share", "word_chars"),
        "mark_share": share("mark_share", "word_chars"),
    }).drop(whole, found, lines)


@dataclass(frozen=True)
class Condition:
    """``feature`` up to ``cut`` (``above``: beyond it)."""

    feature: str
    above: bool
    cut: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.6g}"


def _covered(rule: list[Condition]) -> Column:
    holds = F.lit(True)
    for condition in rule:
        holds = holds & condition.holds()
    return holds


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], list[int]]:
    """Good and bad rows by feature and by how many cuts lie below the value."""

    def place(name: str) -> Column:
        below = F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut < F.col(name))
        return F.struct(F.lit(name).alias("feature"), F.size(below).alias("k"))

    places = [place(name) for name in cuts]
    by = rows.select("bad", F.inline(F.array(*places))).groupBy("feature", "k")
    bad = F.sum(F.col("bad").cast("int"))
    return {
        (r["feature"], r["k"]): [r["good"], r["bad"]]
        for r in by.agg(bad.alias("bad"), (F.count("*") - bad).alias("good")).collect()
    }


def _best(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, int] | None:
    """The condition that gains most information about bad rows, and good ones left."""
    counts, best = _counts(rows, cuts), None
    for name, own in cuts.items():
        table = [counts.get((name, k), [0, 0]) for k in range(len(own) + 1)]
        good, bad = (sum(column) for column in zip(*table))
        if not bad:
            return None
        for k, cut in enumerate(own):
            below = [sum(column) for column in zip(*table[: k + 1])]
            for above in (False, True):
                g, b = (good - below[0], bad - below[1]) if above else below
                if b >= FEWEST:
                    gain = b * (log2(b / (g + b)) - log2(bad / (good + bad)))
                    if best is None or gain > best[0] + 1e-9:
                        best = gain, Condition(name, above, cut), g
    return best[1:] if best and best[0] > 0 else None


def learn_rules(labelled: DataFrame, precision: float = PRECISION) -> list[list[Condition]]:
    """Rules that documents to be rejected fulfil, from ``FEATURES`` and ``bad``.

    A third of the rows (by hash) prunes and tests what the others grow. Each step is
    one grouped count; only counts by feature and threshold come to the driver. No bad
    rows, or no precise rule, gives an empty list, which rejects nothing.
    """
    rows = stored(
        labelled.select("bad", *(F.col(f).cast("double").alias(f) for f in FEATURES))
        .withColumn("held_out", F.pmod(F.xxhash64(*FEATURES), F.lit(3)) == 0),
        "labelled",
    )
    points = F.percentile_approx
    at = [F.lit(k / (CUTS + 1)) for k in range(1, CUTS + 1)]
    of = lambda bad: rows.where(F.col("bad") == bad).agg(
        *(points(f, F.array(*at), 10_000).alias(f) for f in FEATURES)
    ).head()
    quantiles = of(True), of(False)
    cuts = {f: sorted({x for q in quantiles for x in q[f] or []}) for f in FEATURES}
    cuts = {f: own for f, own in cuts.items() if own}
    rules: list[list[Condition]] = []
    while cuts and len(rules) < MAX_RULES:
        left = rows
        for rule in rules:
            left = left.where(~_covered(rule))
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            found = _best(left.where(~F.col("held_out") & _covered(rule)), cuts)
            if found is None:
                break
            rule.append(found[0])
            if not found[1]:
                break
        # Prune: of the conjunction's beginnings, the one that does best on held-out rows.
        sums = [
            F.count_if(_covered(rule[:n]) & (F.col("bad") == bad)).alias(f"{n}_{bad}")
            for n in range(1, len(rule) + 1)
            for bad in (True, False)
        ]
        if not sums:
            break
        tested = left.where("held_out").agg(*sums).head()
        score = lambda n: (tested[f"{n}_True"] - tested[f"{n}_False"]) / max(
            1, tested[f"{n}_True"] + tested[f"{n}_False"]
        )
        kept = max(range(1, len(rule) + 1), key=lambda n: (score(n), -n))
        bad, good = tested[f"{kept}_True"], tested[f"{kept}_False"]
        if bad < FEWEST or bad < precision * (bad + good):
            break
        rules.append(rule[:kept])
    return rules


def fired_rule(rules: list[list[Condition]]) -> Column:
    """The text of the first rule that a row fulfils, in order; null where none does."""
    chain = F.lit(None).cast("string")
    for rule in reversed(rules):
        chain = F.when(_covered(rule), " and ".join(map(str, rule))).otherwise(chain)
    return chain


def judge_documents(
    docs: DataFrame, labels: DataFrame, keep: list[str], max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """The columns ``keep`` and statistics of all ``docs``, and the ``rule`` that rejects them.

    Rules are learned from ``labels`` (doc_id, quality: 0 is bad) on at most about
    ``max_labelled`` rows, chosen by a hash of the id. ``rule`` is null for good documents.
    """
    keep = [c for c in keep if c not in {*COUNTS, *FEATURES, "rule"}]
    by = unused_name(docs, "by_id")
    rows = text_statistics(docs.withColumn(by, F.col("doc_id")))
    rows = stored(rows.select(by, *keep, *dict.fromkeys(COUNTS + FEATURES)), "statistics")
    usable = labels.where("quality is not null and doc_id is not null")
    share = min(1.0, max_labelled / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    bad = chosen.select(F.col("doc_id").alias(by), (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(rows.select(by, *FEATURES).join(bad, by))
    return rows.withColumn("rule", fired_rule(rules)).drop(by)


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that a learned rule rejects; keep all columns of the others."""
    held = unused_name(docs, "held")
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias(held))
    return judge_documents(packed, labels, [held]).where("rule is null").select(f"{held}.*")
