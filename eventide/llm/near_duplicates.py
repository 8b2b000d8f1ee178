"""Groups of near-duplicate documents, by MinHash buckets and exact confirmation.

One hash of each shingle serves all bins of a signature (one-permutation hashing);
empty bins copy a random full one (optimal densification). Documents that agree in
all bins of a band meet in a bucket. Each bucket's most central document is compared
with all others, on their full shingle sets: a star instead of all pairs. Two others can
only be alike, without being tied to the centre, if they share shingles that the centre
lacks or are shorter than it; these rare pairs are then found by joins and compared too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import stored, unused_name, with_results
from eventide.llm.components import connected_components
from eventide.llm.shingles import mix, shingle_sets

#: At a similarity of 0.75, two documents share no bucket once in four million times.
BANDS, ROWS = 40, 4
BINS = BANDS * ROWS
PERCENT = 75


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of sorted distinct ``shingles`` (at least one)."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = np.zeros(BINS, bool)
    full[bins[first]] = True
    found = np.zeros(BINS, np.uint64)
    found[bins[first]] = shingles[first]
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        chosen = mix((empty + attempt * BINS).astype(np.uint64)) % np.uint64(BINS)
        hit = full[chosen]
        found[empty[hit]] = found[chosen[hit]]
        empty = empty[~hit]
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in found.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole shingle set; equal sets have equal keys."""
    total = np.sum(mix(shingles), dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _signatures(texts: Iterable[str | None]) -> Iterator[tuple]:
    for found in shingle_sets(texts):
        if len(found):
            yield len(found), set_key(found), band_keys(signature(found))
        else:
            yield 0, None, None


def _sets(texts: Iterable[str | None]) -> Iterator[tuple]:
    for found in shingle_sets(texts):
        yield set_key(found) if len(found) else None, found.view(np.int64)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    side = lambda name: sets.select(
        F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"),
        F.size("shingles").alias(f"n_{name}"),
    )
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        both.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .withColumn("common", common)
        .where(f"100 * common >= {percent} * (n_a + n_b - common)")
        .select("a", "b")
    )


def _stars(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each node beside the centres of its buckets.

    Of each pair: ``n``, the node's shingles; ``own``, those that the centre lacks;
    ``common``, the number of others; ``near``, whether the two are similar enough.
    The centre is the node that meets most others over all its buckets. So the many
    buckets of one large group mostly share a centre, from which its copies differ least.
    """
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = (
        members.join(weights, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", "node")).alias("most"))
        .select("bucket", F.col("most.node").alias("centre"))
    )
    met = members.join(centres, "bucket").where("node <> centre").select("centre", "node")
    middle = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("middle"))
    return (
        met.distinct()
        .join(sets, "node")
        .join(middle, "centre")
        .withColumn("own", F.array_except("shingles", "middle"))
        .withColumn("n", F.size("shingles"))
        .withColumn("common", F.col("n") - F.size("own"))
        .withColumn("near", F.expr(f"100 * common >= {percent} * (n + size(middle) - common)"))
        .select("centre", "node", "n", "own", "common", "near")
    )


def _unsettled(stars: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar enough to join two components of one star.

    Two sets share at most ``least(common)`` shingles with the centre and each other.
    If that is too few, they also share some of their ``own``: at least ``wanted``,
    whatever the other set is. So they still share one when each set leaves out its
    ``wanted - 1`` most frequent ones.
    """
    known = stars.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = known.groupBy("centre").agg(F.min("root").alias("x"), F.max("root").alias("y"))
    rest = stored(known.join(split.where("x <> y").select("centre"), "centre"), "unsettled")

    def fits(shared: str) -> str:
        """Whether two sets can be similar enough if they share so many ``own``."""
        both = f"least(common, common_far) + {shared}"
        return f"{100 + percent} * ({both}) >= {percent} * (n + n_far)"

    def far(rows: DataFrame, *columns: str) -> DataFrame:
        """Nodes that aren't near the centre, with names for the far side of a pair."""
        return rows.where("not near").select(
            "centre", *(F.col(c).alias(f"{c}_far") for c in ("node", "root", "n", "common", *columns))
        )

    words = rest.select(
        "centre", "node", "root", "n", "common", "near",
        F.expr(f"ceil({percent} * n / 100) - common").alias("wanted"),
        F.explode("own").alias("shingle"),
    )
    shared = words.groupBy("centre", "shingle").agg(
        F.count("*").alias("holders"), F.min("root").alias("x"), F.max("root").alias("y"),
        F.min("near").alias("all_near"),
    )
    shared = shared.where("x <> y and not all_near").select("centre", "shingle", "holders")
    order = Window.partitionBy("centre", "node").orderBy(F.desc("holders"), "shingle")
    rare = (
        words.join(shared, ["centre", "shingle"])
        .withColumn("place", F.row_number().over(order))
        .where("place >= wanted")
        .drop("wanted", "holders")
    )
    rare = stored(rare, "shared-shingles")
    # From the rarest shingle that two sets share, each has ``place`` more to share.
    by_shingle = (
        far(rare, "shingle", "place")
        .withColumnRenamed("shingle_far", "shingle")
        .join(rare, ["centre", "shingle"])
        .where("root <> root_far")
        .where(fits("least(place, place_far)"))
    )

    # Without shared ``own``: by sizes alone, of which there are few for each centre.
    sizes = rest.groupBy("centre", "n", "common").agg(F.min("near").alias("all_near"))
    far_sizes = sizes.where("not all_near").select(
        "centre", F.col("n").alias("n_far"), F.col("common").alias("common_far")
    )
    fitting = far_sizes.join(sizes.drop("all_near"), "centre").where(fits("0"))
    by_size = (
        far(rest)
        .join(fitting, ["centre", "n_far", "common_far"])
        .join(rest.select("centre", "n", "common", "node", "root"), ["centre", "n", "common"])
        .where("root <> root_far")
    )
    pair = F.least("node", "node_far").alias("a"), F.greatest("node", "node_far").alias("b")
    return by_shingle.select(*pair).union(by_size.select(*pair)).distinct()


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, root) of all links between nodes that share a bucket.

    ``members`` has a row (bucket, node, n) for each of the ``n`` nodes of a bucket.
    """
    stars = stored(_stars(members, sets, percent), "stars")
    links = stars.where("near").select(F.col("centre").alias("a"), F.col("node").alias("b"))
    roots = connected_components(links)
    more = stored(_linked(_unsettled(stars, roots, percent), sets, percent), "links")
    return roots if more.isEmpty() else connected_components(links.union(more))


def _marks(numbers: DataFrame) -> DataFrame:
    """Bitmaps in which each ``number`` has one bit."""
    return numbers.groupBy(F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    )


def _by_mark(rows: DataFrame, number: Column, marks: DataFrame, marked: bool) -> DataFrame:
    """The ``rows`` whose ``number`` is in ``marks``, or isn't. They stay where they are;
    only the bitmaps are sent to all executors."""
    block, bits = (unused_name(rows, name) for name in ("block", "bits"))
    place = F.bitmap_bit_position(number)
    byte = F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), (place % 8).cast("int"))
    return (
        rows.join(
            F.broadcast(marks.toDF(block, bits)), F.bitmap_bucket_number(number) == F.col(block), "left"
        )
        .where(F.coalesce(bit == 1, F.lit(False)) == marked)
        .drop(block, bits)
    )


def near_duplicates(
    docs: DataFrame,
    keep: list[str] | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    percent: int = PERCENT,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: the id) with each row's group.

    Added, in place of columns of the same names: ``n_shingles``, distinct five-word
    shingles; ``component_id``, the smallest id that is reached over links of at least
    ``percent`` similarity; ``is_first``, true for exactly one row of each group, of
    that id.

    A text without words, or null, has no shingles and is a group of its own. A null
    id counts as the largest. Rows of equal ids are told apart by their texts.
    """
    if percent < PERCENT:
        raise ValueError(f"signatures are made for similarities of {PERCENT} percent and more")
    keep = keep or [doc_id]
    row, node, bands = (unused_name(docs, name) for name in ("row", "node", "bands"))
    own = [c for c in keep if c not in ("n_shingles", "component_id", "is_first")]
    rows = with_results(
        docs.select(*{*own, doc_id, text}),
        text,
        lambda: _signatures,
        f"n_shingles bigint, {node} bigint, {bands} array<bigint>",
        whole_batches=True,
    )
    rows = rows.select(*{*own, doc_id}, "n_shingles", node, bands)
    rows = stored(rows.withColumn(row, F.monotonically_increasing_id()), "signatures")

    place = F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), row)
    nodes = stored(
        rows.where(F.col(node).isNotNull())
        .groupBy(F.col(node).alias("node"))
        .agg(F.min(place).alias("first"), F.count("*").alias("n")),
        "nodes",
    )
    met = rows.where(F.col(node).isNotNull()).select(
        F.col(node).alias("node"), F.col(bands).alias("bands")
    )
    met = met.distinct().select(F.explode("bands").alias("bucket"), "node")
    # Buckets of two or more texts; of those with the same texts, one.
    buckets = (
        met.groupBy("bucket")
        .agg(
            F.count("*").alias("n"), F.min("node").alias("x"), F.max("node").alias("y"),
            F.bit_xor(F.xxhash64("node")).alias("all"),
        )
        .where("x <> y")
        .groupBy("n", "x", "y", "all")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    members = stored(met.join(stored(buckets, "buckets"), "bucket"), "members")
    wanted = members.select("node").distinct().join(nodes, "node").select(
        F.col("first.id").alias("wanted")
    )
    wanted = stored(wanted, "wanted")
    # Hashes of ids leave out most other texts before the join moves them.
    places = F.lit(16 * max(1, wanted.count()))
    hashed = lambda name: F.pmod(F.xxhash64(name), places)
    source = _by_mark(
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
        hashed("id"),
        _marks(wanted.select(hashed("wanted").alias("number"))),
        True,
    )
    sets = with_results(
        source.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi"),
        "text",
        lambda: _sets,
        "node bigint, shingles array<bigint>",
        whole_batches=True,
    )
    # A filter on ``node`` would be moved below the join, and hash all texts there.
    sets = sets.select("node", "shingles").dropDuplicates(["node"])
    roots = _links(members, stored(sets, "sets"), percent)

    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = grouped.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    groups = stored(
        grouped.select("node", "root").join(firsts.where("n > 1"), "root")
        .select(F.col("node").alias(node), F.col("first.id").alias("component_id"),
                F.col(f"first.{row}").alias("_first_row")),
        "groups",
    )
    result = rows.drop("component_id", "is_first").join(groups, node, "left")
    alone = F.col("_first_row").isNull()
    return result.select(
        *own,
        "n_shingles",
        F.when(alone, F.col(doc_id)).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("_first_row") == F.col(row))).alias("is_first"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keep one row of each group of near duplicates, with all its columns."""
    row = unused_name(docs, "place")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = near_duplicates(numbered.select("doc_id", "text", row), keep=[row], percent=percent)
    others = stored(_marks(found.where("not is_first").select(F.col(row).alias("number"))), "others")
    return _by_mark(numbered, F.col(row), others, False).drop(row)
