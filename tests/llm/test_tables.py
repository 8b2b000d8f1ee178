"""Near duplicates, archives, shards, rules and scores against plain versions."""

from __future__ import annotations

import io
import re
from collections import Counter
from math import log

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import quality_rules as quality
from eventide.llm import sharding, toxicity, warc
from eventide.llm.batches import stored
from eventide.llm.components import connected_components
from eventide.llm.language_model import BACKOFF, _block_counts, score_documents
from eventide.llm.near_duplicates import near_duplicates, without_near_duplicates
from eventide.llm.toxicity import score_toxicity, train_chain
from tests.conftest import data_dir
from tests.llm.conftest import prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    """Compare all pairs; the smallest id of each row's group (None: the largest)."""
    sets = [shingles(text) for _, text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = [i for i, _ in texts]
    least = lambda k: min((i for i, g in zip(ids, group) if g == group[k] and i is not None), default=None)
    return Counter((ids[k], len(sets[k]), least(k)) for k in range(len(texts))), len(set(group))


def test_near_duplicates(spark, docs, texts):
    expected, groups = plain_groups(texts)
    found = near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected
    assert sum(r["is_first"] for r in found) == groups
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == groups
    assert near_duplicates(docs.limit(0)).collect() == []


def test_texts_stay_in_place(spark, texts, capsys):
    """Dropping near duplicates shuffles no whole rows, however large the tables are."""
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    docs = docs.withColumns({"block": F.lit(1), "bits": F.lit("x"), "place": F.lit(2)})
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = without_near_duplicates(docs)
        capsys.readouterr()
        kept.explain()
        plan = capsys.readouterr().out
        assert "Scan parquet" in plan and "Exchange hashpartitioning" not in plan
        assert kept.columns == docs.columns and kept.count() == plain_groups(texts)[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)


def test_near_duplicates_in_a_chain(spark):
    # Made up: each text changes the one before, so that the ends are unlike the middle.
    words = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(40):
        words[k * 37 % 120] = f"new{k}"
        texts.append((k, " ".join(words[: 120 - k % 3])))
    expected, groups = plain_groups(texts)
    found = near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected
    assert groups < len(texts)


def test_near_duplicates_in_a_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    expected, _ = plain_groups([(r["doc_id"], r["text"]) for r in docs.collect()])
    found = near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected


def test_components(spark):
    edges = [(9, 8), (8, 7), (7, 6), (6, 5), (1, 2), (3, 1), (4, 4), (20, 2), (20, 21)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    roots = {r["node"]: r["root"] for r in found.collect()}
    assert roots == {**dict.fromkeys((5, 6, 7, 8, 9), 5), **dict.fromkeys((1, 2, 3, 20, 21), 1)}


def record(k: int, payload: bytes) -> bytes:
    return warc.format_record(str(k), f"http://a.example/{k} x", payload, None)


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives(packed):
    # The damage is made on purpose.
    import zlib

    def member(raw):
        pack = zlib.compressobj(wbits=31)
        return pack.compress(raw) + pack.flush()

    payloads = [b"", b"abc" * 500, b"\r\n\r\nWARC/1.1\r\nno record", bytes(range(256)) * 50, b"last"]
    parts = [record(k, p) for k, p in enumerate(payloads)]
    parts = [member(p) for p in parts] if packed else parts
    whole = b"".join(parts)
    read = lambda raw: list(warc.read_records(io.BytesIO(raw)))
    assert [r["payload"] for r in read(whole)] == payloads
    start = len(parts[0]) + len(parts[1])
    broken = bytearray(whole)
    broken[len(parts[0]) + len(parts[1]) // 2] ^= 0xFF
    found = read(bytes(broken))
    gaps = [r for r in found if "reason" in r]
    assert [r["record_id"] for r in found if "reason" not in r] == ["0", "2", "3", "4"]
    assert [(r["offset"], r["length"]) for r in gaps] == [(len(parts[0]), len(parts[1]))]
    cut = read(whole[: start + 20])
    assert [r.get("record_id") for r in cut] == ["0", "1", None] and cut[2]["length"] == 20
    for junk in (read(b"junk" + whole), read(whole + b"junk")):
        assert sorted(r["length"] for r in junk if "reason" in r) == [4] and len(junk) == 6
    first = read(b"X" + whole[1:])
    assert [r.get("record_id") for r in first] == [None, "1", "2", "3", "4"]
    assert (first[0]["offset"], first[0]["length"]) == (0, len(parts[0]))
    if not packed:
        one = member(whole)
        assert [r["payload"] for r in read(one + one)] == payloads * 2
        inside = read(member(bytes(broken)))
        assert [r.get("record_id") for r in inside] == ["0", None, "2", "3", "4"]
        assert len(read(one[:-20] + member(parts[0]))) > 2
    assert read(b"") == []


def test_archives_of_a_table(spark, scratch_dir):
    rows = [(1, "u", b"x"), (2, None, b"x"), (3, "a b\r\nc", b""), (4, "u", b""), (5, "u", b"y" * 99)]
    pages = spark.createDataFrame(rows, "record_id int, url string, payload binary")
    known = warc.first_of_equal(pages, "record_id", "payload").withColumn(
        "refers_to", F.when(F.col("record_id") > F.col("first_id"), F.col("first_id").cast("string"))
    ).withColumn("record_id", F.col("record_id").cast("string"))
    archives = warc.write_archives(known, scratch_dir + "/archives", archive_bytes=300)
    listed = spark.createDataFrame(archives.collect(), archives.schema)
    found = {r["record_id"]: r for r in warc.read_archives(listed).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in found.items()} == {
        "1": ("response", None, 1), "2": ("revisit", "1", 1), "3": ("response", None, 0),
        "4": ("revisit", "3", 0), "5": ("response", None, 99),
    }
    assert bytes(found["5"]["payload"]) == b"y" * 99 and found["2"]["payload"] is None
    assert found["2"]["payload_digest"] == warc.payload_digest(b"x")
    assert found["3"]["url"] == "a%20b%0D%0Ac"
    assert warc.read_archives(listed.limit(0)).collect() == []


def test_shards(spark, docs, texts, scratch_dir):
    rows = sharding.shard_documents(docs, 4, scratch_dir + "/map").collect()
    assert len(rows) == len(texts)
    assert sorted(r["size"] for r in rows) == sorted(len((t or "").encode()) + 16 for _, t in texts)
    for shard in range(4):
        places = sorted(r["place"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places))) and places
    assert sharding.shard_documents(docs.limit(0), 4, scratch_dir + "/none").collect() == []


def test_edited_slot_map(spark):
    sizes = spark.range(400).selectExpr("int(id) as slot", "1L as n", "100 + id % 37 as bytes")
    first = sharding.map_slots(sizes, 8)
    edited = sharding.map_slots(sizes, 9, first)
    loads = lambda m: [r[0] for r in sizes.join(m, "slot").groupBy("shard").agg(F.sum("bytes")).select("sum(bytes)").collect()]
    for table, shards in ((first, 8), (edited, 9)):
        found = loads(table)
        assert len(found) == shards and max(found) < 1.03 * min(found)
    moved = first.join(edited.withColumnRenamed("shard", "now"), "slot").where("shard <> now")
    assert moved.count() <= 400 / 9 * 1.3


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_text_statistics(spark, docs):
    table = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text")
    for df in (docs, table):
        for row in quality.text_statistics(df).collect():
            assert tuple(row[c] for c in quality.COUNTS) == plain_statistics(row["text"]), row["doc_id"]


def test_learned_rules(spark):
    rows = [(k, prose(k, 50 + k % 40) if k % 5 else "BUY now!! " * (5 + k % 9)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(300)], "doc_id int, quality int")
    judged = quality.judge_documents(docs, labels, ["doc_id"])
    assert all((r["rule"] is None) == (r["doc_id"] % 5 > 0) for r in judged.collect())
    for none in (labels.limit(0), labels.where("quality = 1")):
        assert quality.without_rejected(docs, none).count() == 400


def test_language_scores(spark, docs, texts):
    words = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
    lists = [words(t) for _, t in texts]
    single = Counter(w for own in lists for w in own)
    pairs = Counter(p for own in lists for p in zip([None, *own], own))
    before = single | {None: sum(bool(own) for own in lists)}

    def plain(own):
        # The counts of all other texts.
        here = list(zip([None, *own], own))
        mine, my_pairs = Counter([None, *own]), Counter(here)
        rest = single.total() - len(own) + len(single)
        scores = [
            log((pairs[a, b] - my_pairs[a, b]) / (before[a] - mine[a]))
            if pairs[a, b] > my_pairs[a, b]
            else log(BACKOFF * (single[b] - mine[b] + 1) / rest)
            for a, b in here
        ]
        return round(sum(scores) / len(own), 6) if own else None

    for common in (100_000, 5, 0):
        found = score_documents(docs, ["doc_id", "n_words"], common=common)
        assert found.columns == ["doc_id", "n_words", "log_score"]
        got = Counter((r[0], r[1], r[2] and round(r[2], 6)) for r in found.collect())
        assert got == Counter((i, len(own), plain(own)) for (i, _), own in zip(texts, lists))


def test_garbage_scores_below_prose(spark):
    # Made up: the last text's words and pairs are its own, some of them many times.
    garbage = " ".join(f"zq{k % 40}x" for k in range(100))
    rows = [(k, prose(k, 100)) for k in range(200)] + [(200, garbage)]
    scored = score_documents(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"])
    assert scored.orderBy("log_score").head()["doc_id"] == 200


def test_scores_after_a_word_that_one_text_repeats(spark):
    # Made up: the long text of other words makes all pairs rare.
    rows = ["a " * 300 + "b", "a b", " ".join(map(str, range(500_000)))]
    scored = score_documents(spark.createDataFrame([(t,) for t in rows], "text string"), ["text"])
    found = {r["text"]: r["log_score"] for r in scored.where("n_words < 1000").collect()}
    assert found["a b"] == pytest.approx((log(1 / 2) + log(1 / 300)) / 2)


def test_scores_among_many_texts_without_words(spark):
    docs = spark.range(0, 200_000, 1, 4).selectExpr("id", "if(id % 99999 = 0, 'a b', null) AS text")
    scored = score_documents(docs, ["id"])
    assert scored.where("n_words = 0 and log_score is null").count() == 199_997
    # Each "a" begins a text, as in both others, and "b" follows it.
    assert [r["log_score"] for r in scored.where("n_words = 2").collect()] == [0.0] * 3


def test_blocks_send_each_word_and_pair_once():
    texts = [prose(k % 500, 100) for k in range(2000)]
    batch = pa.RecordBatch.from_pydict({"block": [7] * len(texts), "text": texts})
    sent = pa.Table.from_batches(_block_counts([batch], 8))
    pairs = {pair for text in texts[:500] for pair in zip(["", *text.split()], text.split())}
    packed = b"".join(sent["keys"].to_pylist() + sent["n"].to_pylist())
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 8 * len(pairs)


def test_toxicity_on_held_out_documents(spark):
    # The insults and threats are made up for the test.
    def text(k):
        insult, threat = "stupid" * (k % 4 == 0), "hurt you" * (k % 8 == 0)
        return f"{prose(k, 40)} {insult} {threat} {prose(-k, 40)}"

    rows = [(k, text(k), int(k % 4 == 0), int(k % 8 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, insult int, threat int")
    chain = train_chain(docs.where("doc_id < 400"), ["insult", "threat"])
    scored = score_toxicity(docs.where("doc_id >= 400"), chain, ["doc_id", "insult", "threat"])
    right = [(r["is_insult"] == r["insult"], r["is_threat"] == r["threat"]) for r in scored.collect()]
    assert len(right) == 200
    assert all(sum(column) >= 190 for column in zip(*right))
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert score_toxicity(empty, chain, ["doc_id"]).count() == 2


def test_word_vectors_do_not_name_their_entries(spark, monkeypatch):
    """Else every plan and file of the training would hold the whole vocabulary many times."""
    schemas = []
    keep = lambda df, name: schemas.append(df.schema.json()) or stored(df, name)
    monkeypatch.setattr(toxicity, "stored", keep)
    rows = [(prose(k, 40), k % 2) for k in range(600)]
    docs = spark.createDataFrame(rows, "text string, insult int")
    words = train_chain(docs, ["insult"]).words.vocabulary
    assert len(words) > 10 and len(schemas) == 3
    assert not any(f'"{word}"' in schema or "bag_0" in schema for word in words for schema in schemas)


def test_labelled_documents_are_read_in_all_partitions(spark):
    task = F.translate(F.spark_partition_id().cast("string"), "0123456789", "abcdefghij")
    rows = spark.range(0, 480, 1, 12).select(
        F.concat(F.lit("task"), task).alias("text"), (F.col("id") % 2).alias("insult")
    )
    assert len([w for w in train_chain(rows, ["insult"]).words.vocabulary if "task" in w]) == 12
