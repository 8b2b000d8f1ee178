"""The operators applied to whole tables of a folder, each with its result in brief.

Each function takes ``(spark, folder)``, reads what it needs from the folder's tables
and returns one row for each document or page. Texts, spans and payloads are summed up
as counts and digests, so that results can be compared without them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import quality_rules as quality
from eventide.llm import token_alignment as alignment
from eventide.llm import toxicity, url_rules, warc
from eventide.llm.batches import read_bytes, stored
from eventide.llm.contamination import find_benchmark_passages
from eventide.llm.language_model import score_documents
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.pieces import encode_and_decode, read_model
from eventide.llm.ranked_search import search
from eventide.llm.secret_scan import PATTERNS, find_secrets
from eventide.llm.sharding import shard_documents
from eventide.session import fresh_dir
from eventide.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
SHARDS = 40
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _model_path(name: str = PIECE_MODEL) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's token ids and the text they decode to, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, read_model(spark, _model_path())).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.UrlRules(URL_RULES)).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and decision for each document: first low quality, then toxic."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").selectExpr("doc_id", "1 - quality as junk", "toxic")
    chain = toxicity.train_chain(toxicity.label_share(docs, labels), ["junk", "toxic"])
    return toxicity.score_toxicity(docs, chain, ["doc_id"])


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones once, and read the archives back."""
    pages = _table(spark, folder, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    known = warc.first_of_equal(pages, "page_id", "payload")
    archives = warc.write_archives(
        known.select(
            F.col("page_id").cast("string").alias("record_id"),
            "url",
            "payload",
            F.when(F.col("page_id") > F.col("first_id"), F.col("first_id").cast("string"))
            .alias("refers_to"),
        ),
        fresh_dir(spark, "archives"),
    )
    records = warc.read_archives(stored(archives, "archive-list"), payloads=False)
    return records.where("reason is null").select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of near equal bytes, each with its place in the shard."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    placed = shard_documents(docs, SHARDS, fresh_dir(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    return find_secrets(docs).select(
        "doc_id",
        *counts,
        F.sha2(joined(of(*PATTERNS)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it stands for it."""
    found = near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether fixed and learned rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = quality.judge_documents(docs, _table(spark, folder, "labels"), ["doc_id"])
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return judged.select(
        "doc_id",
        *quality.COUNTS,
        failed.alias("base_failed"),
        (~failed & F.col("rule").isNull()).alias("kept"),
        "rule",
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with benchmark items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a bigram model of all documents."""
    return score_documents(_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return search(docs, _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes.

    The sources, in the order of their names, weigh 3, 1, 2, 3, 1, 2 and so on. The mix
    has one and a half times the words of all documents, no source more than twice its own.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    mixed = mix_sources(
        _table(spark, folder, "documents").select("doc_id", "source", "text"),
        lambda sources: sources.withColumn("weight", F.get(F.array(*map(F.lit, (3, 1, 2))), place % 3)),
        share=1.5,
        most=2.0,
    )
    taken = F.col("size") * F.col("copies")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies' tokens line up in each document, and how usual its links are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    a, b = (
        kind(read_bytes(spark, _model_path(name)))
        for kind, name in ((alignment.ByteTokens, BYTE_MODEL), (alignment.PieceTokens, PIECE_MODEL))
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(
        alignment.align_tokens(docs, a, b).drop("text").withColumn("groups", digest), "aligned"
    )
    scored = alignment.score_links(aligned, alignment.link_counts(aligned))
    return scored.withColumnRenamed("groups", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
