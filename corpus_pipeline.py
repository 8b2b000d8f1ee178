"""From raw documents to token ids: filter, de-duplicate, clean and encode.

Each stage takes (spark, docs, folder) and returns all rows that it keeps. ``run``
writes each stage's result to the session's shared folder before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.batches import stored
from eventide.llm.contamination import without_benchmark_passages
from eventide.llm.near_duplicates import without_near_duplicates
from eventide.llm.pieces import encode_and_decode, read_model
from eventide.llm.quality_rules import without_rejected
from eventide.llm.queries import PIECE_MODEL
from eventide.llm.secret_scan import mask_secrets
from eventide.sources.tables import table_path


def reject_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that learned quality rules reject."""
    return without_rejected(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_and_decode(docs, read_model(spark, path))


STAGES = [
    ("quality rules", reject_bad),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
