"""A pipeline that turns a folder of raw documents into packed training sequences.

Each stage takes (spark, docs, source_dir) and returns a DataFrame.  Every stage but the last
returns documents with their original columns; its result is written as Parquet and read
again as the next stage's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larder.llm import exact_dedup, jaccard_join, packing, quality, secret_scan
from larder.llm.tables import read_corpus, written


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_corpus(spark, source_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word sequences."""
    return jaccard_join.keep_one_of_each(docs, n=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials cut out of their texts."""
    return secret_scan.redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of at most 4,096."""
    return packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("good_quality", good_quality),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_corpus(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
