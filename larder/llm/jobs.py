"""Entry functions ``(spark, source_dir) -> DataFrame`` that apply each operator to its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    phrases,
    quality,
    repeated_spans,
    secret_scan,
    spelling,
    vector_dedup,
    web_archive,
)
from larder.llm.tables import read_corpus
from larder.session import fresh_location


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest and all spans."""
    return secret_scan.scan_secrets(read_corpus(spark, source_dir, "documents"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.duplicate_report(read_corpus(spark, source_dir, "documents"))


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again: token count and digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_corpus(spark, source_dir, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_tokens(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4,096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_corpus(spark, source_dir, "documents"), tokenizer)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to a web archive and read back: digest, type and what it revisits."""
    location = fresh_location(spark, "web_archive")
    web_archive.write_archive(read_corpus(spark, source_dir, "pages"), location)
    return web_archive.read_index(spark, location)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document scored for quality by rules learned from the labelled ones."""
    return quality.score_quality(read_corpus(spark, source_dir, "documents"),
                                 read_corpus(spark, source_dir, "labels"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word sequences."""
    return jaccard_join.similar_documents(read_corpus(spark, source_dir, "documents"), 3, 90)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the windows of 20 words that occur earlier in the corpus."""
    return repeated_spans.remove_repeated(
        read_corpus(spark, source_dir, "documents"), keep=lambda words: F.sha2(words, 256)
    ).withColumnRenamed("kept", "kept_sha256")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of at least 0.93."""
    return vector_dedup.similar_vectors(read_corpus(spark, source_dir, "embeddings"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every page, from its text, its markup and its host."""
    return language_id.identify_languages(read_corpus(spark, source_dir, "pages"),
                                          read_corpus(spark, source_dir, "documents"))


def unrepeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds, as a digest."""
    cleaned = line_dedup.drop_repeated_lines(read_corpus(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_corpus(spark, source_dir, "documents"))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent spelling it stands for."""
    return spelling.spelling_variants(read_corpus(spark, source_dir, "documents"))
