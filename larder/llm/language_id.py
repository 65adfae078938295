"""Language identification of web pages by Bayesian evidence fusion.

Three kinds of evidence are multiplied: how likely a page's text is in each language, what its
markup declares, and how common each language is on its host.  What declarations are worth
and what hosts publish is learned from the pages themselves by grouped sums of the text
posteriors.  A host's prior is smoothed towards that of its address suffix, and the
suffix's towards that of all pages, so that a host seen once says little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import written

# Labelled documents that each language is learned from: all of them, or about this many taken
# by a hash of the id.
TRAINING_DOCUMENTS = 4_000
BUCKETS = 1 << 15
# Pages' worth of the wider prior that is added to each host and suffix.
SMOOTHING = 5.0
# Neighbouring letter triples overlap, so each is counted as a third of an observation.
WEIGHT = 1 / 3

HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def visible_text(html: str) -> str:
    """The text of a page without markup, scripts and styles."""
    return unescape(HIDDEN.sub(" ", html))


def triple_counts(text: str) -> np.ndarray:
    """How often each bucket of letter triples occurs in a text."""
    data = np.frombuffer(f" {NOT_LETTERS.sub(' ', text).lower()} ".encode(), np.uint8).astype(np.int64)
    triples = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 40_503
    return np.bincount((triples >> 4) % BUCKETS, minlength=BUCKETS)


def learn_letters(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bucket in them, from docs (doc_id, text, lang)."""
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5  # spread evenly from 0 to 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                sums[lang] = sums.get(lang, 0) + triple_counts(text.as_py())
        for lang, counts in sums.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some)), pa.array(some), pa.array(counts[some])],
                ["lang", "bucket", "n"])

    texts = (labelled.join(F.broadcast(sizes), "lang")
             .where(place * F.col("size") <= TRAINING_DOCUMENTS).select("lang", "text"))
    # At most one row for each language and bucket.
    rows = (texts.mapInArrow(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[[langs.index(lang) for lang in rows["lang"]], rows["bucket"].to_numpy(int)] += rows["n"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(html: Column, letters: np.ndarray) -> Column:
    """For each language the log-likelihood of a page's text, the best one being 0."""
    @F.arrow_udf("array<double>")
    def weigh(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages:
            counts = triple_counts(visible_text(page.as_py()))
            some = np.flatnonzero(counts)
            likelihood = letters[:, some] @ counts[some] * WEIGHT
            rows.append(likelihood - likelihood.max())
        return pa.array(rows, pa.list_(pa.float64()))

    return weigh(F.coalesce(html, F.lit("")))


def _posterior(*evidence: Column) -> Column:
    """Probabilities of all languages from arrays of logarithms."""
    total = evidence[0]
    for more in evidence[1:]:
        total = F.zip_with(total, more, lambda a, b: a + b)
    weights = F.transform(total, lambda x: F.exp(x - F.array_max(total)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _sums(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Summed text posteriors for each group, as one array."""
    sums = F.array(*[F.sum(F.col("by_text")[k]) for k in range(count)])
    return rows.groupBy(*keys).agg(sums.alias("sums"))


def _smoothed(sums: Column, wider: Column) -> Column:
    """Shares of the languages in ``sums`` with SMOOTHING pages of the wider shares added."""
    pages = F.aggregate(sums, F.lit(SMOOTHING), lambda a, b: a + b)
    return F.zip_with(sums, wider, lambda n, share: (n + SMOOTHING * share) / pages)


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, language, probability,
    text_language, declared_language, host.

    ``docs`` (doc_id, text, lang) teaches the text model; without labelled documents every
    language is NULL.  A page without text, declaration or host is judged by what remains.
    """
    langs, letters = learn_letters(docs)
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    named = pages.select("page_id", "html", F.coalesce(declared, F.lit("")).alias("declared"),
                         F.coalesce(host, F.lit("")).alias("host"))
    if not langs:
        none = F.lit(None)
        return named.select("page_id", none.cast("string").alias("language"),
                            none.cast("double").alias("probability"),
                            none.cast("string").alias("text_language"),
                            F.nullif("declared", F.lit("")).alias("declared_language"),
                            F.nullif("host", F.lit("")).alias("host"))
    count = len(langs)
    rows = written(named.select(
        "page_id", "declared", "host", F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"),
        text_evidence(F.col("html"), letters).alias("text_log")), "page_evidence")
    rows = rows.withColumn("by_text", _posterior(F.col("text_log")))

    even = F.array(*[F.lit(1 / count)] * count)
    world = _sums(rows, [], count).select(_smoothed(F.coalesce("sums", even), even).alias("world"))
    shares = world.first()
    everywhere = F.array(*[F.lit(share) for share in (shares["world"] if shares else [1 / count] * count)])
    hosts = _sums(rows, ["suffix", "host"], count)
    suffixes = rows.groupBy("suffix").agg(F.array(*[
        F.sum(F.col("by_text")[k]) for k in range(count)]).alias("sums")).select(
        "suffix", _smoothed(F.col("sums"), everywhere).alias("wider"))
    hosts = hosts.join(suffixes, "suffix").select(
        "host", F.transform(_smoothed(F.col("sums"), F.col("wider")), lambda x: F.log(x)).alias("host_log"))
    # How often each declaration is made on pages in each language, up to a common factor.
    claims = _sums(rows, ["declared"], count).select("declared", F.when(
        F.col("declared") == "", F.array(*[F.lit(0.0)] * count)).otherwise(F.transform(
            F.zip_with(_smoothed(F.col("sums"), everywhere), everywhere, lambda a, b: a / b),
            lambda x: F.log(x))).alias("declared_log"))

    names = F.array(*map(F.lit, langs))
    fused = rows.join(hosts, "host").join(claims, "declared").withColumn(
        "fused", _posterior(F.col("text_log"), F.col("host_log"), F.col("declared_log")))

    def best(shares: str) -> Column:
        place = F.array_position(shares, F.array_max(shares)).cast("int")
        return F.element_at(names, place)

    return fused.select(
        "page_id", best("fused").alias("language"), F.array_max("fused").alias("probability"),
        best("by_text").alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared_language"),
        F.nullif("host", F.lit("")).alias("host"))
