"""Operators that compare rows with each other, against brute force on small tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from larder.llm import (
    graph, jaccard_join, language_id, quality, repeated_spans, vector_dedup, web_archive,
)

DOCS = "doc_id bigint, text string, key string, node int"


def roots(nodes: list, links: list[tuple]) -> dict:
    """The smallest node that each node reaches."""
    first = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(first[a], first[b])
            changed |= first[a] != least or first[b] != least
            first[a] = first[b] = least
    return first


def corpus() -> list[tuple]:
    """Texts with exact copies, near copies, shared passages, repeats and odd rows."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = draw.choices(words, k=40)
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three"]
    for _ in range(25):
        base = draw.choices(words, k=draw.randint(5, 250))
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 4)):
            near = list(base)
            for _ in range(draw.randint(0, 4)):
                near[draw.randrange(len(near))] = draw.choice(words)
            texts.append("  ".join(near))
        texts.append(" ".join([*base[:20], *passage, *base[20:40]]))
    return [(k, text, "k", 1) for k, text in enumerate(texts)] + [(len(texts), " ".join(passage * 3), "k", 1)]


def test_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [
        (k, k + 1) for k in range(1000, 1060)] + [(2000, k) for k in range(2001, 2100)]
    edges = spark.createDataFrame([*links, (None, 5)], "a bigint, b bigint")
    found = {row.node: row.component for row in graph.components(edges).collect()}
    nodes = sorted({node for link in links for node in link})
    assert {node: found.get(node, node) for node in nodes} == roots(nodes, links)


def test_similar_documents(spark):
    rows = corpus()
    for n, percent in ((3, 90), (5, 80)):
        sets = {}
        for doc_id, text, _, _ in rows:
            words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
            sets[doc_id] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        links = [(a, b) for a in sets for b in sets if a < b and sets[a]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        docs = spark.createDataFrame([*rows, (None, "one", "k", 1)], DOCS)
        found = {row.doc_id: row for row in jaccard_join.similar_documents(docs, n, percent).collect()}
        first = roots(list(sets), links)
        assert {k: found[k].component_id for k in sets} == first
        assert {k: found[k].n_shingles for k in sets} == {k: len(s) for k, s in sets.items()}
        assert found[None].component_id is None
    kept = jaccard_join.keep_one_of_each(docs, 5, 80)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(first.values()))


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 3)
    base = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join([*base[:k * 7], f"new{k}", *base[k * 7 + 1:]]), "k", 1) for k in range(20)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, DOCS), 3, 90).collect()
    assert {row.component_id for row in found} == {0}


def test_repeated_passages(spark):
    rows, seen, expected = corpus(), set(), {}
    for doc_id, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(word for word, g in zip(words, gone, strict=True) if not g)
        expected[doc_id] = (len(words), sum(gone), kept)
    docs = spark.createDataFrame(rows, DOCS)
    found = repeated_spans.remove_repeated(docs).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept) for row in found} == expected
    assert repeated_spans.remove_repeated(docs.limit(0)).count() == 0


def test_similar_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 16))
    vectors = [*base, *(base[:30] + 0.08 * draw.normal(size=(30, 16))), *base[:10] * 2, *[base[0]] * 5]
    labels = [k % 2 for k in range(60)] + [k % 2 for k in range(30)] + [k % 2 for k in range(10)] + [0] * 5
    rows = [(k, [float(x) for x in v], label) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None),
           (904, [None, 1.0], 0), (905, [], 0), (906, [1.0, 2.0], 0)]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    first = roots(list(range(len(rows))), list(zip(*np.nonzero(linked), strict=True)))
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    found = {row.vec_id: row for row in vector_dedup.similar_vectors(table).collect()}
    for k in range(len(rows)):
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (
            linked[k].sum(), first[k], first[k] == k)
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 907))
    assert vector_dedup.similar_vectors(table.limit(0)).count() == 0


def test_web_archive(spark, scratch):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "<p>a</p>"]
    rows = [(k + 1, f"http://x.example/{k}", text, "s") for k, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, sha256 string")
    web_archive.write_archive(pages, f"{scratch}/archive")
    found = {row.page_id: row for row in web_archive.read_index(spark, f"{scratch}/archive").collect()}
    first = {text or "": k for k, _, text, _ in reversed(rows)}
    for page_id, _, text, _ in rows:
        payload, row = (text or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        response = first[text or ""] == page_id
        assert (row.record_type, row.refers_to) == (
            ("response", None) if response else ("revisit", first[text or ""]))
    web_archive.export_warc(spark, f"{scratch}/archive", f"{scratch}/warc")
    records = 0
    for file in Path(f"{scratch}/warc").glob("part-*"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            data, records = rest[size + 4:], records + 1
    assert records == len(rows)


def test_quality_rules_hold_on_unseen_documents(spark):
    draw = random.Random(6)
    good = [" ".join(draw.choices(["the", "river", "runs", "past", "old", "mills"], k=40)) for _ in range(150)]
    poor = [" ".join(f"{word}$$$%" for word in text.split()[:30]) for text in good]
    docs = spark.createDataFrame([(k, text, "k", 1) for k, text in enumerate([*good, *poor, None, ""])], DOCS)
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") < 150).cast("int").alias("quality"))
    rows = quality.score_quality(docs, labels).collect()
    unseen = [row for row in rows if row.held_out and row.doc_id < 300]
    assert unseen and all(row.predicted == (row.doc_id < 150) for row in unseen)
    assert all(0 <= row.score <= 1 for row in rows)
    assert quality.score_quality(docs, labels.limit(0)).count() == 302
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 20)
    docs = spark.createDataFrame([(k, "the old mills", "fr" if k == 7 else "en") for k in range(2000)],
                                 "doc_id bigint, text string, lang string")
    assert language_id.learn_letters(docs)[0] == ["en", "fr"]


def test_languages(spark):
    english, french = "the river runs past the old mills and through", "la rivière coule près des vieux moulins et"
    docs = spark.createDataFrame([(1, english, "en"), (2, french, "fr"), (3, None, "fr")],
                                 "doc_id bigint, text string, lang string")
    rows = [(k, f"http://{lang}.example.org/{k}", f'<html lang="{lang}"><p>{text}</p>')
            for k, (lang, text) in enumerate([("en", english), ("fr", french)] * 6)]
    rows += [(50, "http://fr.example.org/", "<html><script>the</script>"), (51, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {row.page_id: row for row in language_id.identify_languages(pages, docs).collect()}
    assert [found[k].language for k in range(4)] == ["en", "fr", "en", "fr"]
    assert found[50].language == "fr"  # by its host alone
    assert len(found) == len(rows) and found[51].host is None
    untaught = language_id.identify_languages(pages, docs.limit(0)).collect()
    assert {row.language for row in untaught} == {None} and len(untaught) == len(rows)
