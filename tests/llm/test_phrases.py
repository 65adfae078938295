"""Phrase mining against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from larder.llm import phrases
from larder.llm.phrases import collocations

DOCS = "doc_id bigint, text string, lang string, phrase string, size int"


def made_up_documents() -> list[tuple]:
    """Texts drawn from few words, so that many sequences repeat and scores tie."""
    draw = random.Random(7)
    words = ["new", "New", "york", "city", "of", "the", "é", "日本", "don't", "a-b", "x" * 300]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ; ", "\r\n", "\x1c"]
    rows = [(k, "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(1, 60))),
             draw.choice(["en", "fr", None]), None, 1) for k in range(150)]
    odd = [(200, None, "en", None, 1), (201, "", "de", None, 1), (202, None, "es", None, 1),
           (None, "new york " * 20, "en", None, 1), (203, "the " * 5_000, "en", None, 1)]
    return rows + odd + rows[:5]


def expected(rows: list[tuple], top: int, fewest: int = 10) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for _, text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(
                    tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    results = []
    for lang, found in counts.items():
        longer: Counter = Counter()
        for phrase, a in found.items():
            if len(phrase) == 3 and a >= fewest:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= fewest and 100 * longer[phrase] < 50 * a:
                score, _, left, right = min(
                    (10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                     found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        results += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                    for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(results)


@pytest.mark.parametrize(("top", "width"), [(2000, 64), (7, 64), (2000, 6)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, top, width):
    """With 6-bit fingerprints nearly all of them stand for several sequences."""
    monkeypatch.setattr(phrases, "BLOCK", 1000)
    monkeypatch.setattr(phrases, "HELD", 3000)
    rows = made_up_documents()
    found = collocations(spark.createDataFrame(rows, DOCS), top=top, width=width)
    assert sorted(tuple(row) for row in found.collect()) == expected(rows, top)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    """Counts that only a very large corpus reaches are made up here."""
    rows = [("en", "a b", 2, 3_000_000_001), ("en", "a", 1, 4_000_000_003), ("en", "b", 1, 5_000_000_007)]
    table = spark.createDataFrame(rows, "lang string, phrase string, size int, n bigint")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: table)
    found = collocations(spark.createDataFrame([(1, "a b", "en", None, 1)], DOCS)).collect()
    assert [row["score"] for row in found] == [
        10**6 * 3_000_000_001**2 // (4_000_000_003 * 5_000_000_007)]
