"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from larder.llm import spelling
from larder.llm.spelling import spelling_variants

DOCS = "doc_id bigint, text string, word string, n int"


def made_up_documents() -> list[tuple]:
    """Texts with misspelt words in uneven numbers."""
    draw = random.Random(5)
    words = ["Separate", "definitely", "aaaaaa", "façade", "ÀÉÎÕÜ", "accommodate", "x×÷yz"]
    letters = "abcdeéÿxyz"

    def misspelt(word: str) -> str:
        for _ in range(draw.choice([0, 0, 0, 1, 1, 2, 3])):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", draw.choice(letters), draw.choice(letters) + word[at]]
                                           ) + word[at + 1:]
        return word

    rows = [(k, draw.choice([" ", "-", "1", "œ", "日"]).join(
        misspelt(draw.choice(words)) for _ in range(200)), None, 1) for k in range(60)]
    odd = [(100, None, None, 1), (101, "", None, 1), (102, "a bb ccc", None, 1),
           (103, f"{'q' * 5000} {'q' * 5001} " * 4, None, 1), (None, "separate " * 9, None, 1)]
    return rows + odd + rows[:3]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(
        long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(rows: list[tuple]) -> dict[str, tuple]:
    counts: Counter = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda letter: letter[0].lower(), run)
            checksum = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if checksum % 97 == 0:
                at = checksum % len(word)
                word = word[:at] + word[at + 1:]
            counts[word] += 1
    words = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    near = {a: [b for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)] for a in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    results = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        results[word] = (form, root, words[word], len(near[word]), words.get(form))
    return results


@pytest.mark.parametrize("tile", [1024, 16])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, tile):
    """Small tiles make every large block meet itself in parts."""
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "HELD", 100)
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 500)
    monkeypatch.setattr(spelling, "GROUP", 2000)
    rows = made_up_documents()
    found = spelling_variants(spark.createDataFrame(rows, DOCS)).collect()
    assert {row["word"]: tuple(row)[1:] for row in found} == expected(rows)
    assert len(found) > 100


def test_tables_without_words_give_no_rows(spark):
    for rows in ([], [(1, None, None, 1), (2, "no long words", None, 1)]):
        assert spelling_variants(spark.createDataFrame(rows, DOCS)).collect() == []
