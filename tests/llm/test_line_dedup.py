"""Reversible line deduplication against a plain implementation."""

from __future__ import annotations

import re

import numpy as np
import pytest

from larder.llm import line_dedup
from larder.llm.line_dedup import CuckooFilter, LineIndex, drop_repeated_lines

DOCS = "doc_id bigint, text string, doc string, first int"
ODD = [
    (5, "shared line one\nown line of five\n  SHARED Line One\t\nshort\nshort", "x", 1),
    (3, "Shared Line ONE \r\n\n\nshort\nñandú ñandú", "x", 1),
    (9, "shared line one\nñandú ñandú", None, 1),
    (4, "ÑANDÚ ÑANDÚ\nnine char\nnine char", "x", 1),
    (6, "nine char\nééééééééé\n          \n", "x", 1),
    (7, "ééééééééé\n          \n", "x", 1),
    (8, None, "x", 1),
    (10, "", "x", 1),
    (None, "line of a row without id", "x", 1),
    (11, "line of a row without id\r", "x", 1),
    (12, "twice the same row\nunique " * 3, "x", 1),
    (12, "twice the same row\nunique " * 3, "x", 1),
    (13, "x" * 300_000 + "\nshared line one", "x", 1),
]


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), line.strip(" \t\n\r\x0b\x0c"))


def expected(rows: list[tuple]) -> list[tuple]:
    order = {row[0]: -1 if row[0] is None else row[0] for row in rows}
    holders: dict[str, set[int]] = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(order[doc_id])
    results = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key(line)) < 10 or min(holders[key(line)]) == order[doc_id]]
        results.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(results, key=str)


def rows_of(result) -> list[tuple]:
    return sorted((tuple(row) for row in result.collect()), key=str)


def test_lines_of_earlier_documents_go(spark):
    assert rows_of(drop_repeated_lines(spark.createDataFrame(ODD, DOCS))) == expected(ODD)


def test_an_empty_table_gives_no_rows(spark):
    assert rows_of(drop_repeated_lines(spark.createDataFrame([], DOCS))) == []


def test_documents_come_and_go(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 4)
    early, late = ODD[::2], [row for row in ODD[1::2] if row[0] != 12]
    early_docs, late_docs = (spark.createDataFrame(rows, DOCS) for rows in (early, late))
    both = early_docs.unionByName(late_docs)
    index = LineIndex(spark)
    index.insert(late_docs)
    shared = index.insert(early_docs)
    assert rows_of(index.clean(both)) == expected(early + late)
    own = {row[0] for row in early}
    assert rows_of(index.clean(early_docs, shared)) == [
        row for row in expected(early + late) if row[0] in own]
    index.remove(early_docs)
    assert rows_of(index.clean(late_docs)) == expected(late)
    index.insert(early_docs)
    assert rows_of(index.clean(both)) == expected(early + late)


@pytest.mark.parametrize("batch", [100, 7_000])
def test_filters_forget_only_what_is_removed(batch):
    keys = np.random.default_rng(3).integers(0, 1 << 63, (21_000, 2)).astype(np.uint64)
    known = CuckooFilter([])
    for start in range(0, 14_000, batch):
        known.insert(keys[start:start + batch])
    assert known.holds(keys[:14_000]).all()
    assert known.holds(keys[14_000:]).mean() < 0.01
    known.remove(keys[:2_000])
    assert known.holds(keys[2_000:14_000]).all()
    assert known.holds(keys[:2_000]).mean() < 0.01
