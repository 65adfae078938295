"""Removing long word sequences that occur earlier in a corpus.

The corpus is seen as a sparse De Bruijn graph.  Of the short word sequences in a window, the
one with the smallest hash is its edge; all windows in a row with the same edge form a
stretch.  Equal windows always have equal edges, so an edge that occurs once needs no more
work.  A stretch that occurs before as a whole is a path without branches and goes as a whole.
Only where an edge lies in different stretches are their windows compared one by one, and of
equal stretches the first stands for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import written
from larder.llm.text import BASE, mixed, powers, word_hashes, words_of

# Words of the short sequences that serve as edges.
EDGE_WORDS = 8
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STRETCH = "array<struct<edge:bigint,stretch:bigint,start:bigint,count:bigint>>"
WINDOW = "array<struct<start:bigint,window_hash:bigint>>"


class SpanHashes:
    """Hashes of any spans of a text's words, each found in constant time."""

    def __init__(self, text: bytes) -> None:
        words = word_hashes(text, *words_of(text))
        self.count = len(words)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(len(words)), out=self.sums[1:])
        steps = np.full(len(words) + 1, INVERSE, np.uint64)
        steps[0] = 1
        self.back = np.cumprod(steps, dtype=np.uint64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _lists(rows: Sequence[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.ListArray:
    """A list array of structs from one tuple of equally long columns for each row."""
    ends = np.cumsum([0, *(len(row[0]) for row in rows)])
    columns = [np.concatenate([np.empty(0, np.int64), *(row[k].astype(np.int64) for row in rows)])
               for k in range(len(names))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(column) for column in columns], names))


def stretches(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Edge, hash, first window and number of windows of each stretch of a text."""
    spans = SpanHashes(text)
    if spans.count < window:
        return (np.empty(0, np.int64),) * 4
    at = np.arange(spans.count - EDGE_WORDS + 1)
    edges = spans.of(at, at + EDGE_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(edges, window - EDGE_WORDS + 1).argmin(axis=1)
    place = inside + np.arange(len(inside))
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    last = np.concatenate((first[1:], [len(place)])) - 1
    # Two stretches are the same only if their edge has the same place in them, too.
    hashes = spans.of(first, last + window) + inside[first].astype(np.uint64) * BASE
    return edges[place[first]], hashes, first, last - first + 1


def text_stretches(text: Column, window: int) -> Column:
    @F.arrow_udf(STRETCH)
    def find(texts: pa.Array) -> pa.Array:
        return _lists([stretches(value.as_buffer().to_pybytes(), window) for value in texts],
                      ("edge", "stretch", "start", "count"))

    return find(text)


def window_hashes(text: Column, runs: Column, window: int) -> Column:
    """Start and hash of each window of ``runs``, an array of structs of start and count."""
    @F.arrow_udf(WINDOW)
    def find(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for value, listed in zip(texts, lists, strict=True):
            spans = SpanHashes(value.as_buffer().to_pybytes())
            at = np.concatenate([np.arange(run["start"], run["start"] + run["count"])
                                 for run in listed.as_py()])
            rows.append((at, spans.of(at, at + window)))
        return _lists(rows, ("start", "window_hash"))

    return find(text, runs)


def without_windows(text: Column, runs: Column, window: int) -> Column:
    """``text`` without the words covered by the windows of ``runs``: n_words, n_removed and
    ``kept``, the words that stay joined by single spaces."""
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for value, listed in zip(texts, lists, strict=True):
            words = value.as_buffer().to_pybytes().split()
            count = len(words)
            if runs := listed.as_py():
                edge = np.zeros(count + 1, np.int64)
                np.add.at(edge, [run["start"] for run in runs], 1)
                np.add.at(edge, [run["start"] + run["count"] - 1 + window for run in runs], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            rows.append((count, count - len(words), b" ".join(words).decode()))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.string())], ["n_words", "n_removed", "kept"])

    return cut(text, runs)


def remove_repeated(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                    text_col: str = "text", keep: Callable[[Column], Column] = lambda words: words,
                    ) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, kept.

    A word goes if a window of ``window`` words covers it whose words also start earlier, in
    a document with a smaller id or before in the same one.  ``kept`` is what ``keep`` makes
    of the words that stay, joined by single spaces.  NULL texts have no words, and a NULL id
    counts as the smallest.  Of rows with the same id and different texts, either may come
    first; rows that repeat both are one document.
    """
    key = ["id", "text_hash"]
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).select("*", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.hash("text").alias("text_hash"))
    place, run = F.struct(*key, "start"), F.struct("start", "count")

    found = texts.select(*key, F.explode(text_stretches(F.col("text"), window)).alias("found"))
    found = found.select(*key, "found.*")
    # Stored, so that an edge with very many occurrences can be split in the join.
    often = written(found.groupBy("edge").count().where("count > 1").select("edge"), "common_edges")
    repeated = written(found.join(often, "edge"), "repeated_edges")
    # Equal stretches have the same number of windows.
    first = written(repeated.groupBy("edge", "stretch").agg(
        F.min(place).alias("first"), F.max("count").alias("count")), "distinct_stretches")
    whole = repeated.join(first.drop("count"), ["edge", "stretch"]).where(place != F.col("first"))
    branching = first.groupBy("edge").count().where("count > 1").select("edge")
    open_runs = first.join(branching, "edge").select("first.*", "count")
    marks = (whole.select(*key, run.alias("whole"), F.lit(None).alias("open"))
             .unionByName(open_runs.select(*key, F.lit(None).alias("whole"), run.alias("open")))
             .groupBy(*key).agg(F.collect_list("whole").alias("whole"),
                                F.collect_list("open").alias("open")))

    none = F.array().cast("array<struct<start:bigint,count:bigint>>")

    def cut(runs: Column) -> Column:
        return without_windows(F.col("text"), runs, window)

    def results(rows: DataFrame, *others: str) -> DataFrame:
        return rows.select(*others, "doc_id", "result.n_words", "result.n_removed",
                           keep(F.col("result.kept")).alias("kept"))

    marked = texts.join(marks, key, "left").select(
        "doc_id", *key, "text", F.coalesce("whole", none).alias("whole"),
        F.coalesce("open", none).alias("open")).withColumn("undecided", F.size("open") > 0)
    # Only texts with windows yet to be compared are stored.
    staged = written(results(marked.select(
        "doc_id", *key, "whole", "open", "undecided", F.when(F.col("undecided"), F.col("text"))
        .alias("text"), F.when(~F.col("undecided"), cut(F.col("whole"))).alias("result")),
        *key, "whole", "open", "undecided", "text"), "partly_cut")

    undecided = staged.where("undecided")
    windows = written(undecided.select(*key, F.explode(
        window_hashes(F.col("text"), F.col("open"), window)).alias("w")).select(*key, "w.*"), "windows")
    first = windows.groupBy("window_hash").agg(F.min(place).alias("first"))
    single = F.struct("start", F.lit(1).cast("bigint").alias("count"))
    again = (windows.join(first, "window_hash").where(place != F.col("first"))
             .groupBy(*key).agg(F.collect_list(single).alias("single")))
    rest = undecided.join(again, key, "left").select("doc_id", cut(
        F.concat("whole", F.coalesce("single", none))).alias("result"))
    return (staged.where("not undecided").select("doc_id", "n_words", "n_removed", "kept")
            .unionByName(results(rest)))
