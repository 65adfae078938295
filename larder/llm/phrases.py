"""Finding word sequences that occur together more often than their parts suggest.

Every n-gram is hashed through prefix sums of polynomials over its words.  Tasks add up equal
fingerprints and hand on one row for each, with a document in which the n-gram occurs; only
where the sum is high enough is its text read from that document.  Each fingerprint comes with
a second one.  Where the first are equal and the second are not, different n-grams share a
fingerprint, and these are counted again by their texts.

An n-gram is at most as frequent as its parts.  Longer ones are therefore counted only if a
bitmap knows both of their parts as frequent.  The bitmap has a fixed size: with more frequent
n-grams than it has room for it spares less work, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import written
from larder.llm.text import BASE, mixed, powers, word_hashes, words_of

# A to Z become lower case, and the marks that end a piece of text become line feeds.
FOLD = bytes(byte + 32 if 65 <= byte < 91 else 10 if byte in b".,;:!?\n\x0b\x0c\r" else byte
             for byte in range(256))
# Other byte values in place of the letters, white space aside, give independent hashes.
OTHERS = np.arange(256, dtype=np.uint8)
OTHERS[14:32] = np.roll(OTHERS[14:32], 1)
OTHERS[33:] = np.random.default_rng(12).permutation(OTHERS[33:])
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Bytes of text hashed at once, n-grams held by a task before it adds them up, and rows that it
# hands on at once.
BLOCK = 1 << 20
HELD = 1_000_000
SENT = 1 << 16
BITMAP_BITS = 1 << 27
NO_ID = -(1 << 63)


def seed_of(language: str) -> int:
    """A number that keeps the n-grams of different languages apart."""
    return int.from_bytes(blake2b(language.encode(), digest_size=8).digest())


def inverse_powers(count: int) -> np.ndarray:
    steps = np.full(count, INVERSE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Sequences:
    """The word sequences of some texts, each with its own row number and seed."""

    def __init__(self, texts: list[tuple[bytes, int, int]]) -> None:
        self.data = b"\n".join(text for text, _, _ in texts)
        self.starts, self.ends = words_of(self.data)
        first = np.cumsum([0, *(len(text) + 1 for text, _, _ in texts[:-1])])
        text_of = np.searchsorted(first, self.starts, side="right") - 1
        self.rows = np.array([row for _, row, _ in texts], np.int64)[text_of]
        self.seeds = np.array([seed for _, _, seed in texts], np.uint64)[text_of]
        breaks = np.flatnonzero(np.frombuffer(self.data, np.uint8) == 10)
        self.pieces = np.searchsorted(breaks, self.starts)
        self.steps, self.back = powers(len(self.starts)), inverse_powers(len(self.starts))
        self.words = word_hashes(self.data, self.starts, self.ends)

    def _hashes(self, words: np.ndarray, size: int) -> np.ndarray:
        """A hash of each ``size`` words in a row, from the prefix sums of one polynomial."""
        if len(words) < size:
            return np.empty(0, np.uint64)
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.steps, out=sums[1:])
        count = len(words) - size + 1
        return mixed((sums[size:] - sums[:-size]) * self.back[:count] + self.seeds[:count])

    def prints(self, size: int) -> np.ndarray:
        return self._hashes(self.words, size)

    def checks(self, size: int) -> np.ndarray:
        """Hashes that do not depend on ``prints``."""
        return self._hashes(word_hashes(self.data.translate(OTHERS), self.starts, self.ends), size)

    def within_pieces(self, size: int) -> np.ndarray:
        """Whether each ``size`` words in a row lie in one piece of text."""
        return self.pieces[size - 1:] == self.pieces[:len(self.pieces) - size + 1]

    def spelled(self, at: int, size: int) -> str:
        return b" ".join(self.data[self.starts[at]:self.ends[at + size - 1]].split()).decode()


def in_blocks(texts: Iterator[tuple[bytes, int, int]]) -> Iterator[Sequences]:
    """Texts hashed together in blocks of bounded size; longer ones are cut between pieces."""
    block: list[tuple[bytes, int, int]] = []
    size = 0
    for text, row, seed in texts:
        folded, at = text.translate(FOLD), 0
        while at < len(folded):
            end = folded.find(b"\n", at + BLOCK) if len(folded) - at > BLOCK else -1
            part = folded[at:end] if end >= 0 else folded[at:]
            at += len(part) + 1
            block.append((part, row, seed))
            size += len(part)
            if size >= BLOCK:
                yield Sequences(block)
                block, size = [], 0
    if block:
        yield Sequences(block)


def marked(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints a bitmap may know."""
    at = prints % np.uint64(BITMAP_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bitmap_of(prints: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit for each value of the column ``print``."""
    place = F.pmod("print", F.lit(BITMAP_BITS)) + 1
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in prints.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        part = np.frombuffer(row["bits"], np.uint8)
        start = (row["bucket"] - 1) * len(part)
        bits[start:start + len(part)] = part
    return bits


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int]]:
    """Text, document and seed of each row."""
    seeds: dict[str, int] = {}
    for batch in batches:
        for doc, lang, text in zip(batch["doc"].to_pylist(), batch["lang"].to_pylist(),
                                   batch["text"], strict=True):
            yield text.as_buffer().to_pybytes(), doc, seeds.setdefault(lang, seed_of(lang))


def count_sequences(texts: DataFrame, size: int, fewest: int, parts: DataFrame | None,
                    width: int = 64) -> DataFrame:
    """Fingerprints of ``size`` words in a row that occur at least ``fewest`` times: print, n,
    doc, collided.

    ``parts`` holds those of one word less.  ``doc`` is a document with the sequence.
    ``collided`` tells that different sequences share the fingerprint, which has ``width`` bits.
    """
    context = texts.sparkSession.sparkContext
    known = None if parts is None else context.broadcast(bitmap_of(parts))
    mask = np.uint64((1 << width) - 1)

    def added(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """Equal fingerprints summed up; empties ``held``, column by column to save memory."""
        prints, checks, docs = held
        sums = np.concatenate([np.empty(0, np.uint64), *prints])
        prints.clear()
        order = np.argsort(sums)
        columns = [sums[order]]
        for parts in (checks, docs):
            columns.append(np.concatenate([np.empty(0, np.uint64), *parts])[order])
            parts.clear()
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0)
        first = np.flatnonzero(new)
        counts = np.diff(first, append=len(order))
        for at in range(0, len(first), SENT):
            part = first[at:at + SENT]
            found = [column[part].view(np.int64) for column in columns]
            yield pa.record_batch([*map(pa.array, found), pa.array(counts[at:at + SENT])],
                                  ["print", "check", "doc", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], [], []]
        for block in in_blocks(_rows(batches)):
            kept = block.within_pieces(size)
            if known is not None:
                frequent = marked(known.value, block.prints(size - 1) & mask)
                kept &= frequent[:-1] & frequent[1:]
            found = (block.prints(size) & mask, block.checks(size), block.rows.view(np.uint64))
            for parts, column in zip(held, found, strict=True):
                parts.append(column[:len(kept)][kept])
            if sum(map(len, held[0])) > HELD:
                yield from added(held)
        yield from added(held)

    counted = texts.mapInArrow(count, "print bigint, check bigint, doc bigint, n bigint")
    return written(counted.groupBy("print").agg(
        F.sum("n").alias("n"), F.min("doc").alias("doc"), F.min("check").alias("least"),
        F.max("check").alias("most")).where(F.col("n") >= fewest).select(
        "print", F.lit(size).alias("size"), "n", "doc", (F.col("least") != F.col("most")).alias("collided")),
        "sequences")


def spell_out(text: Column, lang: Column, wanted: Column, mask: np.uint64) -> Column:
    """The texts behind fingerprints (``wanted``: print, size) that occur in ``text``."""
    fields = [pa.field("print", pa.int64()), pa.field("size", pa.int32()), pa.field("phrase", pa.string())]

    def column(prints: np.ndarray, size: int, phrases: list[str]) -> pa.StructArray:
        return pa.StructArray.from_arrays([
            pa.array(prints, pa.int64()), pa.array(np.full(len(prints), size, np.int32)),
            pa.array(phrases, pa.string())], fields=fields)

    @F.arrow_udf("array<struct<print:bigint,size:int,phrase:string>>")
    def find(texts: pa.Array, langs: pa.Array, lists: pa.Array) -> pa.Array:
        # Phrases become Arrow arrays at once: a few documents may hold most of them.
        found, ends = [column(np.empty(0, np.int64), 0, [])], [0]
        for value, language, listed in zip(texts, langs.to_pylist(), lists, strict=True):
            prints, sizes = (listed.values.field(k).to_numpy() for k in (0, 1))
            count = ends[-1]
            for block in in_blocks(iter([(value.as_buffer().to_pybytes(), 0, seed_of(language))])):
                for size in np.unique(sizes).tolist():
                    own = (block.prints(size) & mask).view(np.int64)
                    hits = np.flatnonzero(np.isin(own, prints[sizes == size]) & block.within_pieces(size))
                    _, first = np.unique(own[hits], return_index=True)
                    at = hits[first]
                    found.append(column(own[at], size, [block.spelled(k, size) for k in at.tolist()]))
                    count += len(at)
            ends.append(count)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(found))

    return find(text, lang, wanted)


def count_texts(texts: DataFrame, collided: DataFrame, longest: int, fewest: int,
                mask: np.uint64) -> DataFrame:
    """The sequences behind ``collided`` fingerprints, counted by their texts."""
    known = texts.sparkSession.sparkContext.broadcast(bitmap_of(collided))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            langs = batch["lang"].to_pylist()
            numbered = ((text, k, seed) for k, (text, _, seed) in enumerate(_rows(iter([batch]))))
            for block in in_blocks(numbered):
                for size in range(1, longest + 1):
                    prints = block.prints(size) & mask
                    hits = np.flatnonzero(marked(known.value, prints) & block.within_pieces(size))
                    rows += [(langs[block.rows[at]], int(prints[at].view(np.int64)), size,
                              block.spelled(at, size)) for at in hits]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                columns, (pa.string(), pa.int64(), pa.int32(), pa.string()), strict=True)],
                ["lang", "print", "size", "phrase"])

    found = texts.mapInArrow(spell, "lang string, print bigint, size int, phrase string")
    return (found.join(collided.select("print", "size"), ["print", "size"], "left_semi")
            .groupBy("lang", "phrase", "size").agg(F.count("*").alias("n")).where(F.col("n") >= fewest))


def frequent_phrases(docs: DataFrame, longest: int = 3, fewest: int = 10, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang", width: int = 64) -> DataFrame:
    """Sequences of 1 to ``longest`` words that occur at least ``fewest`` times in a language:
    lang, phrase, size, n.

    Sequences do not cross ``.,;:!?`` or line ends, and A to Z count as lower case.  A NULL text
    has no words, and a NULL language is called ``und``.  Every row of ``docs`` counts, repeated
    or not.  ``width`` is the size of fingerprints in bits.
    """
    texts = docs.where(F.length(text_col) > 0).select(
        F.coalesce(id_col, F.lit(NO_ID)).cast("long").alias("doc"),
        F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    mask = np.uint64((1 << width) - 1)
    counted: list[DataFrame] = []
    for size in range(1, longest + 1):
        counted.append(count_sequences(texts, size, fewest, counted[-1] if counted else None, width))
    prints = counted[0]
    for more in counted[1:]:
        prints = prints.unionByName(more)
    single = prints.where("not collided")
    wanted = single.groupBy("doc").agg(F.collect_list(F.struct("print", "size")).alias("wanted"))
    spelled = texts.join(wanted, "doc").select("lang", F.explode(spell_out(
        F.col("text"), F.col("lang"), F.col("wanted"), mask)).alias("found")).select("lang", "found.*")
    # Rows that share an id may both hold a sequence, and so may the blocks of a long text.
    phrases = spelled.distinct().join(single.select("print", "size", "n"), ["print", "size"]).select(
        "lang", "phrase", "size", "n")
    collided = prints.where("collided")
    if not collided.isEmpty():
        phrases = phrases.unionByName(count_texts(texts, collided, longest, fewest, mask))
    return written(phrases, "phrases")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, fewest: int = 10,
                 covered: int = 50, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", width: int = 64) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most: lang, rank, phrase,
    a, l, r, n, score.

    A phrase of ``a`` occurrences is cut into two parts of ``l`` and ``r`` occurrences where
    ``a * a / (l * r)`` is smallest; ``score`` is a million times that, rounded down.  A phrase
    is left out if a longer one that holds it is at least ``covered`` percent as frequent.
    ``n`` counts all words of the language.  Texts are read as by ``frequent_phrases``.
    """
    phrases = frequent_phrases(docs, longest, fewest, id_col, text_col, lang_col, width)
    words = F.split("phrase", " ")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    cut = phrases.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"),
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r")}
    score = F.expr("1000000bd * a * a div (l * r)")
    scored = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumns(exact).select(
        "lang", "phrase", *(F.col(name).cast("long") for name in exact), "k", score.alias("score"))
    best = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: (
        F.transform(F.sequence(F.lit(1), F.col("size") - length + 1),
                    lambda start: part(start, length))))))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), F.col("n").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    # The best of each share first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    place = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = (kept.withColumn("share", share).withColumn("rank", place).where(F.col("rank") <= top)
              .withColumn("rank", rank).where(F.col("rank") <= top))
    total = docs.groupBy(F.coalesce(lang_col, F.lit("und")).alias("lang")).agg(
        F.sum(F.regexp_count(text_col, F.lit(r"[^ \t.,;:!?\n\x0b\x0c\r]+"))).alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
        F.col("n").cast("long").alias("n"), F.col("score").cast("long").alias("score"))
