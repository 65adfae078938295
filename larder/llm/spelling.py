"""Grouping words with their more frequent spelling.

Two words are near if one inserted, deleted or replaced letter parts them.  Such an edit leaves
the first or the second half of a word as it is, so near words meet in a block of words of
nearly the same length with an equal half.  In each block, products of letter-count matrices
give the squared distances between all words.  One edit moves a word by two at most; the few
pairs within that distance are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import written

# Words are runs of these letters, one byte each in Latin-1; A to Z count as lower case.
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(192, 256)])
FOLD = bytes(byte + 32 if 65 <= byte < 91 else byte if byte in LETTERS else 32
             for byte in range(256))
# One letter goes from every word whose checksum this number divides.
SLIP = 97
# Letters of a text that are split into words at once.
BLOCK_LETTERS = 1 << 21
# Distinct words counted by a task before it hands them on.
HELD = 400_000
# Words of a block compared at once, and words in one group of blocks, about.
TILE = 1024
GROUP = 50_000
# Letters are counted in so many columns; sharing one never moves words further apart.
COLUMNS = 32


def slipped(word: bytes, checksum: int) -> bytes:
    """``word`` without one letter."""
    at = checksum % len(word)
    return word[:at] + word[at + 1:]


def words_in(text: str, prefix: bytes) -> Iterator[list[bytes]]:
    """The words of a text in Latin-1, some with a letter missing, in lists of bounded size.

    The checksum of ``prefix`` and the word's UTF-8 bytes decides which, so a slip is the same
    in every run and at every place of a document.
    """
    folded = text.encode("latin-1", "replace").translate(FOLD)
    start, at = crc32(prefix), 0
    while at < len(folded):
        end = folded.find(b" ", at + BLOCK_LETTERS)
        words = folded[at:end if end >= 0 else len(folded)].split()
        at = end if end >= 0 else len(folded)
        sums = [crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                for word in words]
        for k in np.flatnonzero(np.array(sums, np.uint32) % SLIP == 0).tolist():
            words[k] = slipped(words[k], sums[k])
        yield words


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shortest: int = 5, fewest: int = 3) -> DataFrame:
    """Words of at least ``shortest`` letters with at least ``fewest`` occurrences: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in seen]
            return pa.record_batch([pa.array(words, pa.string()),
                                    pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                for words in words_in(text.as_py(), f"{doc_id.as_py()}:".encode()):
                    seen.update(word for word in words if len(word) >= shortest)
                    if len(seen) > HELD:
                        yield counted()
                        seen.clear()
        yield counted()

    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(count, "word string, n bigint").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def _one_edit(left: np.ndarray, right: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Which rows of two letter matrices are one edit apart; ``right`` is full width.

    ``shorter`` tells where the left word has one letter less, and so a zero at its end.
    """
    width = right.shape[1]
    same = left == right
    ahead = np.where(same.all(axis=1), width, same.argmin(axis=1))
    shifted = left[:, :-1] == right[:, 1:]
    behind = np.where(shifted.all(axis=1), width - 1, shifted[:, ::-1].argmin(axis=1))
    return np.where(shorter, ahead + behind >= width - 1, (~same).sum(axis=1) == 1)


def near_in_block(words: list[bytes], others: list[bytes], width: int, half: str,
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs one edit apart, as places in ``words`` and ``others``.

    All words have ``width`` letters or one less, and at least one of a pair has ``width``.
    Pairs with both halves equal are left to the blocks of first halves.
    """
    def matrices(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        letters = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in block), np.uint8)
        letters = letters.reshape(-1, width)
        counts = np.zeros((len(block), COLUMNS), np.float32)
        for column in letters.T:
            used = np.flatnonzero(column)
            counts[used, column[used] % COLUMNS] += 1
        return letters, counts

    (a, a_counts), (b, b_counts) = matrices(words), matrices(others)
    squares = (a_counts ** 2).sum(axis=1)[:, None] + (b_counts ** 2).sum(axis=1)
    i, j = np.nonzero(squares - 2 * (a_counts @ b_counts.T) <= 2)
    a_short, b_short = a[i, -1] == 0, b[j, -1] == 0
    kept = ~(a_short & b_short)
    i, j, b_short = i[kept], j[kept], b_short[kept]
    found = np.zeros(len(i), bool)
    step = max(1, (1 << 22) // width)
    for at in range(0, len(i), step):
        part = slice(at, at + step)
        swap = b_short[part, None]
        left, right = a[i[part]], b[j[part]]
        left, right = np.where(swap, right, left), np.where(swap, left, right)
        found[part] = _one_edit(left, right, left[:, -1] == 0)
        if half == "last":
            found[part] &= (left[:, :width // 2] != right[:, :width // 2]).any(axis=1)
    return i[found], j[found]


def near_words(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (word, n) that has near ones: word, n_near, and the most frequent
    of these as ``near`` with its ``near_n``; of equally frequent ones the first in order.

    Words must be distinct and of Latin-1 letters.
    """
    length = F.length("word")
    sides = F.explode(F.array(*(
        F.struct(width.alias("width"), F.lit(half).alias("half"), part.alias("part"))
        for width in (length, length + 1)
        for half, part in (("first", F.left("word", F.floor(width / 2))),
                           ("last", F.right("word", width - F.floor(width / 2)))))))
    block = ["width", "half", "part"]
    placed = written(words.select("word", "n", sides.alias("side")).select("word", "n", "side.*"),
                     "word_blocks")
    # A large block is cut into tiles, and every tile meets itself and each later one.
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    sizes = placed.groupBy(*block).agg(F.count("*").alias("size")).where("size > 1")
    tiled = placed.join(sizes, block).withColumn("tiles", tiles).withColumn(
        "tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    cell = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high"))))
    cells = written(tiled.select("word", "n", *block, "tile", cell.alias("cell")).select(
        "word", "n", *block, "tile", "cell.*"), "word_cells")
    groups = cells.count() // GROUP + 1
    key = [*block, "low", "high"]
    dealt = cells.withColumn("dealt", F.pmod(F.xxhash64(*key), F.lit(groups)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in [*key, "tile"]])
        words = np.array([word.encode("latin-1") for word in table["word"].to_pylist()], object)
        counts = table["n"].to_numpy()
        places = table.select([*key, "tile"]).to_pylist()
        change = [k for k in range(1, len(places)) if any(places[k][c] != places[k - 1][c] for c in key)]
        pairs: list[np.ndarray] = []
        for start, end in zip([0, *change], [*change, len(places)], strict=True):
            place = places[start]
            if place["low"] == place["high"]:
                middle = start
            else:
                middle = start + sum(row["tile"] == place["low"] for row in places[start:end])
            stop = end if middle == start else middle
            i, j = near_in_block(words[start:stop].tolist(), words[middle:end].tolist(),
                                 place["width"], place["half"])
            found = np.stack([i + start, j + middle])
            pairs.append(found if middle == start else np.concatenate([found, found[::-1]], axis=1))
        one, other = np.concatenate(pairs, axis=1)
        texts = table["word"].combine_chunks()
        return pa.table({"word": texts.take(pa.array(one)), "near": texts.take(pa.array(other)),
                         "near_n": pa.array(counts[other])})

    pairs = dealt.groupBy("dealt").applyInArrow(compare, "word string, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      ratio: int = 2) -> DataFrame:
    """The words of ``docs`` with the spelling each stands for: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word, if it occurs at least ``ratio`` times as often as
    the word, else NULL.  ``root`` is where the forms of forms end.  NULL texts have no words,
    and every row of ``docs`` counts, repeated or not.
    """
    words = written(count_words(docs, id_col, text_col), "words")
    near = near_words(words)
    better = F.col("near_n") >= ratio * F.col("n")
    forms = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("near")).alias("form"), F.when(better, F.col("near_n")).alias("form_n")),
        "word_forms")
    # Each step at least doubles the count, which bounds the steps to a root; each round below
    # doubles the steps taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = reduce(lambda known, _: written(known.alias("a").join(
        known.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select(
        "word", F.coalesce("next", "root").alias("root")), "word_roots"),
        range(int(most).bit_length().bit_length()),
        forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
