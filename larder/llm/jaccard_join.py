"""Joining documents whose sets of word n-grams overlap, by signature trees.

Documents with the same set are one to begin with.  Min-hash keys then bring together whatever
could be linked: a pair at the threshold misses all common keys with a probability of at
most MISSED.  Within such a group, sets are held in a tree.  Its nodes carry the combined
token bitmap and the range of sizes of all sets below them, and two nodes are descended
into only if sets below them could overlap enough; pairs that remain are compared in full.
Groups of any size are cut into tiles, and every pair of tiles is compared by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.graph import components
from larder.llm.tables import written
from larder.llm.text import mixed, word_hashes, words_of

# Probability with which a pair right at the threshold has no key in common.
MISSED = 1e-9
# Hash functions spent on keys, at most.
FUNCTIONS = 640
# Sets compared by one task at a time are at most two tiles of this size on average.
TILE = 2048
LEAF, FANOUT, BITMAP_WORDS = 32, 4, 16
# Bits of a token looked at before two sets are compared in full.
PLACE_BITS = 20

_random = np.random.default_rng(4)
FACTORS = _random.integers(0, 1 << 31, FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = _random.integers(0, 1 << 32, FUNCTIONS, dtype=np.uint32)
PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def key_shape(percent: int) -> tuple[int, int]:
    """Number of keys and of hash functions for each, for a similarity of ``percent``."""
    def keys(size: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** size)))

    size = max(n for n in range(1, 64) if n == 1 or n * keys(n) <= FUNCTIONS)
    return keys(size), size


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word sequences of a text, A to Z in lower case.

    A text of fewer words has its whole sequence as one; a text without words has none.
    """
    text = text.lower()
    words = word_hashes(text, *words_of(text))
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * PLACES[k]
    return np.unique(mixed(total))


def min_hash_keys(values: np.ndarray, count: int, size: int) -> np.ndarray:
    """``count`` keys that two sets share with probability similarity ** ``size`` each."""
    low = values.astype(np.uint32)
    least = np.full(count * size, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 1024):
        part = (low[at:at + 1024, None] ^ MASKS[:count * size]) * FACTORS[:count * size]
        np.minimum(least, part.min(axis=0), out=least)
    bands = least.reshape(count, size).astype(np.uint64) + np.uint64(1)
    return mixed((bands * PLACES[:size]).sum(axis=1) + np.arange(count, dtype=np.uint64) * PLACES[-1])


def shingle_sets(text: Column, n: int, percent: int) -> Column:
    """Size, 128-bit digest and min-hash keys of each text's set of ``n``-word sequences."""
    count, size = key_shape(percent)

    @F.arrow_udf("struct<n_shingles:bigint,high:bigint,low:bigint,keys:array<bigint>>")
    def sets(texts: pa.Array) -> pa.Array:
        sizes, digests, keys = [], [], []
        for value in texts:
            found = shingles(value.as_buffer().to_pybytes(), n)
            sizes.append(len(found))
            digests.append((found.sum(dtype=np.uint64), mixed(found ^ PLACES[0]).sum(dtype=np.uint64)))
            keys.append(min_hash_keys(found, count, size) if len(found) else found)
        ends = np.cumsum([0, *map(len, keys)])
        high, low = np.array(digests, np.uint64).reshape(-1, 2).T
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(high.astype(np.int64), pa.int64()),
             pa.array(low.astype(np.int64), pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                 np.concatenate([*keys, np.empty(0, np.uint64)]).astype(np.int64)))],
            ["n_shingles", "high", "low", "keys"])

    return sets(F.coalesce(text, F.lit("")))


class SignatureTree:
    """A tree over sets; node k of level l covers nodes FANOUT*k... of the level below."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        self.ends = np.cumsum([0, *map(len, sets)])
        self.places = np.concatenate([(v & np.uint64((1 << PLACE_BITS) - 1)).astype(np.uint32)
                                      for v in sets])
        self.taken = np.zeros(1 << PLACE_BITS, bool)
        bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for row, values in zip(bits, sets, strict=True):
            at = values >> np.uint64(54)  # 1,024 bits
            np.bitwise_or.at(row, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        self.bits = bits
        self.size = np.array([len(values) for values in sets])
        self.filled = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        # Of each node: combined bitmap, smallest and largest size, fewest bits of one set.
        level = self._combined(bits, self.size, self.size, self.filled, LEAF)
        self.levels = [level]
        while len(level[0]) > 1:
            level = self._combined(*level, FANOUT)
            self.levels.append(level)

    @staticmethod
    def _combined(bits: np.ndarray, small: np.ndarray, large: np.ndarray, fewest: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        at = np.arange(0, len(bits), width)
        return (np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(small, at),
                np.maximum.reduceat(large, at), np.minimum.reduceat(fewest, at))

    def most_shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """At most how many tokens set ``one`` shares with each of a row of sets: how many of
        theirs agree with one of its own in PLACE_BITS bits."""
        own = self.places[self.ends[one]:self.ends[one + 1]]
        start = self.ends[others[0]]
        self.taken[own] = True
        common = self.taken[self.places[start:self.ends[others[-1] + 1]]]
        self.taken[own] = False
        return np.add.reduceat(common, self.ends[others] - start, dtype=np.int64)

    def may_link(self, level: int, a: int, b: int, percent: int) -> bool:
        """Whether any set below node ``a`` could overlap one below ``b`` enough."""
        bits, small, large, fewest = self.levels[level]
        common = int(np.bitwise_count(bits[a] & bits[b]).sum())
        # Bits of a set that the other node lacks stand for at least as many other tokens.
        most = min(large[a] - max(0, fewest[a] - common), large[b] - max(0, fewest[b] - common))
        return most * (100 + percent) >= percent * (small[a] + small[b])


class Groups:
    """Which items are known to be connected."""

    def __init__(self, count: int) -> None:
        self.parent = list(range(count))

    def find(self, item: int) -> int:
        while self.parent[item] != item:
            self.parent[item] = item = self.parent[self.parent[item]]
        return item

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)


def linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first one it is connected with by links of ``percent`` similarity."""
    tree, groups = SignatureTree(sets), Groups(len(sets))

    def compare(a: int, b: int) -> None:
        """All pairs between two leaves, unless already connected."""
        first, second = np.arange(a * LEAF, min(len(sets), (a + 1) * LEAF)), np.arange(
            b * LEAF, min(len(sets), (b + 1) * LEAF))
        common = np.bitwise_count(tree.bits[first][:, None] & tree.bits[second]).sum(
            axis=2, dtype=np.int64)
        size_a, size_b = tree.size[first][:, None], tree.size[second]
        most = np.minimum(size_a - tree.filled[first][:, None], size_b - tree.filled[second]) + common
        able = most * (100 + percent) >= percent * (size_a + size_b)
        for i in np.flatnonzero(able.any(axis=1)):
            x = int(first[i])
            left = [j for j in np.flatnonzero(able[i]).tolist()
                    if x < second[j] and groups.find(x) != groups.find(int(second[j]))]
            if not left:
                continue
            # Sets from the first to the last one left lie side by side and are met at once.
            row = second[left[0]:left[-1] + 1]
            most_linked = tree.most_shared(x, row) * (100 + percent) >= percent * (
                tree.size[x] + tree.size[row])
            for y in row[most_linked].tolist():
                if groups.find(x) != groups.find(y):
                    both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if both * (100 + percent) >= percent * (len(sets[x]) + len(sets[y])):
                        groups.join(x, y)

    waiting = [(len(tree.levels) - 1, 0, 0)]
    while waiting:
        level, a, b = waiting.pop()
        if not tree.may_link(level, a, b, percent):
            continue
        if level == 0:
            compare(a, b)
            continue
        width = len(tree.levels[level - 1][0])
        pairs = [(level - 1, i, j) for i in range(a * FANOUT, min(width, (a + 1) * FANOUT))
                 for j in range(max(i, b * FANOUT), min(width, (b + 1) * FANOUT))]
        # Nodes meet themselves first: most links are near, and spare comparisons further off.
        waiting += sorted(pairs, key=lambda pair: pair[1] == pair[2])
    return [groups.find(k) for k in range(len(sets))]


def _links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect linked documents; ``members`` has group, tiles, node, text."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((group, node, text.as_buffer().to_pybytes()) for batch in batches for group, node, text
                in zip(zip(*(batch[c].to_pylist() for c in ("group", "tile_a", "tile_b")), strict=True),
                       batch["node"].to_pylist(), batch["text"], strict=True))
        for _, together in groupby(rows, key=lambda row: row[0]):
            sets = [(shingles(text, n), node) for _, node, text in together]
            sets = sorted((pair for pair in sets if len(pair[0])),
                          key=lambda pair: (int(pair[0][0]), len(pair[0])))
            if not sets:
                continue
            nodes = [node for _, node in sets]
            first = linked_sets([values for values, _ in sets], percent)
            edges = [(nodes[k], nodes[root]) for k, root in enumerate(first) if k != root]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in edges], pa.int64()),
                 pa.array([b for _, b in edges], pa.int64())], ["a", "b"])

    keys = ("group", "tile_a", "tile_b")
    return (members.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Documents are linked if 100 * shared >= ``percent`` * all of their distinct ``n``-word
    sequences together; component_id is the smallest id reachable by links, a document's
    own if it has none.  NULL texts and texts without words are linked with nothing, and so
    are rows without an id.  Rows that share an id are one document with several texts.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sets = written(texts.select("doc_id", shingle_sets(F.col("text"), n, percent).alias("set"))
                   .select("doc_id", "set.*"), "shingle_sets")
    linkable = sets.where("n_shingles > 0 and doc_id is not null")
    same = ["high", "low"]
    nodes = written(linkable.groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.first("keys").alias("keys")), "distinct_sets")

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    near = keyed.join(shared.where("most > least").drop("most"), "key").where("node > least")
    found = written(components(near.select(F.col("node").alias("a"), F.col("least").alias("b"))),
                    "near_groups")
    groups = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    tiles = found.groupBy("component").agg(
        F.ceil((F.count("*") + 1) / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    # A tile of a large group meets each other tile; a small group is one tile.
    others = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), tile))
    # The groups grow with the corpus, so they are never broadcast.
    grouped = groups.join(tiles, "component").hint("merge")
    members = (texts.join(grouped, texts.doc_id == F.col("node"))
               .select(F.col("component").alias("group"), "node", "text", tile.alias("tile"),
                       F.explode(others).alias("other"))
               .select("group", "node", "text", F.least("tile", "other").alias("tile_a"),
                       F.greatest("tile", "other").alias("tile_b")))
    linked = components(_links(members, n, percent))

    named = nodes.select(*same, "node").join(linked, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id"))
    lone = sets.where("not (n_shingles > 0 and doc_id is not null)").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linkable.join(named, same).select("doc_id", "n_shingles", "component_id").unionByName(lone)


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text and any others) without the documents that a smaller id is
    connected with."""
    found = similar_documents(docs, n, percent)
    copies = found.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
