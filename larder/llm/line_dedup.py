"""Removing lines that another document holds already, and taking documents out again.

A line's key is the line without white space at its ends, A to Z in lower case.  The index
keeps two things.  The reference table is exact: one row for each key that a document holds,
with +1 where the document came in and -1 where it went.  Cuckoo filters, one for each shard
of the keys, hold a short fingerprint of every key that some document holds.  A new batch asks
the filters first, so only the few keys they know are looked up among all references.  Filters
can forget a key, so documents can leave the index, and lines dropped on their account return.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import written
from larder.llm.text import mixed

# Keys of one shard in the first batch, about.  Filters grow when later batches bring more.
SHARD_KEYS = 1 << 16
BUCKET = 4
# Rounds of moving fingerprints before a full filter gets another table.
MOVES = 50
NO_ID = -(1 << 63)
KEY = ["hi", "lo"]


class CuckooFilter:
    """A set of keys that may take a stranger for a member, but never the reverse.

    A key is a row of two 64-bit numbers.  Its 16-bit fingerprint lies in one of two buckets of
    four; each follows from the other and the fingerprint.  Tables are added as needed.
    """

    def __init__(self, tables: list[np.ndarray]) -> None:
        self.tables = [table.reshape(-1, BUCKET) for table in tables]

    @staticmethod
    def _places(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys[:, 0] % np.uint64(65_535)).astype(np.uint16) + np.uint16(1)  # 0 is free
        return prints, (keys[:, 1] % np.uint64(len(table))).astype(np.int64)

    @staticmethod
    def _other(buckets: np.ndarray, prints: np.ndarray, table: np.ndarray) -> np.ndarray:
        """The second bucket; the number of buckets is a power of two."""
        return buckets ^ (mixed(prints.astype(np.uint64)) % np.uint64(len(table))).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            prints, buckets = self._places(keys, table)
            for at in (buckets, self._other(buckets, prints, table)):
                found |= (table[at] == prints[:, None]).any(axis=1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        """Add keys that are not in the set."""
        for table in self.tables:
            keys = self._fill(table, keys)
        while len(keys):
            size = max(2 * len(keys), *(len(t) * BUCKET for t in self.tables), 64)
            self.tables.append(np.zeros((1 << int(size - 1).bit_length() - 2, BUCKET), np.uint16))
            keys = self._fill(self.tables[-1], keys)

    def _fill(self, table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Put keys into a table while it has room; returns those that are left."""
        free = int(table.size * 0.9) - np.count_nonzero(table)
        taken, rest = keys[:max(free, 0)], keys[max(free, 0):]
        before = table.copy()
        prints, buckets = self._places(taken, table)
        for turn in range(MOVES):
            order = np.argsort(buckets, kind="stable")
            prints, buckets = prints[order], buckets[order]
            rank = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            room = (table[buckets] == 0).cumsum(axis=1)
            fits = rank < room[:, -1]
            slots = (room <= rank[:, None]).sum(axis=1)
            table[buckets[fits], slots[fits]] = prints[fits]
            prints, buckets, rank = prints[~fits], buckets[~fits], rank[~fits]
            if not len(prints):
                return rest
            # One print of each full bucket takes the place of another, and all of them move on.
            first = np.concatenate(([True], buckets[1:] != buckets[:-1]))
            at, slot = buckets[first], turn % BUCKET
            prints[first], table[at, slot] = table[at, slot], prints[first]
            buckets = self._other(buckets, prints, table)
        table[:] = before
        return keys

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that are in the set."""
        for key in keys:
            for table in self.tables:
                prints, buckets = self._places(key[None], table)
                pair = np.concatenate((buckets, self._other(buckets, prints, table)))
                hit = np.argwhere(table[pair] == prints[0])
                if len(hit):
                    table[pair[hit[0, 0]], hit[0, 1]] = 0
                    break


def line_keys(text: bytes, shortest: int) -> list[bytes]:
    """A 128-bit hash of each line's key, empty for keys under ``shortest`` characters."""
    keys = [line.strip() for line in text.lower().split(b"\n")]
    return [blake2b(key, digest_size=16).digest()
            if len(key) >= shortest and (key.isascii() or len(key.decode()) >= shortest) else b""
            for key in keys]


def text_keys(text: Column, shortest: int) -> Column:
    """The distinct keys of each text's lines."""
    @F.arrow_udf("array<struct<hi:bigint,lo:bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [b"".join({*line_keys(text.as_buffer().to_pybytes(), shortest)}) for text in texts]
        values = np.frombuffer(b"".join(rows), np.int64).reshape(-1, 2)
        ends = np.cumsum([0, *(len(row) // 16 for row in rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(values[:, 0]), pa.array(values[:, 1])], KEY))

    return find(text)


def without_lines(text: Column, dropped: Column, shortest: int) -> Column:
    """``text`` without the lines whose keys ``dropped`` lists: n_lines, n_dropped and ``kept``."""
    @F.arrow_udf("struct<n_lines:bigint,n_dropped:bigint,kept:string>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        counts, left, kept = [], [], []
        for value, listed in zip(texts, lists, strict=True):
            text = value.as_buffer().to_pybytes()
            counts.append(text.count(b"\n") + 1)
            if listed.is_valid:
                gone = {np.array([key["hi"], key["lo"]]).tobytes() for key in listed.as_py()}
                lines = zip(text.split(b"\n"), line_keys(text, shortest), strict=True)
                stay = [line for line, key in lines if key not in gone]
                left.append(len(stay))
                kept.append(b"\n".join(stay).decode())
            else:
                left.append(counts[-1])
                kept.append(text.decode())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(np.subtract(counts, left), pa.int64()),
             pa.array(kept, pa.string())], ["n_lines", "n_dropped", "kept"])

    return cut(text, dropped)


def _change_filters(keys: DataFrame, filters: DataFrame | None, mode: str = "ask") -> DataFrame:
    """Tell the filters of keys that came or went, and which keys they knew before.

    ``keys`` holds shard, hi, lo, first and last, each key once.  ``ask`` adds the keys that no
    filter knows, ``add`` adds all of them, and ``forget`` removes them.  The result has the keys
    with ``known``, and for each shard a row with the tables of its filter.
    """
    none = keys.limit(0).select("shard", F.lit(None).cast("array<binary>").alias("tables"))

    def change(new: pa.Table, old: pa.Table) -> pa.Table:
        shard = (new if len(new) else old)["shard"][0]
        stored = old["tables"][0].as_py() if len(old) else []
        known = CuckooFilter([np.frombuffer(table, np.uint16).copy() for table in stored])
        rows = np.stack([new["hi"].to_numpy(), new["lo"].to_numpy()], axis=1).view(np.uint64)
        found = known.holds(rows)
        if mode == "forget":
            known.remove(rows)
        else:
            known.insert(rows if mode == "add" else rows[~found])
        own = new.append_column("known", pa.array(found))
        tables = pa.array([[table.tobytes() for table in known.tables]], pa.list_(pa.binary()))
        state = pa.table({"shard": pa.array([shard.as_py()], pa.int64()), "tables": tables})
        return pa.concat_tables([own, state], promote_options="default").select(
            ["shard", "hi", "lo", "first", "last", "known", "tables"])

    # New names tell the two sides apart where both come from the same table.
    new, old = keys.toDF(*keys.columns), (filters or none).select("shard", "tables").toDF("shard", "tables")
    return written(new.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(
        change, "shard bigint, hi bigint, lo bigint, first bigint, last bigint, known boolean, "
                "tables array<binary>"), "line_filters")


class LineIndex:
    """The lines of all documents inserted and not removed since.

    ``references`` and ``filters`` are stored tables; an index with the same ones and the same
    number of shards goes on where another stopped.  Rows that share an id are one document,
    and a NULL id counts as the smallest.
    """

    def __init__(self, spark: SparkSession, references: DataFrame | None = None,
                 filters: DataFrame | None = None, shards: int = 0, shortest: int = 10) -> None:
        self.spark, self.references, self.filters = spark, references, filters
        self.shards, self.shortest = shards, shortest

    def _references(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return docs.where(F.length(text_col) >= self.shortest).select(
            F.coalesce(id_col, F.lit(NO_ID)).cast("long").alias("doc"),
            F.explode(text_keys(F.col(text_col), self.shortest)).alias("key"),
        ).select("doc", "key.*", F.lit(1).cast("long").alias("change"))

    def _ends(self, references: DataFrame) -> DataFrame:
        """Each key once, with the smallest and the largest document that hold it."""
        shard = F.pmod("lo", F.lit(self.shards)).alias("shard")
        return references.groupBy(*KEY).agg(
            F.min("doc").alias("first"), F.max("doc").alias("last")
        ).select(shard, *KEY, "first", "last")

    def holders(self, keys: DataFrame | None = None) -> DataFrame:
        """Which documents hold which keys (of ``keys``, if given), by the exact table."""
        references = self.references if keys is None else self.references.join(
            keys.select(*KEY), KEY, "left_semi")
        return references.groupBy("doc", *KEY).agg(F.sum("change").alias("change")).where("change > 0")

    def _store(self, part: DataFrame) -> None:
        self.references = part if self.references is None else self.references.unionByName(part)

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add documents; returns those of their keys that several documents hold: hi, lo, first."""
        part = written(self._references(docs, id_col, text_col), "line_references")
        self.shards = self.shards or part.count() // SHARD_KEYS + 1
        changed = _change_filters(self._ends(part), self.filters)
        earlier, self.filters = self.filters, changed.where("tables is not null")
        keys = changed.where("tables is null")
        if earlier is not None:
            asked = keys.where("known")
            held = written(self._ends(self.holders(asked)), "held_lines")
            # Keys that the filters only seemed to know are added after all.
            strangers = asked.join(held, KEY, "left_anti").select(*held.columns)
            self.filters = _change_filters(strangers, self.filters, "add").where("tables is not null")
            both = keys.select(*held.columns).unionByName(held)
            keys = both.groupBy(*KEY).agg(F.min("first").alias("first"), F.max("last").alias("last"))
        self._store(part)
        return keys.where("first < last").select(*KEY, "first")

    def remove(self, ids: DataFrame, id_col: str = "doc_id") -> None:
        """Take documents out again, by id."""
        gone = ids.select(F.coalesce(id_col, F.lit(NO_ID)).cast("long").alias("doc")).distinct()
        part = written(self.holders().join(gone, "doc", "left_semi").select(
            "doc", *KEY, (-F.col("change")).alias("change")), "line_references")
        self._store(part)
        keys = self._ends(part)
        left = keys.join(self.holders(keys), KEY, "left_anti").select(*keys.columns)
        self.filters = _change_filters(left, self.filters, "forget").where("tables is not null")

    def shared(self) -> DataFrame:
        """All keys that several documents hold, with the smallest of these: hi, lo, first."""
        return self._ends(self.holders()).where("first < last").select(*KEY, "first")

    def clean(self, docs: DataFrame, shared: DataFrame | None = None, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
        """``docs`` without lines that a document with a smaller id holds.

        One row per row of ``docs``: doc_id, n_lines, n_dropped, kept.  ``docs`` must be in the
        index.  ``shared`` is what ``insert`` returned if no document came or went since.  A NULL
        text is one empty line.
        """
        ids = docs.select(F.coalesce(id_col, F.lit(NO_ID)).cast("long").alias("doc")).distinct()
        own = self.references if shared is not None else self.holders().join(ids, "doc", "left_semi")
        lost = (own.join(self.shared() if shared is None else shared, KEY).where("doc > first")
                .groupBy("doc").agg(F.collect_set(F.struct(*KEY)).alias("dropped")))
        texts = docs.select(F.col(id_col).alias("doc_id"),
                            F.coalesce(id_col, F.lit(NO_ID)).cast("long").alias("doc"),
                            F.coalesce(text_col, F.lit("")).alias("text"))
        return texts.join(lost, "doc", "left").select("doc_id", without_lines(
            F.col("text"), F.col("dropped"), self.shortest).alias("result")).select("doc_id", "result.*")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that a document with a smaller id holds, as ``LineIndex.clean``."""
    index = LineIndex(docs.sparkSession)
    return index.clean(docs, index.insert(docs, id_col, text_col), id_col, text_col)
