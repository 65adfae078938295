"""Exact deduplication of texts, upper and lower case of A to Z taken as equal.

Every text gets a polynomial fingerprint.  Chunks are hashed side by side and combined by
shifting each hash over the length of what follows it, so the fingerprint of a huge text
needs no single long pass.  Rows are then sorted by fingerprint and compared with the
first text of their fingerprint, chunk by chunk.  The sort is by range of fingerprint and
id, so a text with very many copies is spread over tasks; where a run of equal
fingerprints crosses from one task's range to the next, the first texts of both parts are
grouped by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from larder.llm.tables import written

# Two polynomials over the bytes of a text; both moduli are primes just under 2^31.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_640_531_527)
# With 4,096 bytes a chunk's sums stay below 2^53 and are exact in double precision.
CHUNK = 4096
COMPARED = 1 << 16
# Texts are read in blocks of 4 MB, so that a huge one needs little more memory than its own.
BLOCK = 1024 * CHUNK

PRINT_FIELDS = [("fingerprint", pa.int64()), ("n_bytes", pa.int64()), ("text_sha256", pa.string())]
STEPS = np.array([[pow(base, CHUNK - 1 - k, modulus) for k in range(CHUNK)]
                  for base, modulus in zip(BASES, MODULI, strict=True)], float).T


def combined(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Fingerprint of two byte strings in a row, from the fingerprints of both."""
    a, b = ((x * pow(base, right_length, modulus) + y) % modulus
            for x, y, base, modulus in zip(left, right, BASES, MODULI, strict=True))
    return a, b


def block_print(data: bytes) -> tuple[int, int]:
    """Polynomial hashes of a byte string under both moduli."""
    count = -(-len(data) // CHUNK)
    padded = np.zeros(count * CHUNK)
    padded[count * CHUNK - len(data):] = np.frombuffer(data, np.uint8)  # leading zeros add nothing
    chunks = [(int(a) % MODULI[0], int(b) % MODULI[1])
              for a, b in padded.reshape(count, CHUNK) @ STEPS]
    length = CHUNK
    while len(chunks) > 1:
        # Chunks are complete except the first, whose own length never matters.
        odd = chunks[:len(chunks) % 2]
        pairs = zip(chunks[len(odd)::2], chunks[len(odd) + 1::2], strict=True)
        joined = [combined(left, right, length) for left, right in pairs]
        if odd and joined:
            joined[0] = combined(odd[0], joined[0], 2 * length)
        chunks, length = joined, 2 * length
    return chunks[0] if chunks else (0, 0)


def text_print(text: memoryview) -> tuple[int, int, str]:
    """Fingerprint of 62 bits, length and SHA-256 of a text with A to Z in lower case."""
    whole, digest = (0, 0), hashlib.sha256()
    for at in range(0, len(text), BLOCK):
        block = bytes(text[at:at + BLOCK]).lower()
        whole = combined(whole, block_print(block), len(block))
        digest.update(block)
    return whole[0] << 31 | whole[1], len(text), digest.hexdigest()


def text_prints(text: Column) -> Column:
    """Fingerprint, length and SHA-256 of each text's bytes with A to Z in lower case."""
    @F.arrow_udf("struct<fingerprint:bigint,n_bytes:bigint,text_sha256:string>")
    def prints(texts: pa.Array) -> pa.Array:
        rows = [text_print(memoryview(value.as_buffer())) for value in texts]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, (_, kind) in zip(columns, PRINT_FIELDS, strict=True)],
            [name for name, _ in PRINT_FIELDS])

    return prints(F.coalesce(text, F.lit("")))


def same_text(left: bytes, right: bytes) -> bool:
    """Compare two texts chunk by chunk, A to Z in either case."""
    return len(left) == len(right) and all(
        left[at:at + COMPARED].lower() == right[at:at + COMPARED].lower()
        for at in range(0, len(left), COMPARED))


class Runs:
    """Numbers the runs of equal texts met in one task, in order of fingerprint."""

    def __init__(self, task: int) -> None:
        self.next = task << 33
        self.key: tuple[int, int] | None = None
        self.heads: list[tuple[int, bytes]] = []  # of the current fingerprint
        self.first_heads: list[tuple[int, bytes]] | None = None

    def place(self, key: tuple[int, int], text: bytes) -> tuple[int, bool]:
        """The run of a text, and whether the text begins it."""
        if key != self.key:
            if self.key is not None and self.first_heads is None:
                self.first_heads = self.heads
            self.key, self.heads = key, []
        for run, head in self.heads:
            if same_text(head, text):
                return run, False
        self.next += 1
        self.heads.append((self.next, text))
        return self.next, True

    def edges(self) -> list[tuple[int, bytes]]:
        """Runs that may go on in another task, with their text."""
        return [(run, text.lower()) for run, text in [*(self.first_heads or []), *self.heads]]


def _runs(docs: DataFrame, id_col: str, text_col: str, carry: bool) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their run, and the runs with the class they belong to."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        (F.struct("*") if carry else F.lit(None).cast("struct<none:int>")).alias("row"),
        text_prints(F.col(text_col)).alias("prints"),
    ).select("id", "text", "row", "prints.*")
    ordered = (rows.repartitionByRange("fingerprint", "n_bytes", F.col("id").desc_nulls_last())
               .sortWithinPartitions("fingerprint", "n_bytes", F.col("id").desc_nulls_last()))
    columns = [StructField(f.name, f.dataType) for f in ordered.drop("text").schema]  # NULL in edges
    schema = StructType(columns).add("run", "long").add("first", "boolean").add("edge_text", "binary")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        runs, empty = Runs(context.partitionId() if context else 0), None
        for batch in batches:
            keys = zip(batch["fingerprint"].to_pylist(), batch["n_bytes"].to_pylist(), strict=True)
            placed = [runs.place(key, text.as_buffer().to_pybytes())
                      for key, text in zip(keys, batch["text"], strict=True)]
            kept = batch.drop_columns(["text"])
            empty = kept.slice(0, 0)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([run for run, _ in placed], pa.int64()),
                 pa.array([first for _, first in placed], pa.bool_()),
                 pa.nulls(len(placed), pa.binary())],
                [*kept.schema.names, "run", "first", "edge_text"])
        if empty is not None:
            edges = runs.edges()
            key = {"run": pa.array([run for run, _ in edges], pa.int64()),
                   "edge_text": pa.array([text for _, text in edges], pa.binary()),
                   "first": pa.nulls(len(edges), pa.bool_())}
            key |= {f.name: pa.nulls(len(edges), f.type) for f in empty.schema}
            yield pa.RecordBatch.from_arrays([key[name] for name in schema.names], schema.names)

    placed = written(ordered.mapInArrow(number, schema), "equal_texts")
    runs = placed.groupBy("run").agg(
        F.max("id").alias("head_id"), F.count("first").alias("n"),
        F.max("edge_text").alias("edge_text"))
    # Runs of the same text in different tasks are one class; other runs are one each.
    own = F.when(F.col("edge_text").isNull(), F.col("run"))
    same = Window.partitionBy("edge_text", own)
    runs = runs.select(
        "run", F.max("head_id").over(same).alias("keep_id"),
        F.sum("n").over(same).alias("group_size"),
        (F.max(F.struct("head_id", "run")).over(same)["run"] == F.col("run")).alias("leads"))
    return placed.where(F.col("first").isNotNull()), runs


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows with equal texts the one with the largest id stays; rows that share id and
    text count as copies too, and one of them stays.  A NULL text equals an empty one, and
    a NULL id stays only where no copy has an id.
    """
    rows, runs = _runs(docs, id_col, text_col, carry=False)
    return rows.join(runs, "run").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        (F.col("first") & F.col("leads")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``duplicate_report`` marks as kept, with all their columns."""
    rows, runs = _runs(docs, id_col, text_col, carry=True)
    # Only runs at the edges of a task's range can be beaten: a few for each task.
    beaten = runs.where(~F.col("leads")).select("run")
    kept = rows.where("first").join(F.broadcast(beaten), "run", "left_anti")
    return kept.select("row.*")
