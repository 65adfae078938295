"""Relational building blocks for the star schema: header joins, key lookups, unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import fresh_location


def stored_lookup(table: DataFrame) -> DataFrame:
    """``table`` written once as Parquet to a new shared folder and read back.

    It is computed a single time, a lost executor rereads the files, and Spark knows their
    size when it chooses how to join them.
    """
    path = fresh_location(table.sparkSession, "lookups")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def stored_lookups(tables: Mapping[str, DataFrame], workers: int = 8) -> dict[str, DataFrame]:
    """``stored_lookup`` for several independent tables, written by concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return dict(zip(tables, pool.map(stored_lookup, tables.values()), strict=True))


def attach_headers(lines: DataFrame, headers: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner join of document lines to their headers.

    Lines without a header vanish, and a header listed twice repeats its lines.
    """
    return lines.join(headers, on=key, how="inner")


# Words of 64 bits that ``possible_match`` remembers keys in, at most.
KEY_WORDS = 1 << 20


def possible_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` with a flag ``possible``: false only where ``column`` equals no value in ``keys``.

    Every key sets one bit, chosen by its hash, in a table that stays small enough to
    broadcast.  Joins to a small part of a large table can so leave most rows where they are
    and shuffle only possible matches.  With very many keys more rows are flagged in vain.
    """
    code = F.xxhash64(column)
    word = F.pmod(code, F.lit(KEY_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(code, 58).cast("int"))
    bits = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or("_bit").alias("_bits"))
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left").select(
        *rows.columns, found.alias("possible"))


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str | Column],
    take: dict[str, str | Column],
) -> DataFrame:
    """Left join that fetches surrogate keys from a dimension.

    ``on`` maps each column of ``df`` to the dimension column it must equal; ``take``
    maps output names to dimension columns.  Equality is plain ``=``, so NULL never
    matches; a miss keeps the row with NULL keys, and a natural key that occurs in
    several dimension rows repeats the row once per match.
    """
    keyed = dim.select(
        *[(F.col(c) if isinstance(c, str) else c).alias(k) for k, c in on.items()],
        *[(F.col(c) if isinstance(c, str) else c).alias(k) for k, c in take.items()],
    )
    return df.join(keyed, on=list(on), how="left")


def with_calendar(fact: DataFrame, dim_date: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Inner star join to the calendar; facts with a NULL or unknown date key drop out.

    The calendar holds one row per day of a fixed range, so its size is bounded and it
    is always broadcast.
    """
    cal = dim_date.select("date_key", *attrs)
    return fact.join(F.broadcast(cal), on="date_key", how="inner")


def summed_lines(lines: DataFrame, keys: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """Lines counted and ``amounts`` summed per group, with the parts of a mean unit price."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in amounts],
        F.sum("unit_price").alias("_price_sum"), F.count("unit_price").alias("_price_n"))


def drill_across(left: DataFrame, right: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Align two facts aggregated to the same grain; the left side decides which rows exist."""
    return left.join(right, on=list(grain), how="left")


def merge_attributes(df: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per key with the greatest non-NULL value of each attribute (binary order)."""
    return df.groupBy(*keys).agg(*[F.max(a).alias(a) for a in attrs])


def stack_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name, padding a column missing from an input with NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def conform_members(*dfs: DataFrame) -> DataFrame:
    """Deduplicating UNION: members found in any input, each once.

    Each input is deduplicated on its own first (partial aggregation inside its scan
    stage), so only distinct members cross the shuffle.
    """
    return stack_sources(*[df.distinct() for df in dfs]).distinct()
