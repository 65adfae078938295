"""Incremental loads: apply keyed replacement batches to versioned tables.

A batch replaces, for every key it carries, all earlier rows of that key; within a
batch exact repeated rows are kept once.  Batches are ordered by a sequence column
(their application order).  Applying many pending batches at once is done as one
Spark job with the same result as applying them one after another: for each key the
rows of the last batch carrying it win, and keys no batch carries keep their rows.

Progress is durable: each committed version records the highest batch sequence it
includes, so a rerun skips what was applied and a restart after a stop resumes at
the first unapplied batch.  Re-delivering a batch under a new sequence number is a
no-op when its content is unchanged.

A table is stored in parts, each with the rows of one batch or, where one run applied many, of
some neighbouring ones.  A run adds the parts of its batches and writes again only the parts that hold rows of their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.relational import stored_lookup
from larder.sources import tables

_PROGRESS = "_progress"
# The column that deals rows to parts: the batch that brought them, or the first of some
# neighbouring ones where a run applies more than NEW_PARTS.
_PART = "_part"
NEW_PARTS = 32


def applied_through(spark: SparkSession, location: str, name: str) -> int | None:
    """Highest batch sequence included in the table's current version, if any."""
    version = tables.current_version(spark, location, name)
    if version is None:
        return None
    try:
        log = spark.read.parquet(f"{location.rstrip('/')}/{name}/{_PROGRESS}")
    except AnalysisException:
        return None
    row = log.where(F.col("version") == version).agg(F.max("through").alias("t")).first()
    return None if row is None or row["t"] is None else int(row["t"])


def commit_progress(spark: SparkSession, location: str, name: str, version: str,
                    through: int, parts: Sequence[str] | None = None) -> None:
    progress = spark.range(1).select(F.lit(version).alias("version"),
                                     F.lit(through).cast("bigint").alias("through"))
    progress.coalesce(1).write.mode("append").parquet(
        f"{location.rstrip('/')}/{name}/{_PROGRESS}")
    tables.commit_version(spark, location, name, version, parts)


def _pending(batches: DataFrame, seq: str, through: int | None,
             max_batches: int | None) -> tuple[DataFrame, int | None]:
    pending = batches if through is None else batches.where(F.col(seq) > through)
    if max_batches is not None:
        seqs = pending.select(seq).distinct().orderBy(seq).limit(max_batches)
        last = seqs.agg(F.max(seq).alias("m")).first()["m"]
    else:
        last = pending.agg(F.max(seq).alias("m")).first()["m"]
    if last is None:
        return pending.limit(0), None
    return pending.where(F.col(seq) <= last), int(last)


def _key_match(left: DataFrame, right: DataFrame, key: Sequence[str]) -> list:
    """Join condition on ``key`` where NULL matches NULL; ``right`` holds ``_<k>``."""
    return [left[k].eqNullSafe(right[f"_{k}"]) for k in key]


def _folder() -> Column:
    """The part that a stored row lies in."""
    return F.regexp_extract("_metadata.file_path", r"/_versions/(.+)/[^/]+$", 1)


def _parts_with(current: DataFrame, won: DataFrame, key: Sequence[str]) -> list[str]:
    """Parts that hold rows of the keys in ``won``.  Only key columns are read, and of these
    only the row groups that may hold the first one."""
    first = F.col(key[0])
    ends = won.agg(F.min(f"_{key[0]}").alias("least"), F.max(f"_{key[0]}").alias("most")).first()
    near = current.select(*key, _folder().alias("_folder")).where(
        first.isNull() | first.between(F.lit(ends["least"]), F.lit(ends["most"])))
    held = near.join(won, _key_match(near, won, key), "left_semi").select("_folder").distinct()
    return [row["_folder"] for row in held.collect()]


def _replace(spark: SparkSession, location: str, name: str, rows: DataFrame,
             winners: DataFrame, key: Sequence[str], seq: str, through: int) -> None:
    """Commit a version in which each key of ``winners`` has its rows from its last batch, which
    are ``rows``, and all other keys the rows they had.  A NULL key is a key like any other."""
    columns = [c for c in rows.columns if c != seq]
    won = winners.select(*[F.col(k).alias(f"_{k}") for k in key])
    oldest = winners.agg(F.min("_winner")).first()[0]
    width = (through - oldest) // NEW_PARTS + 1
    part = F.col(seq) - (F.col(seq) - oldest) % width
    rows = rows.select(*columns, part.cast("bigint").alias(_PART)).distinct()
    parts = tables.current_parts(spark, location, name)
    if parts:
        changed = _parts_with(tables.read_parts(spark, location, name, parts), won, key)
        parts = [part for part in parts if part not in changed]
        if changed:
            old = tables.read_parts(spark, location, name, changed).withColumn(
                _PART, F.regexp_extract(_folder(), f"{_PART}=(-?[0-9]+)$", 1).try_cast("bigint"))
            rows = rows.unionByName(old.join(won, _key_match(old, won, key), "left_anti"))
    # Rows of one part go to few files, however many tasks read them.
    version = tables.write_version(rows.hint("rebalance", F.col(_PART)), location, name,
                                   partition_by=(_PART,))
    written = spark.read.schema(rows.drop(_PART).schema).parquet(
        tables.version_path(location, name, version))
    parts += sorted(row[0] for row in written.select(_folder()).distinct().collect())
    if not parts:
        parts = [tables.write_version(rows.drop(_PART).limit(0), location, name)]
    commit_progress(spark, location, name, version, through, parts)


def merge_batches(
    spark: SparkSession, location: str, name: str, batches: DataFrame,
    key: Sequence[str], seq: str, max_batches: int | None = None,
) -> int | None:
    """Apply pending batches (sequence > applied) to table ``name``; returns the sequence
    now applied through, or None when nothing was pending."""
    through = applied_through(spark, location, name)
    pending, last = _pending(batches, seq, through, max_batches)
    if last is None:
        return through
    winners = pending.groupBy(*key).agg(F.max(seq).alias("_winner"))
    won = winners.select(*[F.col(k).alias(f"_{k}") for k in key], "_winner")
    rows = pending.join(won, _key_match(pending, won, key), "inner").where(
        F.col(seq) == F.col("_winner")).select(*pending.columns)
    _replace(spark, location, name, rows, winners, key, seq, last)
    return last


def last_lines(lines: DataFrame, winners: DataFrame, key: str, seq: str) -> DataFrame:
    """Lines that arrived in the last header batch of their document.

    Compared as a difference, the batch is no key of the join, which then deals rows by document
    alone.
    """
    return lines.join(winners, key).where(F.col(seq) - F.col("_winner") == 0).select(*lines.columns)


def merge_document_batches(
    spark: SparkSession, location: str, header_name: str, line_name: str,
    headers: DataFrame, lines: DataFrame, key: str, seq: str,
    max_batches: int | None = None,
) -> int | None:
    """Upsert header and line batches keyed by document number into two tables.

    A document in a header batch replaces all earlier rows of that document in both
    tables; lines whose document has no header in their own batch are not merged.
    Each table tracks its own progress, so a stop between the two commits is repaired
    by the next run, and replays change nothing.

    The last header batch of each document is found once for both tables.  Rows meet it by plain
    equality of the document number, so that lines which were just joined by that number, and the
    search for repeated rows, need no further shuffle.
    """
    results = []
    last_batches: dict[tuple[int | None, int], DataFrame] = {}
    for name, batch in ((header_name, headers), (line_name, lines)):
        through = applied_through(spark, location, name)
        pending_headers, last = _pending(headers, seq, through, max_batches)
        if last is None:
            results.append(through)
            continue
        pending = batch.where(F.col(seq) <= last)
        if through is not None:
            pending = pending.where(F.col(seq) > through)
        if (through, last) not in last_batches:
            last_batches[through, last] = stored_lookup(
                pending_headers.groupBy(key).agg(F.max(seq).alias("_winner")))
        winners = last_batches[through, last]
        if name == header_name:
            # Headers without a number replace each other; plain equality does not find them.
            unnumbered = winners.where(F.col(key).isNull()).agg(F.max("_winner")).first()[0]
            winner = F.when(F.col(key).isNull(), F.lit(unnumbered)).otherwise(F.col("_winner"))
            rows = pending.join(winners, key, "left").where(F.col(seq) - winner == 0)
        else:
            rows = last_lines(pending, winners, key, seq)
        _replace(spark, location, name, rows.select(*batch.columns), winners, [key], seq, last)
        results.append(last)
    return min((r for r in results if r is not None), default=None)
