"""Change history over snapshot series: type-2 versions, value changes, expansion."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _dedupe_exports(snapshots: DataFrame, key: str, effective: str,
                    cols: Sequence[str]) -> DataFrame:
    """One row per (key, effective date); rows alike on both are copies."""
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_s")
    return snapshots.groupBy(key, effective).agg(best).select(
        key, effective, *[F.col(f"_s.{c}").alias(c) for c in cols])


def scd2_versions(
    snapshots: DataFrame, key: str, effective: str, tracked: Sequence[str]
) -> DataFrame:
    """Collapse runs of unchanged exports into type-2 versions.

    A version starts at a key's first export and at every export whose tracked values
    differ from the previous export's (NULL equals NULL, text compared exactly, so a
    value returning to an earlier one opens a new version).  Output: key,
    effective_date, expiration_date (the next version's start, exclusive; NULL for the
    last), is_current, then the tracked columns.  Windows are partitioned by key, and a
    key's exports are one row per export date, so a partition is bounded by the
    number of exports of one item.
    """
    rows = _dedupe_exports(snapshots, key, effective, tracked)
    w = Window.partitionBy(key).orderBy(effective)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else (same & eq)
    first = F.lag(effective).over(w).isNull()
    starts = rows.withColumn("_starts", first | ~same).where("_starts").drop("_starts")
    w2 = Window.partitionBy(key).orderBy(effective)
    nxt = F.lead(effective).over(w2)
    return starts.select(
        key,
        F.col(effective).alias("effective_date"),
        nxt.alias("expiration_date"),
        nxt.isNull().alias("is_current"),
        *tracked,
    )


def value_changes(
    snapshots: DataFrame, key: str, effective: str, value: str
) -> DataFrame:
    """Every change of ``value`` between consecutive exports of a key.

    Output: key, change_date, old_value, new_value.  NULL against a value is a change;
    NULL against NULL is not.  The key's first export is never a change.
    """
    rows = _dedupe_exports(snapshots, key, effective, [value])
    w = Window.partitionBy(key).orderBy(effective)
    prev = F.lag(value).over(w)
    marked = rows.select(key, effective, value, prev.alias("_old"),
                         F.lag(effective).over(w).alias("_prev_date"))
    return marked.where(F.col("_prev_date").isNotNull() & ~F.col(value).eqNullSafe(F.col("_old")))\
        .select(key, F.col(effective).alias("change_date"), F.col("_old").alias("old_value"),
                F.col(value).alias("new_value"))


def expand_snapshots(
    items: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    launch: str = "launch_date",
    change: str = "price_change_date",
    withdrawal: str = "withdrawal_date",
    old_price: str = "old_price",
    new_price: str = "new_price",
    until: str | None = None,
) -> DataFrame:
    """Monthly exports (first of each month in [start, end]) generated from an item list.

    Each item row carries its launch date, an optional price-change date with the
    price before and after it, and an optional withdrawal date.  An item appears from
    its launch month on; before the change date it carries the old price, from it on the
    new one; from the withdrawal date on it stays listed as inactive.  An item with several
    states has one row for each, and ``until`` names the column with the date on which the
    next state takes over (NULL for the last).  Rows are made by a generator per item
    (no cross join), so the output grows with items x months.
    """
    lo = F.lit(dt.date.fromisoformat(str(start)))
    hi = F.lit(dt.date.fromisoformat(str(end)))
    first = F.greatest(F.trunc(F.col(launch), "month"), F.trunc(lo, "month"))
    first = F.when(first < F.col(launch), F.add_months(first, 1)).otherwise(first)
    last = F.least(hi, F.trunc(F.date_sub(F.col(until), 1), "month")) if until else hi
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    rows = items.where(first <= last).withColumn("extract_date", F.explode(months))
    d = F.col("extract_date")
    changed = F.col(change).isNotNull() & (d >= F.col(change))
    withdrawn = F.col(withdrawal).isNotNull() & (d >= F.col(withdrawal))
    return rows.withColumn("price", F.when(changed, F.col(new_price)).otherwise(F.col(old_price)))\
        .withColumn("is_active", ~withdrawn)


def change_ratio(new: Column, old: Column) -> Column:
    """new / old - 1 as double; NULL when either is NULL or old is zero."""
    return F.when(new.isNull() | old.isNull() | (old == 0), F.lit(None).cast("double")).otherwise(
        new.cast("double") / old.cast("double") - 1)
