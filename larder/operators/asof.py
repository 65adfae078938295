"""As-of lookups over dated snapshots, written as equi-joins.

A snapshot series (one row per key per export date) becomes validity intervals
[valid_from, valid_to).  An event then needs the interval of its key that contains
its date.  Spark has no as-of join, and a plain range join compares each event with
every export of its key; instead each interval is listed once per calendar month it
overlaps, and events join on (key, month) with the range test as a residual filter.
Each (key, month) holds only the few intervals active in that month, so the work per
event is constant and there is no non-equi join anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def state_intervals(
    snapshots: DataFrame, key: str, effective: str, attrs: Sequence[str]
) -> DataFrame:
    """Validity intervals of each key's states: columns key, valid_from, valid_to, attrs.

    Rows equal in key and date collapse to one (ties broken deterministically); the
    last state of a key is open-ended (valid_to NULL).
    """
    states = _one_per_date(snapshots, key, effective, attrs)
    w = Window.partitionBy(key).orderBy(effective)
    return states.select(
        key, F.col(effective).alias("valid_from"),
        F.lead(effective).over(w).alias("valid_to"), *attrs,
    )


def _one_per_date(snapshots: DataFrame, key: str, effective: str,
                  attrs: Sequence[str]) -> DataFrame:
    best = F.max(F.struct(*[F.col(a) for a in attrs])).alias("_s")
    return snapshots.groupBy(key, effective).agg(best).select(
        key, effective, *[F.col(f"_s.{a}").alias(a) for a in attrs])


def month_buckets(intervals: DataFrame) -> DataFrame:
    """Each interval once per month it overlaps, as column ``_bucket`` (first of month).

    The open-ended last interval is listed for its first month only; events after it
    are clamped to that month by ``event_bucket``.
    """
    last_day = F.coalesce(F.date_sub("valid_to", 1), F.col("valid_from"))
    return intervals.withColumn("_bucket", F.explode(F.sequence(
        F.trunc("valid_from", "month"), F.trunc(last_day, "month"), F.expr("INTERVAL 1 MONTH"))))


def last_buckets(intervals: DataFrame, key: str) -> DataFrame:
    """Per key, the month of its last state (where later events are clamped)."""
    return intervals.groupBy(key).agg(F.trunc(F.max("valid_from"), "month").alias("_last_bucket"))


def event_bucket(at: Column, last_bucket: Column) -> Column:
    """The bucket an event date falls in: its month, but no later than the key's last."""
    return F.least(F.trunc(at, "month"), last_bucket)


def as_of_join(
    events: DataFrame, buckets: DataFrame, key: str, at: str, attrs: Sequence[str]
) -> DataFrame:
    """Left join each event to its key's state valid at ``at`` (NULL state if none).

    ``events`` must carry ``_last_bucket`` for its key (see ``last_buckets``), and
    ``buckets`` comes from ``month_buckets``.  An event before the key's first state,
    or with a NULL date, keeps its row with NULL state columns.
    """
    b = buckets.select(F.col(key).alias("_k"), F.col("_bucket").alias("_b"), "valid_from",
                       "valid_to", *attrs)
    ev = events.withColumn("_eb", event_bucket(F.col(at), F.col("_last_bucket")))
    cond = ((F.col(key) == F.col("_k")) & (F.col("_eb") == F.col("_b"))
            & (F.col(at) >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    return ev.join(b, cond, "left").drop("_k", "_b", "_eb", "_last_bucket", "valid_to")


def days_in_force(
    intervals: DataFrame, start: Column, end_inclusive: Column, day: str = "business_date"
) -> DataFrame:
    """Each interval expanded to the calendar days it covers within [start, end_inclusive]."""
    lo = F.greatest(F.col("valid_from"), start)
    hi = F.least(F.coalesce(F.date_sub("valid_to", 1), end_inclusive), end_inclusive)
    return intervals.where(lo <= hi).withColumn(day, F.explode(F.sequence(lo, hi)))
