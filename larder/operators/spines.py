"""Row generators: day, integer and period spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_date(d: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day in [start, end) as column ``full_date``; end excluded."""
    s, e = _as_date(start), _as_date(end)
    if e < s:
        raise ValueError(f"calendar end {e} is before its start {s}")
    n = (e - s).days
    return spark.range(n).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("full_date")
    )


def integer_spine(spark: SparkSession, n: int, name: str = "n") -> DataFrame:
    """Gap-free integers 0..n-1."""
    return spark.range(n).select(F.col("id").cast("int").alias(name))


def period_dates(start: Column, end: Column, grain: str) -> Column:
    """Array of the period dates from ``start`` to ``end``, both included.

    grain is ``week`` (every 7 days from start), ``month_start`` or ``month_end``.
    """
    if grain == "week":
        return F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))
    dates = F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH"))
    if grain == "month_end":
        dates = F.transform(dates, F.last_day)
    elif grain != "month_start":
        raise ValueError(f"unknown grain {grain!r}")
    return F.filter(dates, lambda day: day.between(start, end))
