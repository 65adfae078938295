"""Ordered operators: latest row per key and the previous period's value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` value for each key.

    Written as an aggregation of ``max(struct(order, other columns...))`` rather than a
    ranking window: partial aggregation combines rows inside each map task, so a key
    holding a large share of the rows never lands whole in one task.  Ties on the
    order value are broken by the remaining columns, so the result is deterministic.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col(f"_best.{order}").alias(order), *[F.col(f"_best.{c}").alias(c) for c in others]
    ).select(*df.columns)


def previous_period(c: str | Column, order: Sequence[str], by: Sequence[str] = ()) -> Column:
    """Previous row's value in ``order`` (within ``by``); NULL on the first row."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return F.lag(F.col(c) if isinstance(c, str) else c).over(w)
