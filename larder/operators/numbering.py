"""Gap-free numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import map_values
from larder.operators.relational import stored_lookup


def number_rows(df: DataFrame, by: str, order: Sequence[str], name: str = "number") -> DataFrame:
    """Number the rows of each ``by`` value 1, 2, ... in ascending ``order``, NULLs first.

    Rows are sorted by range, so one group may lie in many tasks.  Each task numbers its own
    share, and the sizes of the shares before it are added.  Rows without a group get NULL.
    """
    ranged = stored_lookup(df.repartitionByRange(by, *order).withColumn("_task", F.spark_partition_id()))
    before = Window.partitionBy(by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.where(F.col(by).isNotNull()).groupBy(by, "_task").agg(F.count("*").alias("_size"))
    starts = sizes.select(by, "_task", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(by, "_task").orderBy(*order))
    return ranged.withColumn("_place", place).join(starts, [by, "_task"], "left").select(
        *df.columns, (F.col("_start") + F.col("_place")).alias(name))


def business_key(prefix: Column, number: Column, width: int = 3) -> Column:
    """``DRY-007``: a prefix and a number with at least ``width`` digits, NULL if either is."""
    return F.when(prefix.isNotNull() & number.isNotNull(),
                  F.format_string(f"%s-%0{width}d", prefix, number))


def assign_business_keys(df: DataFrame, prefixes: dict[str, str], by: str, order: Sequence[str],
                         name: str) -> DataFrame:
    """``df`` with a key for each row from the prefix of its ``by`` value and its number there."""
    numbered = number_rows(df, by, order, "_number")
    return numbered.withColumn(name, business_key(map_values(by, prefixes), F.col("_number"))).drop("_number")
