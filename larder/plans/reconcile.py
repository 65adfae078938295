"""Facts against the document lines they come from, without building the facts.

A line appears in a fact once for each copy of its header and each dimension row that its keys
find, so its number of fact rows is the product of these counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.relational import stack_sources
from larder.plans.mart import StarSchema
from larder.plans.refresh import FACT_SOURCES, FactSource

AMOUNTS = {"fact_sales": "net_sales_amount", "fact_purchasing": "net_purchase_amount",
           "fact_inventory_valuation": "inventory_value"}


def _with_matches(rows: DataFrame, source: FactSource, stars: StarSchema) -> DataFrame:
    """``rows`` with ``matches``, how often the lookups of their own columns repeat each of them."""
    rows = rows.withColumn("matches", F.lit(1).cast("long"))
    for dimension, column, used in source.members:
        often = stars.lookup(dimension).where(F.col(column).isNotNull()).groupBy(column).agg(
            F.count("*").alias("found")).where("found > 1")
        for own in used:
            if own in rows.columns:
                rows = rows.join(often.withColumnRenamed(column, own), own, "left").withColumn(
                    "matches", F.col("matches") * F.coalesce("found", F.lit(1))).drop("found")
    return rows


def _reconciled(stars: StarSchema, name: str) -> DataFrame:
    source, amount = FACT_SOURCES[name], F.col(AMOUNTS[name])
    document = source.document
    start, end = (F.lit(str(limit)).cast("date") for limit in stars.calendar)
    day = F.col(source.day).cast("date")
    headers = _with_matches(stars.staging(source.headers), source, stars).groupBy(document).agg(
        F.max(F.when((day >= start) & (day < end), day)).alias("day"), F.sum("matches").alias("copies"))
    # One row for each document before headers are joined.
    lines = _with_matches(stars.staging(source.lines), source, stars).groupBy(document).agg(
        F.count("*").alias("source_rows"), F.sum("matches").alias("fact_rows"),
        F.sum(amount).alias("source_amount"), F.sum(amount * F.col("matches")).alias("fact_amount"))
    copies = F.coalesce("copies", F.lit(0))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(20,2)")

    return lines.join(headers, document, "left").groupBy(
        F.year("day").alias("year_number"), F.month("day").alias("month_number")).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum(F.when(copies == 0, F.col("source_rows")).otherwise(0)).alias("orphan_rows"),
        F.sum(F.col("fact_rows") * copies).alias("fact_rows"),
        total(F.col("source_amount")).alias("source_amount"),
        total(F.col("fact_amount") * copies).alias("fact_amount")).select(
        F.lit(name).alias("fact_name"), "*",
        (F.col("fact_amount") - F.col("source_amount")).cast("decimal(22,2)").alias("amount_difference"))


def reconcile_facts(stars: StarSchema) -> DataFrame:
    """Rows and amounts of each fact and of its source lines, by month of the document.

    Lines without a header, undated ones and those outside the calendar share a month that is
    NULL.  NULL amounts count as nothing.
    """
    return stack_sources(*[_reconciled(stars, name) for name in FACT_SOURCES])
