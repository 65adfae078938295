"""Cost of goods sold: beginning inventory + purchases - ending inventory.

The inventory fact is a periodic snapshot, so it is summed across products and
stores but never across dates; purchases are a flow and add up freely.  Each fact
is aggregated to the month first and only then aligned, so no fact rows are ever
multiplied by the alignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.relational import drill_across, with_calendar
from larder.operators.windows import previous_period

MONTH = ("year_number", "month_number")


def monthly_inventory(fact_inventory: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Summed inventory value per calendar month (two counts in a month add)."""
    return (
        with_calendar(fact_inventory.select("date_key", "inventory_value"), dim_date,
                      [*MONTH, "month_name"])
        .groupBy(*MONTH, "month_name")
        .agg(F.sum("inventory_value").alias("ending_inventory_value"))
    )


def monthly_purchases(fact_purchasing: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Summed net purchase amount per calendar month."""
    return (
        with_calendar(fact_purchasing.select("date_key", "net_purchase_amount"), dim_date,
                      list(MONTH))
        .groupBy(*MONTH)
        .agg(F.sum("net_purchase_amount").alias("total_purchases_value"))
    )


def cogs_columns(beginning: str, purchases: str, ending: str) -> F.Column:
    """beginning + purchases - ending, NULL when any term is NULL (no coalescing)."""
    return F.col(beginning) + F.col(purchases) - F.col(ending)


def monthly_cogs(fact_inventory: DataFrame, fact_purchasing: DataFrame,
                 dim_date: DataFrame) -> DataFrame:
    """One row per month with an inventory count, all stores pooled, in month order.

    The opening value is the previous counted month's closing value (by row, so an
    uncounted month is skipped and its purchases are lost).  The window runs over one
    row per month, so its single partition stays tiny at any data size.
    """
    combined = drill_across(
        monthly_inventory(fact_inventory, dim_date),
        monthly_purchases(fact_purchasing, dim_date),
        MONTH,
    ).withColumn("beginning_inventory_value",
                 previous_period("ending_inventory_value", list(MONTH)))
    return combined.select(
        *MONTH,
        "month_name",
        "beginning_inventory_value",
        "total_purchases_value",
        "ending_inventory_value",
        cogs_columns("beginning_inventory_value", "total_purchases_value",
                     "ending_inventory_value").alias("monthly_cogs"),
    ).orderBy(*MONTH)
