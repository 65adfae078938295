"""Cost-of-goods-sold and stock-count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import CALENDAR_END, CALENDAR_START, star_schema
from larder.plans import cogs, fifo, inventory
from larder.sources.raw import open_sources


def monthly_cogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report: monthly COGS over the built facts, all stores pooled."""
    mart = star_schema(spark, source_dir)
    return cogs.monthly_cogs(
        mart.fact("fact_inventory_valuation"), mart.fact("fact_purchasing"),
        mart.dimension("dim_date"),
    )


def food_cost_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly COGS as a share of the month's net sales."""
    mart = star_schema(spark, source_dir)
    dim_date = mart.dimension("dim_date")
    report = cogs.monthly_cogs(mart.fact("fact_inventory_valuation"),
                               mart.fact("fact_purchasing"), dim_date)
    return inventory.food_cost_percentage(report, mart.fact("fact_sales"), dim_date)


def inventory_balance_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing stock value per store and month from the store's last count that month."""
    raw = open_sources(spark, source_dir)
    return inventory.inventory_balance_by_store_month(raw["inventory_valuation_lines"],
                                                      raw["inventory_valuation_headers"])


def inventory_count_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-months with no stock count or with more than one."""
    raw = open_sources(spark, source_dir)
    return inventory.inventory_count_gaps(raw["inventory_valuation_headers"])


def _stock_and_purchases(spark: SparkSession, source_dir: str):
    raw = open_sources(spark, source_dir)
    return (raw["inventory_valuation_lines"], raw["inventory_valuation_headers"],
            raw["purchase_order_lines"], raw["purchase_order_headers"])


def monthly_cogs_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """COGS per store and counted month."""
    return inventory.monthly_cogs_by_store(*_stock_and_purchases(spark, source_dir))


def monthly_cogs_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """COGS per product category and counted month within the calendar."""
    return inventory.monthly_cogs_by_category(*_stock_and_purchases(spark, source_dir),
                                              CALENDAR_START, CALENDAR_END)


def product_usage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of each product used per store and counted month."""
    return inventory.product_usage_by_month(*_stock_and_purchases(spark, source_dir))


def negative_usage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-product-months with negative usage: miscounts, missing orders or transfers."""
    return inventory.negative_usage_products(product_usage_by_month(spark, source_dir))


def stock_at_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's last stock count valued at today's list prices."""
    raw = open_sources(spark, source_dir)
    return inventory.stock_at_list_price(raw["inventory_valuation_lines"],
                                         raw["inventory_valuation_headers"],
                                         raw["master_product_list"])


def inventory_turnover_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of stock on hand per product category and month."""
    return inventory.inventory_turnover_by_category(*_stock_and_purchases(spark, source_dir))


def store_cogs_vs_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food-cost ratio per store and counted month."""
    raw = open_sources(spark, source_dir, ("sales_order_lines", "sales_order_headers"))
    return inventory.store_cogs_vs_sales_by_month(
        monthly_cogs_by_store(spark, source_dir), raw["sales_order_lines"], raw["sales_order_headers"])


def fifo_stock_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every closing stock at what the store last paid for it, next to its booked value."""
    return fifo.fifo_stock_value(*_stock_and_purchases(spark, source_dir))


def revalue_last_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line of the stores' last stock counts at the product master's price."""
    raw = open_sources(spark, source_dir)
    return inventory.revalue_last_count(raw["inventory_valuation_lines"],
                                        raw["inventory_valuation_headers"], raw["master_product_list"])
