"""Jobs that follow products from the storeroom to the plate by recipe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.jobs import cogs
from larder.plans import kitchen
from larder.schemas import KITCHEN_SCHEMAS, RAW_TABLES
from larder.sources.raw import open_sources

# The week to order for.
ORDER_WEEK = dt.date(2025, 12, 15)


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return open_sources(spark, source_dir, (*RAW_TABLES, *KITCHEN_SCHEMAS))


def theoretical_food_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's monthly food-cost ratio next to the ratio its recipes allow."""
    return kitchen.theoretical_food_cost(cogs.store_cogs_vs_sales_by_month(spark, source_dir),
                                         _tables(spark, source_dir))


def menu_engineering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu items by popularity and margin, to promote, reprice, rework or drop."""
    return kitchen.menu_engineering(_tables(spark, source_dir))


def product_usage_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock used between two counts, split into sold, wasted and unexplained."""
    return kitchen.product_usage_breakdown(cogs.inventory_balance_by_store_month(spark, source_dir),
                                           _tables(spark, source_dir))


def suggested_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each store should order for the coming week."""
    return kitchen.suggested_purchase_orders(_tables(spark, source_dir), ORDER_WEEK)
