"""Purchasing and vendor jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import star_schema
from larder.plans import purchasing
from larder.sources.raw import open_sources


def monthly_purchases_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasing fact summarised by month and vendor."""
    mart = star_schema(spark, source_dir)
    return purchasing.monthly_purchases_by_vendor(
        mart.fact("fact_purchasing"), mart.dimension("dim_date"), mart.dimension("dim_vendor"))


def purchase_price_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average price paid per product and month against the list price."""
    raw = open_sources(spark, source_dir)
    return purchasing.purchase_price_variance(raw["purchase_order_lines"],
                                              raw["purchase_order_headers"],
                                              raw["master_product_list"])


def vendor_spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly net purchases per vendor spelling and share of the year."""
    raw = open_sources(spark, source_dir)
    return purchasing.vendor_spend_share(raw["purchase_order_lines"], raw["purchase_order_headers"])


def vendor_name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase-order vendor spellings missing from the product master."""
    raw = open_sources(spark, source_dir)
    return purchasing.vendor_name_mismatches(raw["purchase_order_headers"],
                                             raw["master_product_list"])


def vendor_product_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which vendors supply which products, as primary or secondary source."""
    raw = open_sources(spark, source_dir)
    return purchasing.vendor_product_bridge(raw["master_product_list"])


def weeks_without_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks in which a store placed no purchase order."""
    raw = open_sources(spark, source_dir, ("purchase_order_headers",))
    return purchasing.weeks_without_purchase(raw["purchase_order_headers"])


def vendor_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index of every product against its first purchase month."""
    raw = open_sources(spark, source_dir)
    return purchasing.vendor_price_trend(raw["purchase_order_lines"], raw["purchase_order_headers"])


def weekly_purchases_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase orders and spend per store and week, weeks without any included."""
    raw = open_sources(spark, source_dir, ("purchase_order_lines", "purchase_order_headers"))
    return purchasing.weekly_purchases_by_store(raw["purchase_order_lines"], raw["purchase_order_headers"])
