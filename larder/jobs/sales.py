"""Sales reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import star_schema
from larder.plans import sales
from larder.sources.raw import open_sources


def _tickets(spark: SparkSession, source_dir: str):
    raw = open_sources(spark, source_dir, ("sales_order_lines", "sales_order_headers"))
    return raw["sales_order_lines"], raw["sales_order_headers"]


def daily_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily tickets, net sales and discounts per raw order channel."""
    return sales.daily_sales_by_channel(*_tickets(spark, source_dir))


def hourly_sales_by_meal_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per store by meal period and peak flag."""
    return sales.hourly_sales_by_meal_period(*_tickets(spark, source_dir))


def discount_rate_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount share of extended sales per store and employee."""
    return sales.discount_rate_by_employee(*_tickets(spark, source_dir))


def average_ticket_by_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket count and average ticket value per month and channel."""
    return sales.average_ticket_by_channel_month(*_tickets(spark, source_dir))


def approx_ticket_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile ticket value per store and month."""
    return sales.approx_ticket_value_quantiles(*_tickets(spark, source_dir))


def approx_distinct_tickets_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct tickets per POS code and month."""
    return sales.approx_distinct_tickets_per_item(*_tickets(spark, source_dir))


def top_menu_items_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling POS codes per store and month, ties kept."""
    return sales.top_menu_items_by_store_month(*_tickets(spark, source_dir))


def monthly_sales_by_menu_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact summarised by month and menu category."""
    mart = star_schema(spark, source_dir)
    return sales.monthly_sales_by_menu_category(
        mart.fact("fact_sales"), mart.dimension("dim_date"), mart.dimension("dim_menu_item"))


def discount_outlier_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets discounted far more than usual for their store and month."""
    raw = open_sources(spark, source_dir)
    return sales.discount_outlier_tickets(raw["sales_order_lines"], raw["sales_order_headers"])
