"""Menu jobs: prices in force, sellable items, history and menu data checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import CALENDAR_END, CALENDAR_START, star_schema
from larder.plans import menu
from larder.plans.staging import stg_menu_item_snapshots
from larder.sources.raw import open_sources

LAST_BUSINESS_DAY = dt.date.fromisoformat(CALENDAR_END) - dt.timedelta(days=1)


def _sales_and_menu(spark: SparkSession, source_dir: str):
    raw = open_sources(spark, source_dir, ("sales_order_lines", "sales_order_headers",
                                           "menu_item_snapshots"))
    return (raw["sales_order_lines"], raw["sales_order_headers"],
            stg_menu_item_snapshots(raw["menu_item_snapshots"]))


def _menu(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = open_sources(spark, source_dir, ("menu_item_snapshots",))
    return stg_menu_item_snapshots(raw["menu_item_snapshots"])


def as_of_menu_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu export in force on the sale date, per sold line and candidate item."""
    return menu.as_of_menu_price(*_sales_and_menu(spark, source_dir))


def menu_price_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold lines whose charged price differs from the menu price in force."""
    return menu.menu_price_mismatches(*_sales_and_menu(spark, source_dir))


def sales_of_inactive_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold lines of items withdrawn or not yet exported on the sale date."""
    return menu.sales_of_inactive_items(*_sales_and_menu(spark, source_dir))


def active_menu_items_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu items sellable on each business day."""
    return menu.active_menu_items_by_day(_menu(spark, source_dir), CALENDAR_START,
                                         LAST_BUSINESS_DAY)


def menu_item_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of menu items."""
    return menu.menu_item_history(_menu(spark, source_dir))


def menu_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every menu price change between consecutive exports."""
    return menu.menu_price_changes(_menu(spark, source_dir))


def dietary_flag_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current items whose stored dietary flags disagree with their name and description."""
    return menu.dietary_flag_check(star_schema(spark, source_dir).dimension("dim_menu_item"))


def pos_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """POS codes shared by several current menu items."""
    mart = star_schema(spark, source_dir)
    return menu.pos_code_conflicts(mart.dimension("dim_menu_item"),
                                   mart.raw["sales_order_lines"])


def sales_at_menu_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold lines priced again at the menu price in force."""
    return menu.sales_at_menu_price(*_sales_and_menu(spark, source_dir))


def reprice_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold line at the menu price in force, with the revenue that wrong prices cost."""
    return menu.reprice_sales_lines(*_sales_and_menu(spark, source_dir))


def sales_by_menu_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity sold per day at each price a menu item has had."""
    return menu.sales_by_menu_price(*_sales_and_menu(spark, source_dir))
