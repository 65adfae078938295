"""The nine conformed and generated dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import band, date_key, day_of_week, in_flag, surrogate_key, typed_null
from larder.operators.relational import conform_members, merge_attributes, stack_sources
from larder.operators.spines import date_spine, integer_spine
from larder.operators.windows import latest_per_key

# Meal periods by hour of day, inclusive ranges; any other hour is "Closed".
MEAL_BANDS: tuple[tuple[int, int, str], ...] = (
    (11, 13, "Lunch"),
    (14, 16, "Afternoon"),
    (17, 20, "Dinner"),
    (21, 22, "Late Night"),
)
CLOSED = "Closed"
# Hours counted as peak trading hours.
PEAK_HOURS: tuple[int, ...] = (12, 13, 18, 19, 20)


def dim_date(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per calendar day in [start, end), keyed by the integer yyyyMMdd date."""
    d = F.col("full_date")
    return date_spine(spark, start, end).select(
        date_key(d).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayname(d).alias("day_of_week_name"),
        day_of_week(d).cast("int").alias("day_of_week_number"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.month(d).cast("int").alias("month_number"),
        F.monthname(d).alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.year(d).cast("int").alias("year_number"),
        in_flag(day_of_week(d), [0, 6]).alias("is_weekend"),
    )


def dim_time_of_day(
    spark: SparkSession,
    bands: Sequence[tuple[int, int, str]] = MEAL_BANDS,
    peak_hours: Iterable[int] = PEAK_HOURS,
) -> DataFrame:
    """24 hourly rows keyed by the hour, with meal period and peak flag."""
    h = F.col("hour_of_day")
    return integer_spine(spark, 24, "hour_of_day").select(
        h.alias("time_key"),
        h,
        band(h, bands, CLOSED).alias("meal_period"),
        in_flag(h, list(peak_hours)).alias("is_peak_hours"),
    )


def dim_product_category(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory) pairs of the product master; pairs with NULL kept."""
    pairs = products.select("product_category", "product_subcategory").distinct()
    return pairs.select(
        surrogate_key("product_category", "product_subcategory").alias("product_category_key"),
        "product_category",
        "product_subcategory",
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product-master row with its key and its category pair's key.

    The category lookup is a plain two-column equality, so a product whose category or
    subcategory is NULL gets a NULL category key.  Not deduplicated: a relisted product
    gives two rows with the same key.
    """
    cat = categories.select("product_category", "product_subcategory", "product_category_key")
    joined = products.join(cat, on=["product_category", "product_subcategory"], how="left")
    return joined.select(
        surrogate_key("product_business_key").alias("product_key"),
        "product_business_key",
        "product_category_key",
        "product_name",
        "unit_of_measure",
        "wholesale_price",
        "primary_vendor",
        "secondary_vendor",
        "order_method",
        "description",
    )


def dim_vendor(products: DataFrame) -> DataFrame:
    """Distinct non-NULL vendor names named as primary or secondary vendor, in one scan."""
    names = products.select(
        F.explode(F.array("primary_vendor", "secondary_vendor")).alias("vendor_name")
    )
    members = names.where(F.col("vendor_name").isNotNull()).distinct()
    return members.select(surrogate_key("vendor_name").alias("vendor_key"), "vendor_name")


def dim_employee(po_headers: DataFrame, sales_headers: DataFrame) -> DataFrame:
    """One row per (employee_id, employee_name) pair seen on purchase orders or tickets.

    The role is the greatest non-NULL role seen for the pair; tickets carry no role.
    The key hashes the id alone, so an id seen under two names gives two rows with the
    same key.  Ticket pairs are deduplicated before the union, so the large ticket
    table crosses the shuffle as distinct pairs only.
    """
    po = po_headers.select("employee_id", "employee_name", "employee_role")
    tickets = sales_headers.select("employee_id", "employee_name").distinct().select(
        "employee_id", "employee_name", typed_null("string").alias("employee_role")
    )
    merged = merge_attributes(stack_sources(po, tickets), ["employee_id", "employee_name"],
                              ["employee_role"])
    return merged.select(
        surrogate_key("employee_id").alias("employee_key"),
        "employee_id",
        "employee_name",
        "employee_role",
    )


def dim_store_location(
    po_headers: DataFrame, inventory_headers: DataFrame, sales_headers: DataFrame
) -> DataFrame:
    """Distinct (store_id, store_name) pairs across purchasing, counts and tickets."""
    pairs = conform_members(
        *[h.select("store_id", "store_name") for h in (po_headers, inventory_headers, sales_headers)]
    )
    return pairs.select(surrogate_key("store_id").alias("store_key"), "store_id", "store_name")


def dim_order_channel(sales_headers: DataFrame) -> DataFrame:
    """Distinct raw channel strings, NULL included, compared exactly."""
    return sales_headers.select("order_channel").distinct().select(
        surrogate_key("order_channel").alias("channel_key"), "order_channel"
    )


def dim_menu_item(snapshots: DataFrame) -> DataFrame:
    """Each menu item's state in its own latest export; withdrawn items included."""
    latest = latest_per_key(snapshots, ["menu_item_business_key"], "extract_date")
    return latest.select(
        surrogate_key("menu_item_business_key").alias("menu_item_key"),
        "menu_item_business_key",
        "menu_item_pos_code",
        "menu_item_name",
        "menu_item_category",
        "menu_item_subcategory",
        "price",
        "description",
        "is_active",
        "is_vegetarian",
        "is_vegan",
        "is_gluten_free",
    )
