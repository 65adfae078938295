"""Menu reports: prices in force at sale time, sellable items, history and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.asof import (
    as_of_join, days_in_force, last_buckets, month_buckets, state_intervals,
)
from larder.operators.enrich import dietary_flags, price_lines
from larder.operators.history import change_ratio, scd2_versions, value_changes
from larder.operators.relational import attach_headers, stored_lookup

TICKET = "order_ticket_number"
KEY = "menu_item_business_key"
TRACKED = (
    "menu_item_pos_code", "menu_item_name", "menu_item_category", "menu_item_subcategory",
    "price", "description", "is_active", "is_vegetarian", "is_vegan", "is_gluten_free",
)


def menu_state_at_sale(
    lines: DataFrame, headers: DataFrame, snapshots: DataFrame, line_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Each sold line with every menu item whose exports carry its POS code, and that
    item's export in force on the sale date.

    ``snapshots`` is the staging menu model.  Output columns: the line's ticket, line
    number, POS code, ``line_cols``, sale_date, menu_item_business_key, menu_price,
    menu_is_active, extract_date and ``candidates`` (how many items carry the code).
    A line with no candidate or a NULL sale date keeps one row with NULL item columns;
    a candidate with no export yet has NULL state.  The menu-side tables (code to item
    pairs, and intervals bucketed by month) grow with the menu, not with sales; they are
    stored first, so Spark knows their size when it joins them to the lines.
    """
    sold = attach_headers(
        lines.select(TICKET, "line_number", "menu_item_pos_code", *line_cols),
        headers.select(TICKET, "order_timestamp"), TICKET,
    ).withColumn("sale_date", F.to_date("order_timestamp")).drop("order_timestamp")
    pairs = snapshots.where(F.col("menu_item_pos_code").isNotNull()).select(
        F.col("menu_item_pos_code").alias("_code"), KEY).distinct()
    counts = pairs.groupBy("_code").agg(F.count(F.lit(1)).alias("candidates"))
    intervals = state_intervals(snapshots, KEY, "extract_date", ["price", "is_active"])
    candidates = stored_lookup(
        pairs.join(counts, "_code").join(last_buckets(intervals, KEY), KEY))
    buckets = stored_lookup(
        month_buckets(intervals).withColumn("extract_date", F.col("valid_from")))
    cond = (F.col("menu_item_pos_code") == F.col("_code")) & F.col("sale_date").isNotNull()
    rows = sold.join(candidates, cond, "left").drop("_code")
    state = as_of_join(rows, buckets, KEY, "sale_date", ["price", "is_active", "extract_date"])
    return state.select(
        TICKET, "line_number", "menu_item_pos_code", *line_cols, "sale_date", KEY,
        F.col("price").alias("menu_price"), F.col("is_active").alias("menu_is_active"),
        "extract_date", "candidates",
    )


def as_of_menu_price(lines: DataFrame, headers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For every sold line, the export in force on the sale date of each candidate item."""
    return menu_state_at_sale(lines, headers, snapshots).drop("candidates")


def _single_item(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("candidates") == 1) & F.col("sale_date").isNotNull())


def menu_price_mismatches(lines: DataFrame, headers: DataFrame,
                          snapshots: DataFrame) -> DataFrame:
    """Sold lines charged a unit price other than the menu price in force that day.

    Only POS codes of exactly one item are judged; a missing menu price counts as a
    mismatch.
    """
    rows = _single_item(menu_state_at_sale(lines, headers, snapshots, ("unit_price",)))
    bad = rows.where(F.col("menu_price").isNull()
                     | ~F.col("unit_price").eqNullSafe(F.col("menu_price")))
    return bad.select(
        TICKET, "line_number", "menu_item_pos_code", "sale_date", "unit_price", "menu_price",
        (F.col("unit_price") - F.col("menu_price")).alias("difference"),
    )


def sales_of_inactive_items(lines: DataFrame, headers: DataFrame,
                            snapshots: DataFrame) -> DataFrame:
    """Sold lines of items withdrawn, or not yet exported, on the sale date."""
    rows = _single_item(menu_state_at_sale(lines, headers, snapshots, ("net_sales_amount",)))
    bad = rows.where(F.col("menu_is_active").isNull() | ~F.col("menu_is_active"))
    reason = F.when(F.col("extract_date").isNull(), F.lit("no_export")).otherwise(
        F.lit("inactive"))
    return bad.select(TICKET, "line_number", KEY, "sale_date", reason.alias("reason"),
                      "net_sales_amount")


def active_menu_items_by_day(
    snapshots: DataFrame, first_day: str | dt.date, last_day: str | dt.date
) -> DataFrame:
    """Items sellable on each day of [first_day, last_day]: the state in force that day
    is chosen first, then tested for being active (NULL counts as inactive)."""
    intervals = state_intervals(snapshots, KEY, "extract_date", ["price", "is_active"])
    active = intervals.where(F.col("is_active"))
    lo = F.lit(dt.date.fromisoformat(str(first_day)))
    hi = F.lit(dt.date.fromisoformat(str(last_day)))
    return days_in_force(active, lo, hi).select("business_date", KEY, "price")


def menu_item_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 versions of each menu item over its monthly exports."""
    return scd2_versions(snapshots, KEY, "extract_date", TRACKED)


def menu_price_changes(snapshots: DataFrame) -> DataFrame:
    """Every menu price change between consecutive exports of an item."""
    changes = value_changes(snapshots, KEY, "extract_date", "price")
    return changes.select(
        KEY, "change_date", F.col("old_value").alias("old_price"),
        F.col("new_value").alias("new_price"),
        change_ratio(F.col("new_value"), F.col("old_value")).alias("change_ratio"),
    )


def dietary_flag_check(dim_menu_item: DataFrame) -> DataFrame:
    """Current menu items whose stored dietary flags disagree with their text."""
    flagged = dietary_flags(dim_menu_item, "menu_item_name", "description")
    pairs = [("computed_vegetarian", "is_vegetarian"), ("computed_vegan", "is_vegan"),
             ("computed_gluten_free", "is_gluten_free")]
    differs = None
    for computed, stored in pairs:
        d = ~F.col(computed).eqNullSafe(F.col(stored))
        differs = d if differs is None else (differs | d)
    return flagged.where(differs).select(KEY, *[c for c, _ in pairs], *[s for _, s in pairs])


def pos_code_conflicts(dim_menu_item: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """POS codes carried by two or more current menu items, with their sales line count.

    The conflicting codes are few (bounded by the menu), so they are broadcast and the
    sales lines are filtered to them before a partially aggregated count.
    """
    coded = dim_menu_item.where(F.col("menu_item_pos_code").isNotNull())
    conflicts = coded.groupBy(F.col("menu_item_pos_code").alias("pos_code")).agg(
        F.count_distinct(KEY).alias("items"),
        F.array_sort(F.collect_set(KEY)).alias("business_keys"),
    ).where(F.col("items") >= 2)
    conflicts = stored_lookup(conflicts)
    counted = sales_lines.join(conflicts.select(F.col("pos_code").alias("menu_item_pos_code")),
                               "menu_item_pos_code", "left_semi").groupBy(
        F.col("menu_item_pos_code").alias("pos_code")).agg(
        F.count(F.lit(1)).alias("sales_lines"))
    return conflicts.join(counted, "pos_code", "left").select(
        "pos_code", "items", "business_keys",
        F.coalesce(F.col("sales_lines"), F.lit(0)).alias("sales_lines"),
    )


def sales_at_menu_price(lines: DataFrame, headers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sold lines priced again at the menu price in force, at the discount rate they had.

    Only POS codes of exactly one item are priced; without a menu price the new amounts are
    NULL, as they are where the discount rate is unknown: without a discount amount or an
    extended price.  ``net_difference`` is what the line brought in above its menu price.
    """
    rate = F.try_divide("charged_discount", "charged_price")
    rows = _single_item(menu_state_at_sale(
        lines.withColumnsRenamed({"extended_price": "charged_price",
                                  "discount_amount": "charged_discount"}),
        headers, snapshots,
        ("quantity_sold", "charged_price", "charged_discount", "net_sales_amount")))
    priced = price_lines(rows.withColumn("discount_rate", rate), "menu_price", "quantity_sold",
                         "discount_rate")
    return priced.select(
        TICKET, "line_number", KEY, "sale_date", "quantity_sold", "menu_price", "extended_price",
        "discount_amount", "net_amount", "net_sales_amount",
        (F.col("net_sales_amount") - F.col("net_amount")).alias("net_difference"))


def reprice_sales_lines(lines: DataFrame, headers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every dated sold line at the menu price in force, keeping its discount rate.

    A POS code that several items have carried has no menu price.  ``difference`` is what the
    line brought in above its menu price.  Amounts are rounded half away from zero, from exact
    fractions of whole cents.
    """
    code = "menu_item_pos_code"
    single = snapshots.where(F.col(code).isNotNull()).groupBy(code).agg(
        F.min(KEY).alias("_first"), F.max(KEY).alias("_last")).where("_first = _last").select(
        code, F.col(code).alias("_single"))
    coded = snapshots.join(single, code, "left").withColumn(code, F.col("_single")).drop("_single")
    dated = headers.where("order_timestamp is not null").select(TICKET, "order_timestamp").distinct()
    rows = menu_state_at_sale(lines, dated, coded, (
        "quantity_sold", "extended_price", "discount_amount", "net_sales_amount"))
    cents = rows.withColumn(
        "repriced_extended", F.round(F.col("menu_price") * F.col("quantity_sold"), 2).cast("decimal(20,2)")
    ).withColumns({"_product": F.expr(
        "cast(repriced_extended * 100 as decimal(20,0)) * cast(discount_amount * 100 as decimal(10,0))"),
        "_whole": F.expr("cast(extended_price * 100 as decimal(10,0))")})
    twice = F.expr("cast(2 * abs(_product) + abs(_whole) as decimal(36,0))")
    step = F.expr("nullif(2 * abs(_whole), 0)")
    size = ((twice - twice % step) / step).cast("decimal(34,0)") / F.lit(100).cast("decimal(3,0)")
    negative = (F.col("_product") < 0) != (F.col("_whole") < 0)
    discount = F.when((F.col("_whole") == 0) & (F.col("_product") == 0) & (F.col("discount_amount") == 0),
                      F.lit(0)).when(negative, -size).otherwise(size)
    return cents.withColumn("repriced_discount", discount.cast("decimal(38,2)")).withColumn(
        "repriced_net", (F.col("repriced_extended") - F.col("repriced_discount")).cast("decimal(38,2)")
    ).select(TICKET, "line_number", code, "sale_date", "menu_price", "repriced_extended",
             "repriced_discount", "repriced_net", "net_sales_amount",
             (F.col("net_sales_amount") - F.col("repriced_net")).cast("decimal(38,2)").alias("difference"))


def sales_by_menu_price(lines: DataFrame, headers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What each menu item sold per day at each price it has had.

    An export is in force until the item's next one, the last until its month ends.  Only active
    exports with a price count, and only POS codes of exactly one item.  A price that returns
    adds to the same row; sales count whatever was charged.
    """
    code = "menu_item_pos_code"
    single = snapshots.where(F.col(code).isNotNull()).groupBy(code).agg(
        F.count_distinct(KEY).alias("items")).where("items = 1").select(code)
    exports = state_intervals(snapshots, KEY, "extract_date", [code, "price", "is_active"]).withColumn(
        "valid_to", F.coalesce("valid_to", F.date_add(F.last_day("valid_from"), 1)))
    days = days_in_force(exports.where("is_active and price is not null").join(single, code),
                         F.col("valid_from"), F.date_sub("valid_to", 1), "sale_date")
    # Lines shrink to one row for each code and day before they meet the menu.
    tickets = headers.select(TICKET, F.to_date("order_timestamp").alias("sale_date")).distinct()
    sold = attach_headers(lines.select(TICKET, code, "quantity_sold", "net_sales_amount"), tickets,
                          TICKET).groupBy(code, "sale_date").agg(
        F.sum("quantity_sold").alias("quantity"), F.sum("net_sales_amount").alias("net"))
    return days.join(sold, [code, "sale_date"], "left").groupBy(KEY, "price").agg(
        F.count("*").alias("days"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(20,2)").alias("quantity_sold"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(20,2)").alias("net_sales"),
    ).withColumn("quantity_per_day", F.col("quantity_sold").cast("double") / F.col("days"))
