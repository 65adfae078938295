"""Stock-count reports: closing balances, count gaps, product usage and COGS variants.

Stock values are a periodic snapshot: they add across products and stores but never
across dates, so each store-month takes only the counts on its latest count date.
Line tables are reduced to one row per count (valuation) before they meet headers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.enrich import value_inventory
from larder.operators.relational import attach_headers, stored_lookup, with_calendar
from larder.operators.windows import previous_period
from larder.plans.cogs import cogs_columns

TOTAL = "decimal(20,2)"
VAL = "valuation_id"
STORE_MONTH = ("store_id", "year_number", "month_number")


def _month_parts(c: str) -> list[F.Column]:
    return [F.year(c).alias("year_number"), F.month(c).alias("month_number")]


def closing_counts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Stock-count lines of each store-month's latest count date.

    Returns the lines (with store, year, month and count_date) of every count dated on
    the store's last count date of the month; earlier counts of the month drop out.
    Headers without a date or store are ignored.
    """
    h = headers.where(F.col("inventory_date").isNotNull() & F.col("store_id").isNotNull()).select(
        VAL, "store_id", "inventory_date", *_month_parts("inventory_date"))
    counted = lines.select(VAL).distinct().join(h, VAL, "inner")
    last = counted.groupBy(*STORE_MONTH).agg(F.max("inventory_date").alias("count_date"))
    final = h.join(last, list(STORE_MONTH), "inner").where(
        F.col("inventory_date") == F.col("count_date")).drop("inventory_date")
    return attach_headers(lines, final, VAL)


def inventory_balance_by_store_month(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Closing stock value per store and month from the store's last count that month."""
    per_count = lines.groupBy(VAL).agg(F.sum("inventory_value").alias("_value"),
                                       F.count(F.lit(1)).alias("_lines"))
    closing = closing_counts(per_count, headers)
    return closing.groupBy(*STORE_MONTH, "count_date").agg(
        F.sum("_value").cast(TOTAL).alias("closing_value"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )


def inventory_count_gaps(headers: DataFrame) -> DataFrame:
    """Store-months with no stock count or with more than one, over each store's span."""
    h = headers.where(F.col("store_id").isNotNull() & F.col("inventory_date").isNotNull())
    per_month = h.groupBy("store_id", F.last_day("inventory_date").alias("month_end")).agg(
        F.count_distinct(VAL).alias("counts"))
    span = h.groupBy("store_id").agg(F.min("inventory_date").alias("_lo"),
                                     F.max("inventory_date").alias("_hi"))
    months = span.select("store_id", F.explode(F.sequence(
        F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"),
    )).alias("_m")).select("store_id", F.last_day("_m").alias("month_end"))
    return months.join(per_month, ["store_id", "month_end"], "left").select(
        "store_id", "month_end", F.coalesce(F.col("counts"), F.lit(0)).alias("counts"),
    ).where(F.col("counts") != 1)


def _store_purchases(po_lines: DataFrame, po_headers: DataFrame, *by: str) -> DataFrame:
    bought = attach_headers(
        po_lines.select("po_number", *by, "net_purchase_amount"),
        po_headers.select("po_number", "order_date", "store_id"), "po_number",
    ).where(F.col("order_date").isNotNull() & F.col("store_id").isNotNull())
    return bought.groupBy("store_id", *by, *_month_parts("order_date")).agg(
        F.sum("net_purchase_amount").alias("_purchases"))


def monthly_cogs_by_store(
    inv_lines: DataFrame, inv_headers: DataFrame, po_lines: DataFrame, po_headers: DataFrame
) -> DataFrame:
    """COGS per store and counted month, each store on its own."""
    bal = inventory_balance_by_store_month(inv_lines, inv_headers).withColumn(
        "beginning_inventory_value",
        previous_period("closing_value", ["year_number", "month_number"], ["store_id"]))
    rows = bal.join(_store_purchases(po_lines, po_headers), list(STORE_MONTH), "left")
    return rows.select(
        *STORE_MONTH,
        "beginning_inventory_value",
        F.col("_purchases").cast(TOTAL).alias("total_purchases_value"),
        F.col("closing_value").alias("ending_inventory_value"),
    ).withColumn("monthly_cogs", cogs_columns("beginning_inventory_value", "total_purchases_value",
                                              "ending_inventory_value"))


def product_usage_by_month(
    inv_lines: DataFrame, inv_headers: DataFrame, po_lines: DataFrame, po_headers: DataFrame
) -> DataFrame:
    """Value of each product used per store and counted month.

    usage = closing value in the store's previous counted month + purchases in the
    month - closing value now.  The previous month comes from a lag over the store's
    counted months (one row per store-month), then an equi-join fetches each product's
    value there, so no window ever spans a store's products.
    """
    closing = closing_counts(inv_lines.select(VAL, "item_primary_key", "inventory_value"),
                             inv_headers).where(F.col("item_primary_key").isNotNull())
    key = ["store_id", "item_primary_key", "year_number", "month_number"]
    ending = closing.groupBy(*key).agg(F.sum("inventory_value").cast(TOTAL).alias("ending_value"))
    months = inventory_balance_by_store_month(inv_lines, inv_headers).select(*STORE_MONTH)
    prev = months.select(
        *STORE_MONTH,
        previous_period("year_number", ["year_number", "month_number"], ["store_id"]).alias("_py"),
        previous_period("month_number", ["year_number", "month_number"], ["store_id"]).alias("_pm"),
    )
    earlier = ending.select("store_id", "item_primary_key", F.col("year_number").alias("_py"),
                            F.col("month_number").alias("_pm"),
                            F.col("ending_value").alias("beginning_value"))
    rows = ending.join(prev, list(STORE_MONTH), "inner").join(
        earlier, ["store_id", "item_primary_key", "_py", "_pm"], "left")
    bought = _store_purchases(po_lines.where(F.col("product_primary_key").isNotNull()),
                              po_headers, "product_primary_key").withColumnRenamed(
        "product_primary_key", "item_primary_key")
    rows = rows.join(bought, key, "left")
    return rows.select(
        *key,
        "beginning_value",
        F.coalesce(F.col("_purchases"), F.lit(0)).cast(TOTAL).alias("purchases_value"),
        "ending_value",
    ).withColumn("usage_value", cogs_columns("beginning_value", "purchases_value", "ending_value"))


def negative_usage_products(usage: DataFrame) -> DataFrame:
    """Store-product-months whose computed usage is below zero."""
    return usage.where(F.col("usage_value") < 0)


def monthly_cogs_by_category(
    inv_lines: DataFrame, inv_headers: DataFrame, po_lines: DataFrame, po_headers: DataFrame,
    start: str | dt.date, end: str | dt.date,
) -> DataFrame:
    """COGS per product category (the line's own text) and counted month in [start, end).

    A NULL category is its own group; the purchase side is matched null-safely.
    """
    lo, hi = F.lit(dt.date.fromisoformat(str(start))), F.lit(dt.date.fromisoformat(str(end)))
    stock = attach_headers(inv_lines.select(VAL, "category", "inventory_value"),
                           inv_headers.select(VAL, "inventory_date"), VAL).where(
        (F.col("inventory_date") >= lo) & (F.col("inventory_date") < hi))
    inv = stock.groupBy("category", *_month_parts("inventory_date")).agg(
        F.sum("inventory_value").alias("ending_inventory_value"))
    bought = attach_headers(po_lines.select("po_number", "category", "net_purchase_amount"),
                            po_headers.select("po_number", "order_date"), "po_number").where(
        (F.col("order_date") >= lo) & (F.col("order_date") < hi))
    pur = bought.groupBy(F.col("category").alias("_cat"), *_month_parts("order_date")).agg(
        F.sum("net_purchase_amount").alias("total_purchases_value")).withColumnRenamed(
        "year_number", "_y").withColumnRenamed("month_number", "_m")
    cond = (F.col("category").eqNullSafe(F.col("_cat")) & (F.col("year_number") == F.col("_y"))
            & (F.col("month_number") == F.col("_m")))
    rows = inv.join(pur, cond, "left").withColumn(
        "beginning_inventory_value",
        previous_period("ending_inventory_value", ["year_number", "month_number"], ["category"]))
    return rows.select(
        "category", "year_number", "month_number", "beginning_inventory_value",
        "total_purchases_value", "ending_inventory_value",
        cogs_columns("beginning_inventory_value", "total_purchases_value",
                     "ending_inventory_value").alias("monthly_cogs"),
    )


def food_cost_percentage(monthly_cogs: DataFrame, fact_sales: DataFrame,
                         dim_date: DataFrame) -> DataFrame:
    """Monthly COGS as a share of the month's net sales."""
    sales = with_calendar(fact_sales.select("date_key", "net_sales_amount"), dim_date,
                          ["year_number", "month_number"]).groupBy(
        "year_number", "month_number").agg(F.sum("net_sales_amount").alias("net_sales"))
    rows = monthly_cogs.select("year_number", "month_number", "monthly_cogs").join(
        sales, ["year_number", "month_number"], "left")
    ratio = F.when(F.col("net_sales").isNull() | (F.col("net_sales") == 0) |
                   F.col("monthly_cogs").isNull(), F.lit(None).cast("double")).otherwise(
        F.col("monthly_cogs").cast("double") / F.col("net_sales").cast("double"))
    return rows.withColumn("cost_ratio", ratio)


def stock_at_list_price(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Each store's last stock count, by product, valued at today's list price.

    A product listed more than once counts at its highest price; one that is not listed has
    no value.  ``counted_value`` is what the count itself put down.
    """
    last = headers.groupBy("store_id").agg(F.max("inventory_date").alias("inventory_date"))
    counts = headers.select(VAL, "store_id", "inventory_date").join(
        last, ["store_id", "inventory_date"])
    stock = attach_headers(lines, counts, VAL).groupBy(
        "store_id", "inventory_date", "item_primary_key").agg(
        F.sum("item_amount").alias("item_amount"), F.sum("inventory_value").alias("counted_value"))
    prices = products.groupBy(F.col("primary_key").alias("item_primary_key")).agg(
        F.max("wholesale_price").alias("list_price"))
    valued = value_inventory(stock.join(prices, "item_primary_key", "left"), "list_price",
                             "item_amount")
    return valued.select("store_id", "inventory_date", "item_primary_key", "item_amount",
                         "item_unit_value", "inventory_value", "counted_value")


def inventory_turnover_by_category(
    inv_lines: DataFrame, inv_headers: DataFrame, po_lines: DataFrame, po_headers: DataFrame
) -> DataFrame:
    """Months of stock on hand per product category: the mean of two closing values in a row
    divided by what was used between them.

    A store takes part in a month if it counted its stock both then and in the calendar month
    before.  A NULL category is its own group, and usage of zero or less has no turnover.
    """
    month = F.col("year_number") * 12 + F.col("month_number") - 1
    per_count = inv_lines.groupBy(VAL, "category").agg(F.sum("inventory_value").alias("value"))
    # One row for each store, month and category, read three times below.
    stock = stored_lookup(closing_counts(per_count, inv_headers).groupBy(
        "store_id", month.alias("month"), "category").agg(F.sum("value").alias("value")))
    counted = stock.select("store_id", "month").distinct()
    following = counted.withColumn("month", F.col("month") + 1)
    bought = _store_purchases(po_lines, po_headers, "category").withColumn("month", month)

    def part(rows: DataFrame, months_later: int, value: str, name: str) -> DataFrame:
        return rows.select("store_id", (F.col("month") + months_later).alias("month"), "category",
                           F.col(value).alias(name), F.lit(name != "purchases_value").alias("stocked"))

    parts = part(stock, 1, "value", "beginning_value").unionByName(
        part(stock, 0, "value", "ending_value"), allowMissingColumns=True).unionByName(
        part(bought, 0, "_purchases", "purchases_value"), allowMissingColumns=True)
    sums = parts.join(counted.join(following, ["store_id", "month"]), ["store_id", "month"]).groupBy(
        "category", "month").agg(
        F.max("stocked").alias("stocked"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c)
          for c in ("beginning_value", "purchases_value", "ending_value")]).where("stocked")
    usage = cogs_columns("beginning_value", "purchases_value", "ending_value")
    held = (F.col("beginning_value") + F.col("ending_value")).cast("double") / 2
    return sums.select(
        "category", F.floor(F.col("month") / 12).cast("int").alias("year_number"),
        (F.col("month") % 12 + 1).cast("int").alias("month_number"),
        "beginning_value", "purchases_value", "ending_value", usage.alias("usage_value")
    ).withColumn("months_on_hand", F.when(
        F.col("usage_value") > 0, held / F.col("usage_value").cast("double")))


def store_cogs_vs_sales_by_month(store_cogs: DataFrame, sales_lines: DataFrame,
                                 sales_headers: DataFrame) -> DataFrame:
    """Each store's monthly cost of goods sold as a share of its net sales.

    ``store_cogs`` is ``monthly_cogs_by_store`` and decides which months have a row.  A ticket
    sent twice counts once; without sales, or with sales of zero, there is no ratio.
    """
    ticket = "order_ticket_number"
    tickets = sales_headers.where("store_id is not null and order_timestamp is not null").select(
        ticket, "store_id", *_month_parts("order_timestamp")).distinct()
    sales = sales_lines.groupBy(ticket).agg(F.sum("net_sales_amount").alias("net")).join(
        tickets, ticket).groupBy(*STORE_MONTH).agg(F.sum("net").cast(TOTAL).alias("net_sales"))
    return store_cogs.select(*STORE_MONTH, "monthly_cogs").join(sales, list(STORE_MONTH), "left").withColumn(
        "cost_ratio", F.try_divide(F.col("monthly_cogs").cast("double"), F.col("net_sales").cast("double")))


def revalue_last_count(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of each store's last stock count, valued at the product master's price.

    A product that is listed at several prices, or at none, has no master price.
    """
    dated = headers.where("store_id is not null and inventory_date is not null").select(
        VAL, "store_id", "inventory_date")
    last = dated.join(lines.select(VAL).distinct(), VAL).groupBy("store_id").agg(
        F.max("inventory_date").alias("inventory_date"))
    prices = products.groupBy(F.col("primary_key").alias("item_primary_key")).agg(
        F.min("wholesale_price").alias("master_price"), F.max("wholesale_price").alias("highest")
    ).where("master_price = highest").drop("highest")
    stock = attach_headers(lines.select(VAL, "item_primary_key", "item_amount", "inventory_value"),
                           dated.join(last, ["store_id", "inventory_date"]), VAL)
    return stock.join(prices, "item_primary_key", "left").select(
        "store_id", VAL, "inventory_date", "item_primary_key", "item_amount", "inventory_value",
        "master_price", F.round(F.col("item_amount") * F.col("master_price"), 2).cast(TOTAL).alias("master_value")
    ).withColumn("difference", (F.col("inventory_value") - F.col("master_value")).cast("decimal(22,2)"))
