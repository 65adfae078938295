"""Sales reports over ticket lines and tickets.

Lines are matched to tickets with an inner join (orphan lines drop out, a repeated
ticket repeats its lines).  Aggregations run with partial aggregation inside each
map task, so a busy store or a hot POS code is combined before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import band, in_flag
from larder.operators.relational import attach_headers, summed_lines, with_calendar
from larder.plans.dimensions import CLOSED, MEAL_BANDS, PEAK_HOURS

TICKET = "order_ticket_number"
TOTAL = "decimal(20,2)"
SALES_SUMS = ("quantity_sold", "extended_price", "discount_amount", "net_sales_amount")


def _sold(lines: DataFrame, headers: DataFrame, line_cols, header_cols) -> DataFrame:
    return attach_headers(lines.select(TICKET, *line_cols), headers.select(TICKET, *header_cols),
                          TICKET)


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den as double, NULL when either is NULL or den is zero."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def daily_sales_by_channel(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Tickets, net sales and discounts per day and raw channel text."""
    sold = _sold(lines, headers, ["net_sales_amount", "discount_amount"],
                 ["order_timestamp", "order_channel"]).where(F.col("order_timestamp").isNotNull())
    return sold.groupBy(F.col("order_timestamp").cast("date").alias("sales_date"), "order_channel").agg(
        F.count_distinct(TICKET).alias("tickets"),
        F.sum("net_sales_amount").alias("net_sales"),
        F.sum("discount_amount").alias("discount_amount"),
    )


def hourly_sales_by_meal_period(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Tickets, lines and net sales per store, meal period and peak flag of the hour."""
    sold = _sold(lines, headers, ["net_sales_amount"], ["order_timestamp", "store_id"]).where(
        F.col("order_timestamp").isNotNull())
    hour = F.hour(F.col("order_timestamp"))
    return sold.groupBy(
        "store_id",
        band(hour, MEAL_BANDS, CLOSED).alias("meal_period"),
        in_flag(hour, PEAK_HOURS).alias("is_peak_hours"),
    ).agg(
        F.count_distinct(TICKET).alias("tickets"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_sales_amount").alias("net_sales"),
    )


def discount_rate_by_employee(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Discounts as a share of extended sales per store and employee."""
    sold = _sold(lines, headers, ["extended_price", "discount_amount"], ["store_id", "employee_id"])
    agg = sold.groupBy("store_id", "employee_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_lines"),
        F.sum("extended_price").alias("extended_price"),
        F.sum("discount_amount").alias("discount_amount"),
    )
    return agg.withColumn("discount_rate",
                          _ratio(F.col("discount_amount"), F.col("extended_price")))


def _tickets(headers: DataFrame, cols: tuple[str, ...], required: tuple[str, ...] = ()) -> DataFrame:
    """One row per ticket number with a timestamp; repeated ticket rows are copies."""
    dated = headers.where(F.col("order_timestamp").isNotNull())
    for c in required:
        dated = dated.where(F.col(c).isNotNull())
    return dated.groupBy(TICKET).agg(*[F.max(c).alias(c) for c in ("order_timestamp", *cols)])


def _ticket_totals(lines: DataFrame) -> DataFrame:
    """Net sales per ticket number over every line row (repeats count, NULLs ignored)."""
    return lines.groupBy(TICKET).agg(F.sum("net_sales_amount").alias("ticket_total"))


def average_ticket_by_channel_month(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Ticket count and average ticket value per month and raw channel.

    Lines are reduced to one total per ticket before they meet the tickets, and both
    sides are grouped by ticket number, so the join needs no further shuffle.
    """
    tickets = _tickets(headers, ("order_channel",)).join(_ticket_totals(lines), TICKET, "left")
    agg = tickets.groupBy(
        F.year(F.col("order_timestamp")).alias("year_number"), F.month(F.col("order_timestamp")).alias("month_number"), "order_channel",
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.coalesce(F.col("ticket_total"), F.lit(0))).cast(TOTAL).alias("net_sales"),
    )
    return agg.withColumn("avg_ticket", F.col("net_sales").cast("double") / F.col("tickets"))


def approx_ticket_value_quantiles(
    lines: DataFrame, headers: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Exact ticket count with approximate median and 90th percentile ticket value.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy store-month
    is summarised inside each task; the rank error is at most 1 / accuracy.
    """
    totals = _ticket_totals(lines).where(F.col("ticket_total").isNotNull())
    tickets = _tickets(headers, ("store_id",), ("store_id",)).join(totals, TICKET, "inner")
    q = F.percentile_approx(F.col("ticket_total").cast("double"), [0.5, 0.9], accuracy)
    agg = tickets.groupBy(
        "store_id", F.year(F.col("order_timestamp")).alias("year_number"), F.month(F.col("order_timestamp")).alias("month_number"),
    ).agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
    return agg.select("store_id", "year_number", "month_number", "tickets",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_tickets_per_item(
    lines: DataFrame, headers: DataFrame, lg_k: int = 14
) -> DataFrame:
    """Approximate distinct tickets per POS code and month, within 5%.

    Mergeable HyperLogLog sketches of up to 2**``lg_k`` registers; small counts are exact.
    """
    sold = _sold(lines, headers, ["menu_item_pos_code"], ["order_timestamp"]).where(
        F.col("order_timestamp").isNotNull() & F.col("menu_item_pos_code").isNotNull())
    return sold.groupBy(
        "menu_item_pos_code", F.year(F.col("order_timestamp")).alias("year_number"), F.month(F.col("order_timestamp")).alias("month_number"),
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg(TICKET, lg_k)).cast("double").alias("tickets_estimate"))


def top_menu_items_by_store_month(
    lines: DataFrame, headers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Best-selling POS codes by net sales per store and month; ties at the cut kept.

    The ranking window runs over one row per (store, month, code) after aggregation,
    so each window partition holds at most the menu's number of codes.
    """
    sold = _sold(lines, headers, ["menu_item_pos_code", "net_sales_amount", "quantity_sold"],
                 ["order_timestamp", "store_id"]).where(
        F.col("order_timestamp").isNotNull() & F.col("store_id").isNotNull() & F.col("menu_item_pos_code").isNotNull())
    month = ["store_id", F.year(F.col("order_timestamp")).alias("year_number"), F.month(F.col("order_timestamp")).alias("month_number")]
    agg = sold.groupBy(*month, "menu_item_pos_code").agg(
        F.coalesce(F.sum("net_sales_amount"), F.lit(0)).cast(TOTAL).alias("net_sales"),
        F.sum("quantity_sold").alias("quantity"),
    )
    w = Window.partitionBy("store_id", "year_number", "month_number").orderBy(
        F.desc("net_sales"))
    return agg.withColumn("sales_rank", F.rank().over(w)).where(F.col("sales_rank") <= top_n)


def monthly_sales_by_menu_category(
    fact_sales: DataFrame, dim_date: DataFrame, dim_menu_item: DataFrame
) -> DataFrame:
    """Sales fact summed by month and menu category; unit price averaged."""
    items = dim_menu_item.select("menu_item_key", "menu_item_category", "menu_item_subcategory")
    dated = with_calendar(fact_sales, dim_date, ["year_number", "month_number"])
    # One row per item and month is left to join, however often an item is sold.
    by_item = summed_lines(dated, ["year_number", "month_number", "menu_item_key"], SALES_SUMS)
    agg = by_item.join(items, "menu_item_key", "left").groupBy(
        "year_number", "month_number", "menu_item_category", "menu_item_subcategory").agg(
        *[F.sum(c).alias(c) for c in ("lines", "_price_sum", "_price_n")],
        *[F.sum(c).cast(TOTAL).alias(c) for c in SALES_SUMS]).select(
        "year_number", "month_number", "menu_item_category", "menu_item_subcategory", "lines",
        *SALES_SUMS, "_price_sum", "_price_n")
    return agg.withColumn("avg_unit_price", _ratio(F.col("_price_sum"), F.col("_price_n"))).drop(
        "_price_sum", "_price_n")


def discount_outlier_tickets(lines: DataFrame, headers: DataFrame, deviations: int = 3) -> DataFrame:
    """Tickets whose discount share is more than ``deviations`` standard deviations above the
    mean of their store and month.

    Voided lines (no positive extended price) and undated tickets take no part; repeated
    headers count once, and tickets without a store form a group of their own.
    """
    group = ["store_id", "year_number", "month_number"]
    totals = lines.where("extended_price > 0").groupBy("order_ticket_number").agg(
        F.sum("extended_price").cast("decimal(20,2)").alias("extended_price"),
        F.coalesce(F.sum("discount_amount"), F.lit(0)).cast("decimal(20,2)").alias("discount_amount"))
    dated = headers.where(F.col("order_timestamp").isNotNull()).select(
        "order_ticket_number", "store_id", F.year("order_timestamp").alias("year_number"),
        F.month("order_timestamp").alias("month_number")).distinct()
    share = F.col("discount_amount").cast("double") / F.col("extended_price").cast("double")
    tickets = dated.join(totals, "order_ticket_number").withColumn("discount_share", share)
    # Means and deviations merge across tasks, so a busy store is never gathered in one.
    normal = tickets.groupBy(*group).agg(
        F.avg("discount_share").alias("mean_share"), F.stddev_pop("discount_share").alias("sd_share"))
    own = tickets.alias("t").join(normal.alias("n"), [
        F.col(f"t.{name}").eqNullSafe(F.col(f"n.{name}")) for name in group])
    limit = F.col("mean_share") + deviations * F.col("sd_share")
    return own.where(F.col("discount_share") - limit > 1e-9).select(
        "order_ticket_number", *(f"t.{name}" for name in group), "extended_price", "discount_amount",
        "discount_share", "mean_share", "sd_share")
