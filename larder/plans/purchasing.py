"""Purchasing reports and vendor reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import normalize_name
from larder.operators.relational import attach_headers, summed_lines, with_calendar
from larder.operators.spines import period_dates

PO = "po_number"
PURCHASE_SUMS = ("quantity_ordered", "extended_price", "discount_amount", "net_purchase_amount")


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def monthly_purchases_by_vendor(
    fact_purchasing: DataFrame, dim_date: DataFrame, dim_vendor: DataFrame
) -> DataFrame:
    """Purchasing fact summed by month and vendor; unit price averaged."""
    dated = with_calendar(fact_purchasing, dim_date, ["year_number", "month_number"])
    # One row per vendor and month is left to join, however much was bought from it.
    by_vendor = summed_lines(dated, ["year_number", "month_number", "vendor_key"], PURCHASE_SUMS)
    vendors = dim_vendor.select("vendor_key", "vendor_name")
    agg = by_vendor.join(vendors, "vendor_key", "left").groupBy(
        "year_number", "month_number", "vendor_name").agg(
        *[F.sum(c).alias(c) for c in ("lines", "_price_sum", "_price_n")],
        *[F.sum(c).cast("decimal(20,2)").alias(c) for c in PURCHASE_SUMS]).select(
        "year_number", "month_number", "vendor_name", "lines", *PURCHASE_SUMS, "_price_sum", "_price_n")
    return agg.withColumn("avg_unit_price", _ratio(F.col("_price_sum"), F.col("_price_n"))).drop(
        "_price_sum", "_price_n")


def list_prices(products: DataFrame) -> DataFrame:
    """The wholesale price of each product key that has exactly one distinct price."""
    priced = products.where(F.col("wholesale_price").isNotNull())
    return priced.groupBy("primary_key").agg(
        F.count_distinct("wholesale_price").alias("_n"), F.max("wholesale_price").alias("_p")
    ).where(F.col("_n") == 1).select(
        F.col("primary_key").alias("product_primary_key"), F.col("_p").alias("list_price"))


def purchase_price_variance(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Average price paid per product and month against the master's wholesale price."""
    bought = attach_headers(
        lines.select(PO, "product_primary_key", "quantity_ordered", "extended_price"),
        headers.select(PO, "order_date"), PO,
    ).where(F.col("product_primary_key").isNotNull() & F.col("order_date").isNotNull())
    agg = bought.groupBy(
        "product_primary_key", F.year("order_date").alias("year_number"),
        F.month("order_date").alias("month_number"),
    ).agg(F.sum("quantity_ordered").alias("quantity"), F.sum("extended_price").alias("spend"))
    priced = agg.join(list_prices(products), "product_primary_key", "left")
    avg_paid = _ratio(F.col("spend"), F.col("quantity"))
    return priced.select(
        "product_primary_key", "year_number", "month_number", "quantity", "spend",
        avg_paid.alias("avg_paid"), "list_price",
        F.when(F.col("list_price").isNull() | (F.col("list_price") == 0),
               F.lit(None).cast("double"))
        .otherwise(avg_paid / F.col("list_price").cast("double") - 1).alias("variance_ratio"),
    )


def vendor_spend_share(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Yearly net purchases per vendor spelling and its share of that year's total."""
    bought = attach_headers(lines.select(PO, "net_purchase_amount"),
                            headers.select(PO, "order_date", "vendor"), PO).where(
        F.col("order_date").isNotNull())
    agg = bought.groupBy(F.year("order_date").alias("year_number"), "vendor").agg(
        F.count_distinct(PO).alias("purchase_orders"),
        F.sum("net_purchase_amount").alias("net_purchases"),
    )
    year_total = F.sum("net_purchases").over(Window.partitionBy("year_number"))
    return agg.withColumn("share", _ratio(F.col("net_purchases"), year_total))


def master_vendor_names(products: DataFrame) -> DataFrame:
    """Distinct non-NULL vendor names of the product master, as column ``vendor_name``."""
    names = products.select(
        F.explode(F.array("primary_vendor", "secondary_vendor")).alias("vendor_name"))
    return names.where(F.col("vendor_name").isNotNull()).distinct()


def vendor_name_mismatches(headers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase-order vendor spellings absent from the product master, with their match.

    The match is the single master name that agrees after normalising case, spaces and
    periods; NULL when none or several master names agree.
    """
    master = master_vendor_names(products)
    spellings = headers.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("purchase_orders"))
    unmatched = spellings.join(master.withColumnRenamed("vendor_name", "vendor"), "vendor",
                               "left_anti")
    by_form = master.groupBy(normalize_name(F.col("vendor_name")).alias("_form")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("vendor_name").alias("_name"))
    matched = unmatched.withColumn("_form", normalize_name(F.col("vendor"))).join(
        by_form, "_form", "left")
    return matched.select(
        "vendor", "purchase_orders",
        F.when(F.col("_n") == 1, F.col("_name")).alias("normalized_match"),
    )


def vendor_product_bridge(products: DataFrame) -> DataFrame:
    """One row per product and named vendor, as primary or secondary source.

    Rows are not deduplicated; a product listed twice gives its rows twice.  Every
    vendor kept here is a member of the vendor dimension by construction.
    """
    roles = F.explode(F.array(
        F.struct(F.col("primary_vendor").alias("vendor_name"), F.lit("primary").alias("role")),
        F.struct(F.col("secondary_vendor").alias("vendor_name"),
                 F.lit("secondary").alias("role")),
    ))
    pairs = products.select(F.col("primary_key").alias("product_business_key"), roles.alias("_v"))
    return pairs.where(F.col("_v.vendor_name").isNotNull()).select(
        F.col("_v.vendor_name").alias("vendor_name"), "product_business_key",
        F.col("_v.role").alias("vendor_role"),
    )


def weeks_without_purchase(headers: DataFrame) -> DataFrame:
    """Weeks, by their Monday, in which a store ordered nothing between its first and last order."""
    ordered = headers.where("store_id is not null and order_date is not null").select(
        "store_id", F.to_date(F.date_trunc("week", "order_date")).alias("week_start")).distinct()
    weeks = ordered.groupBy("store_id").agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")).select(
        "store_id", F.explode(period_dates(F.col("first"), F.col("last"), "week")).alias("week_start"))
    return weeks.join(ordered, ["store_id", "week_start"], "left_anti")


def weekly_purchases_by_store(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders and spend per store and week, from its first order's week to its last one's.

    Weeks begin on Monday; one without an order has zeros.
    """
    week = ["store_id", "week_start"]
    ordered = headers.where("store_id is not null and order_date is not null").select(
        "po_number", "store_id", F.to_date(F.date_trunc("week", "order_date")).alias("week_start"))
    spent = lines.groupBy("po_number").agg(F.sum("net_purchase_amount").alias("spent"))
    weekly = ordered.join(spent, "po_number", "left").groupBy(*week).agg(
        F.count("*").alias("orders"), F.sum("spent").alias("spent"))
    weeks = ordered.groupBy("store_id").agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")).select(
        "store_id", F.explode(period_dates(F.col("first"), F.col("last"), "week")).alias("week_start"))
    return weeks.join(weekly, week, "left").select(
        *week, F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("spent", F.lit(0)).cast("decimal(20,2)").alias("net_purchases"))


def vendor_price_trend(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Average price paid for each product and month, and its index against the first month.

    The base is the first month with a positive average, at 100; months before it, and months
    whose quantities add up to nothing, have no index.  Lines without a product, date, quantity
    or price take no part.
    """
    month = ["year_number", "month_number"]
    bought = lines.select("po_number", "product_primary_key", "quantity_ordered", "extended_price").join(
        headers.select("po_number", "order_date"), "po_number").dropna()
    paid = F.try_divide(F.sum("extended_price").cast("double"), F.sum("quantity_ordered").cast("double"))
    monthly = bought.groupBy("product_primary_key", F.year("order_date").alias("year_number"),
                             F.month("order_date").alias("month_number")).agg(paid.alias("avg_paid"))
    base = monthly.where("avg_paid > 0").groupBy("product_primary_key").agg(
        F.min(F.struct(*month, "avg_paid")).alias("base"))
    since = F.struct(*month) >= F.struct("base.year_number", "base.month_number")
    return monthly.join(base, "product_primary_key", "left").select(
        "product_primary_key", *month, "avg_paid",
        F.when(since, 100 * (F.col("avg_paid") / F.col("base.avg_paid"))).alias("price_index"))
