"""Line cleaning: collapse re-sent rows, renumber lines, quarantine bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.numbering import assign_business_keys
from larder.operators.relational import stored_lookup

TICKET = "order_ticket_number"
SALES_MEASURES = ("quantity_sold", "unit_price", "extended_price", "discount_amount",
                  "net_sales_amount")
# Order of rows within a ticket when lines are renumbered (NULLs first).
RENUMBER_ORDER = ("line_number", "menu_item_pos_code", "quantity_sold", "unit_price",
                  "extended_price", "discount_amount", "net_sales_amount", "menu_item_name")

# The prefix of each category's product keys.
CATEGORY_PREFIXES = {
    "Non-Alcoholic Beverage": "NAB",
    "Alcoholic Beverage": "ALC",
    "Dry Goods & Spices": "DRY",
    "Frozen/Refrigerated Goods": "FRZ",
    "Liquids/Pastes/Sauces": "LIQ",
    "Produce & Meat": "PRD",
    "Supplies": "SUP",
}
# Order of products within a category when keys are issued again (NULLs first).
PRODUCT_ORDER = ("primary_key", "item_name", "subcategory", "unit_of_measure", "wholesale_price",
                 "primary_vendor", "secondary_vendor", "buy_method", "description")

# Copies of one row that are made in one go, at most.
CHUNK = 100_000


def dedupe_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct full row (NULL equal to NULL) with its number of copies.

    Unless ``df`` is dealt by some of its columns already, copies are collapsed inside each task
    before the shuffle, so even a row re-sent millions of times costs one shuffled row per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def dedupe_rare_copies(df: DataFrame) -> DataFrame:
    """``dedupe_rows`` for tables in which few rows repeat.

    Rows are dealt out first and counted in shuffled parts of bounded size, not once more in the
    large parts that files are read in.
    """
    return dedupe_rows(df.repartition(*df.columns))


def renumber_order_lines(lines: DataFrame) -> DataFrame:
    """Gap-free line numbers 1..n within each ticket, in a fixed total order."""
    w = Window.partitionBy(TICKET).orderBy(*[F.asc_nulls_first(c) for c in RENUMBER_ORDER])
    return lines.select(
        TICKET, F.row_number().over(w).cast("bigint").alias("new_line_number"), "line_number",
        "menu_item_pos_code",
    )


def line_verdicts(lines: DataFrame, headers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every distinct validation outcome of the ticket lines, in one pass.

    Columns: the line columns, ``reason`` (the first test the row fails, NULL when it
    passes) and ``_k``.  Failed rows are kept one per input row with ``_k`` = 1; rows
    that pass are collapsed to one row per distinct full row with ``_k`` = its number
    of copies.  Reasons, in order: no_header (no ticket with that number), null_amount
    (a measure is NULL), unknown_pos_code (the code is on no menu export).
    """
    cols = lines.columns
    tickets = headers.select(TICKET).distinct().withColumn("_has_header", F.lit(True))
    codes = stored_lookup(
        snapshots.where(F.col("pos_code").isNotNull())
        .select(F.col("pos_code").alias("menu_item_pos_code")).distinct()
        .withColumn("_known", F.lit(True)))
    flagged = lines.join(tickets, TICKET, "left").join(codes, "menu_item_pos_code", "left")
    null_amount = None
    for m in SALES_MEASURES:
        null_amount = F.col(m).isNull() if null_amount is None else (null_amount | F.col(m).isNull())
    reason = (F.when(F.col("_has_header").isNull(), F.lit("no_header"))
              .when(null_amount, F.lit("null_amount"))
              .when(F.col("_known").isNull(), F.lit("unknown_pos_code")))
    first = flagged.withColumn("reason", reason)
    failed = first.where(F.col("reason").isNotNull()).select(
        *cols, "reason", F.lit(1).cast("bigint").alias("_k"))
    passed = dedupe_rows(first.where(F.col("reason").isNull()).select(*cols), "_k").select(
        *cols, F.lit(None).cast("string").alias("reason"), "_k")
    return failed.unionByName(passed)


def split_verdicts(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) from ``line_verdicts``.  Of k identical passing rows one is
    clean and k-1 are quarantined as duplicate_row; the copies are regenerated from the
    count.  A large count is first split into chunks that are dealt to all tasks, so no
    large group of copies is ever sorted or held in one task.  Clean plus quarantined rows
    equal the input lines as a multiset."""
    cols = [c for c in verdicts.columns if c not in ("reason", "_k")]
    passed = verdicts.where(F.col("reason").isNull())
    clean = passed.select(*cols)
    repeats = passed.where(F.col("_k") > 1).select(*cols, (F.col("_k") - 1).alias("_k"))
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_k") - 1) / CHUNK)))
    tasks = int(verdicts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = repeats.where(F.col("_k") > CHUNK).withColumn("_chunk", chunk).select(
        *cols, F.least(F.lit(CHUNK), F.col("_k") - F.col("_chunk") * CHUNK).alias("_k"))
    bounded = repeats.where(F.col("_k") <= CHUNK).unionByName(chunks.repartition(tasks))
    duplicates = bounded.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_k")))\
        .select(*cols, F.lit("duplicate_row").alias("reason"))
    failed = verdicts.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return clean, failed.unionByName(duplicates)


def quarantine_sales_lines(
    lines: DataFrame, headers: DataFrame, snapshots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ticket lines into (clean, quarantined), each bad row with its first reason
    (see ``line_verdicts`` and ``split_verdicts``)."""
    return split_verdicts(line_verdicts(lines, headers, snapshots))


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def reissue_product_keys(products: DataFrame) -> DataFrame:
    """A key of its own for every row of the product master, numbered within its category.

    Keys that the master lists twice multiply fact rows; the new ones occur once.  Rows of an
    unknown category get NULL.
    """
    keyed = assign_business_keys(products, CATEGORY_PREFIXES, "category", PRODUCT_ORDER, "new_primary_key")
    return keyed.select(F.col("primary_key").alias("old_primary_key"), "new_primary_key", "category",
                        "item_name", "wholesale_price")
