"""Data-quality jobs: declared tests, reconciliation reports and line cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import star_schema
from larder.plans import checks, cleaning, reconcile
from larder.plans.mart import FACT_NAMES
from larder.session import fresh_location, stable_location
from larder.sources.raw import open_sources
from larder.sources.tables import publish


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve declared raw-table checks with failure counts."""
    return checks.audit_sources(open_sources(spark, source_dir))


def audit_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forty-three declared fact checks with failure counts."""
    mart = star_schema(spark, source_dir)
    facts = {f: mart.fact(f) for f in FACT_NAMES}
    dims = {d: mart.lookup(d) for d in checks.KEY_DIMENSION.values()}
    return checks.audit_facts(facts, dims)


def failed_check_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows behind each failure that ``audit_facts`` counts."""
    mart = star_schema(spark, source_dir)
    facts = {f: mart.fact(f) for f in FACT_NAMES}
    dims = {d: mart.lookup(d) for d in checks.KEY_DIMENSION.values()}
    return checks.failed_check_rows(facts, dims)


def reconcile_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and amounts of each fact next to those of its source lines, by month."""
    return reconcile.reconcile_facts(star_schema(spark, source_dir))


def reissue_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """A key of its own for every row of the product master."""
    return cleaning.reissue_product_keys(open_sources(spark, source_dir)["master_product_list"])


def duplicate_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys listed more than once in tables that declare them unique."""
    return checks.duplicate_business_keys(open_sources(spark, source_dir))


def fact_grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact surrogate keys that occur on more than one row."""
    mart = star_schema(spark, source_dir)
    return checks.fact_grain_violations({f: mart.fact(f) for f in FACT_NAMES})


def lines_without_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line document numbers with no header, which the fact builds drop."""
    return checks.lines_without_header(open_sources(spark, source_dir))


def headers_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, orders and counts that have a header but no line."""
    return checks.headers_without_lines(open_sources(spark, source_dir))


def employee_identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee ids with several names and names with several ids."""
    raw = open_sources(spark, source_dir)
    return checks.employee_identity_conflicts(raw["purchase_order_headers"],
                                              raw["sales_order_headers"],
                                              raw["inventory_valuation_headers"])


def sales_line_arithmetic_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose amounts do not follow from price, quantity and discount."""
    return checks.sales_line_arithmetic_check(open_sources(spark, source_dir)["sales_order_lines"])


def purchase_line_arithmetic_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase lines whose amounts do not follow from price, quantity and discount."""
    return checks.purchase_line_arithmetic_check(
        open_sources(spark, source_dir)["purchase_order_lines"])


def inventory_valuation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-count lines whose value is not amount times unit value."""
    return checks.inventory_valuation_check(
        open_sources(spark, source_dir)["inventory_valuation_lines"])


def renumber_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free line numbers within each ticket."""
    return cleaning.renumber_order_lines(open_sources(spark, source_dir)["sales_order_lines"])


def dedupe_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse re-sent sales-line rows, written as a table in the shared folder."""
    lines = open_sources(spark, source_dir)["sales_order_lines"]
    path = publish(cleaning.dedupe_rare_copies(lines), stable_location(spark, "cleaned"),
                   "sales_order_lines_deduplicated")
    return spark.read.parquet(path)


def quarantine_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate ticket lines: clean rows and quarantined rows (with reason) become tables.

    Also writes the number of quarantined rows per reason.  Returns the quarantined
    rows as written.
    """
    raw = open_sources(spark, source_dir)
    verdicts = cleaning.line_verdicts(raw["sales_order_lines"], raw["sales_order_headers"],
                                      raw["menu_item_snapshots"])
    # The joins and the duplicate count run once: the verdicts are written to the shared
    # folder and both outputs are split from that copy.
    staged = fresh_location(spark, "validated", "verdicts")
    verdicts.write.parquet(staged)
    clean, bad = cleaning.split_verdicts(spark.read.parquet(staged))
    where = stable_location(spark, "validated")
    publish(clean, where, "sales_order_lines_clean")
    bad_path = publish(bad, where, "sales_order_lines_quarantine")
    quarantined = spark.read.parquet(bad_path)
    publish(cleaning.reason_counts(quarantined), where, "sales_order_lines_quarantine_counts")
    return quarantined
