"""Jobs returning the mart's twenty models one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.common import CALENDAR_END, CALENDAR_START, star_schema
from larder.plans import checks
from larder.plans.mart import DIMENSION_NAMES, FACT_NAMES, MODEL_NAMES, publish_mart
from larder.session import stable_location
from larder.schemas import RAW_TABLES
from larder.sources.raw import open_sources, raw_path
from larder.sources.tables import publish_all, register


def _model(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return star_schema(spark, source_dir).model(name)

    job.__name__ = name
    job.__doc__ = f"The {name} model built from the raw tables in source_dir."
    return job


stg_master_product_list = _model("stg_master_product_list")
stg_menu_item_snapshots = _model("stg_menu_item_snapshots")
stg_purchase_order_headers = _model("stg_purchase_order_headers")
stg_purchase_order_lines = _model("stg_purchase_order_lines")
stg_inventory_valuation_headers = _model("stg_inventory_valuation_headers")
stg_inventory_valuation_lines = _model("stg_inventory_valuation_lines")
stg_sales_order_headers = _model("stg_sales_order_headers")
stg_sales_order_lines = _model("stg_sales_order_lines")
dim_date = _model("dim_date")
dim_time_of_day = _model("dim_time_of_day")
dim_product_category = _model("dim_product_category")
dim_product = _model("dim_product")
dim_vendor = _model("dim_vendor")
dim_employee = _model("dim_employee")
dim_store_location = _model("dim_store_location")
dim_order_channel = _model("dim_order_channel")
dim_menu_item = _model("dim_menu_item")
fact_sales = _model("fact_sales")
fact_purchasing = _model("fact_purchasing")
fact_inventory_valuation = _model("fact_inventory_valuation")


def build_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish all twenty models in the ``analytics`` namespace, then run the
    declared source and fact tests and publish their results too.

    Staging models become views over the raw files; dimensions and facts are written
    as versioned tables.

    Returns (model_name, row_count) for every published model, counted from the
    tables as written.  Models are replaced whole, so a second run gives the same
    models and counts.
    """
    raw = open_sources(spark, source_dir)
    location = stable_location(spark, "analytics")
    paths = publish_mart(spark, raw, (CALENDAR_START, CALENDAR_END), location,
                         raw_paths={t: raw_path(source_dir, t) for t in RAW_TABLES})
    facts = {f: spark.read.parquet(paths[f]) for f in FACT_NAMES}
    dims = {d: spark.read.parquet(paths[d]) for d in DIMENSION_NAMES}
    audits = publish_all({"audit_sources": checks.audit_sources(raw),
                          "audit_facts": checks.audit_facts(facts, dims)}, location)
    for name, path in audits.items():
        register(spark, "analytics", name, path)
    counts = None
    for name in MODEL_NAMES:
        c = spark.table(f"analytics.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
