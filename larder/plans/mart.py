"""The whole star schema as one lazily built object.

``StarSchema`` composes staging models, dimensions and facts from the raw tables.
Each model is built on first use and reused afterwards, so a report that needs two
facts builds the shared dimensions once.  Dimensions used as lookups are written once
as Parquet under the shared checkpoint folder (several side by side), so Spark knows their
size and chooses the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.relational import (
    stored_lookup, stored_lookups,
)
from larder.plans import dimensions as D
from larder.plans import facts as FX
from larder.plans.staging import STAGING_MODELS

DIMENSION_NAMES = (
    "dim_date", "dim_time_of_day", "dim_product_category", "dim_product", "dim_vendor",
    "dim_employee", "dim_store_location", "dim_order_channel", "dim_menu_item",
)
FACT_NAMES = ("fact_sales", "fact_purchasing", "fact_inventory_valuation")
MODEL_NAMES = (*STAGING_MODELS, *DIMENSION_NAMES, *FACT_NAMES)
# What fact_inventory_valuation is made from: the same rows before employees are looked up.
STOCK_COUNTS = "stock_counts"

# Dimensions generated from a fixed range: their size is known without counting.
_GENERATED = ("dim_date", "dim_time_of_day")


class StarSchema:
    """Staging models, dimensions and facts over a dict of raw tables.

    ``calendar`` is the [start, end) range of the date dimension.  With
    ``materialize_lookups`` false the dimensions are used as given (for example when
    they were read back from published tables, whose file sizes Spark already knows).
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Mapping[str, DataFrame],
        calendar: tuple[str | dt.date, str | dt.date],
        materialize_lookups: bool = True,
        models: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.raw = dict(raw)
        self.calendar = calendar
        self.materialize_lookups = materialize_lookups
        self._models: dict[str, DataFrame] = dict(models or {})
        self._lookups: dict[str, DataFrame] = {}

    def staging(self, name: str) -> DataFrame:
        if name not in self._models:
            source, build = STAGING_MODELS[name]
            self._models[name] = build(self.raw[source])
        return self._models[name]

    def dimension(self, name: str) -> DataFrame:
        if name not in self._models:
            self._models[name] = self._build_dimension(name)
        return self._models[name]

    def _build_dimension(self, name: str) -> DataFrame:
        s = self.staging
        if name == "dim_date":
            return D.dim_date(self.spark, *self.calendar)
        if name == "dim_time_of_day":
            return D.dim_time_of_day(self.spark)
        if name == "dim_product_category":
            return D.dim_product_category(s("stg_master_product_list"))
        if name == "dim_product":
            return D.dim_product(s("stg_master_product_list"),
                                 self.dimension("dim_product_category"))
        if name == "dim_vendor":
            return D.dim_vendor(s("stg_master_product_list"))
        if name == "dim_employee":
            return D.dim_employee(s("stg_purchase_order_headers"), s("stg_sales_order_headers"))
        if name == "dim_store_location":
            return D.dim_store_location(s("stg_purchase_order_headers"),
                                        s("stg_inventory_valuation_headers"),
                                        s("stg_sales_order_headers"))
        if name == "dim_order_channel":
            return D.dim_order_channel(s("stg_sales_order_headers"))
        if name == "dim_menu_item":
            return D.dim_menu_item(s("stg_menu_item_snapshots"))
        raise KeyError(name)

    def lookup(self, name: str) -> DataFrame:
        """The dimension prepared for key lookups; the generated calendars have a fixed size."""
        if name not in self._lookups:
            dim = self.dimension(name)
            if name in _GENERATED:
                self._lookups[name] = F.broadcast(dim)
            else:
                self._lookups[name] = stored_lookup(dim) if self.materialize_lookups else dim
        return self._lookups[name]

    def _lookups_for(self, *names: str) -> dict[str, DataFrame]:
        """Lookups for several dimensions; missing ones are prepared concurrently."""
        missing = {n: self.dimension(n) for n in names
                   if n not in self._lookups and n not in _GENERATED}
        if missing:
            self._lookups.update(stored_lookups(missing) if self.materialize_lookups else missing)
        return {n: self.lookup(n) for n in names}

    def fact(self, name: str) -> DataFrame:
        if name not in self._models:
            s = self.staging
            if name == "fact_sales":
                dims = self._lookups_for("dim_date", "dim_time_of_day", "dim_employee",
                                         "dim_menu_item", "dim_order_channel",
                                         "dim_store_location")
                df = FX.fact_sales(s("stg_sales_order_lines"), s("stg_sales_order_headers"), dims)
            elif name == "fact_purchasing":
                dims = self._lookups_for("dim_date", "dim_vendor", "dim_product", "dim_employee",
                                         "dim_store_location")
                df = FX.fact_purchasing(s("stg_purchase_order_lines"),
                                        s("stg_purchase_order_headers"), dims)
            elif name == "fact_inventory_valuation":
                dims = self._lookups_for("dim_date", "dim_product", "dim_employee",
                                         "dim_store_location")
                df = FX.fact_inventory_valuation(self.fact(STOCK_COUNTS), dims["dim_employee"])
            elif name == STOCK_COUNTS:
                dims = self._lookups_for("dim_date", "dim_product", "dim_store_location")
                df = FX.stock_counts(s("stg_inventory_valuation_lines"),
                                     s("stg_inventory_valuation_headers"), dims)
            else:
                raise KeyError(name)
            self._models[name] = df
        return self._models[name]

    def model(self, name: str) -> DataFrame:
        """Any of the twenty models by name."""
        if name in STAGING_MODELS:
            return self.staging(name)
        if name in FACT_NAMES:
            return self.fact(name)
        return self.dimension(name)


def publish_mart(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    calendar: tuple[str | dt.date, str | dt.date],
    location: str,
    database: str | None = "analytics",
    raw_paths: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build all twenty models and publish each under its name.

    With ``raw_paths`` (raw table -> Parquet path) and a ``database``, the staging
    models, which are row-for-row renames and casts, are published as catalog views
    over the raw files, so no copy of the raw data is written.  Otherwise they are
    written as tables like the rest.  Staging tables and dimensions are written side by
    side as concurrent Spark jobs, since none reads another's output.  The facts are
    then built from the dimensions as written: their sizes are known exactly, so the
    lookups are broadcast or shuffled on facts, not estimates, and the fact build does
    not recompute them.  Each table is replaced whole as a new committed version, so a
    rerun, or a rerun after a stop, never appends or duplicates rows.  With
    ``database`` every model is registered as ``database.<model>``.

    Returns model -> files path for the models written as tables.
    """
    from larder.plans.staging import staging_view_sql
    from larder.sources.tables import ensure_database, publish_all, register, unregister

    as_views = bool(raw_paths) and bool(database)
    first = StarSchema(spark, raw, calendar)
    written_first = (*DIMENSION_NAMES,) if as_views else (*STAGING_MODELS, *DIMENSION_NAMES)
    paths = publish_all({name: first.model(name) for name in written_first}, location)
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    second = StarSchema(spark, raw, calendar, materialize_lookups=False, models=written)
    paths.update(publish_all({name: second.fact(name) for name in FACT_NAMES}, location))
    if database:
        ensure_database(spark, database, f"{location.rstrip('/')}/_catalog")
        if as_views:
            for name, (source, _) in STAGING_MODELS.items():
                path = raw_paths[source].replace("`", "``")
                unregister(spark, database, name)
                spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS "
                          + staging_view_sql(name, f"parquet.`{path}`"))
        for name, path in paths.items():
            register(spark, database, name, path)
    return paths
