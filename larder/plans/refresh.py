"""A published mart that takes deliveries: only what a delivery changes is written again.

Facts are kept by month.  The state of the mart is one small table that lists the folders of
every raw table and dimension, and the folder that holds each month of a fact; committing a new
state is a single step, so readers see all of a delivery or nothing of it.  A new state goes on
using all months that did not change, and an old one can be committed again to take a delivery
back.  A folder may hold many months, and readers take only those that the state finds in it, so
rows are written where they are joined to their documents and need not be sorted out by month.

Stock counts are stored with the names of their counters, which readers look up in the employee
dimension of the same state.  Names are shared, so with the keys a count would be stored once for
each pair of namesakes, and these grow with the square of the staff.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.relational import possible_match, stored_lookup
from larder.plans.mart import DIMENSION_NAMES, FACT_NAMES, STOCK_COUNTS, StarSchema
from larder.schemas import RAW_SCHEMAS, RAW_TABLES
from larder.sources.tables import current_version, publish, version_path, write_version

STATE = "mart_state"
# The state's own entries: each delivery with the version of the state before it.
DELIVERIES = "deliveries"
State = dict[str, dict[str, str]]


class FactSource(NamedTuple):
    """Where a fact comes from, and which of its columns find which dimension members."""

    lines: str
    headers: str
    document: str
    day: str
    members: tuple[tuple[str, str, tuple[str, ...]], ...]


STORE = ("dim_store_location", "store_id", ("store_id",))
BUYER = ("dim_employee", "employee_id", ("employee_id",))
PRODUCT = ("dim_product", "product_business_key", ("product_business_key",))
COUNTERS = ("dim_employee", "employee_name", ("counted_by", "extended_by"))
FACT_SOURCES = {
    "fact_sales": FactSource(
        "stg_sales_order_lines", "stg_sales_order_headers", "order_ticket_number", "order_timestamp",
        (STORE, BUYER, ("dim_order_channel", "order_channel", ("order_channel",)),
         ("dim_menu_item", "menu_item_pos_code", ("menu_item_pos_code",)))),
    "fact_purchasing": FactSource(
        "stg_purchase_order_lines", "stg_purchase_order_headers", "po_number", "order_date",
        (STORE, BUYER, PRODUCT, ("dim_vendor", "vendor_name", ("vendor_name",)))),
    "fact_inventory_valuation": FactSource(
        "stg_inventory_valuation_lines", "stg_inventory_valuation_headers", "valuation_id",
        "inventory_date",
        (STORE, PRODUCT, COUNTERS)),
}
# The model that a fact is stored as, where it is not the fact itself.
STORED_AS = {"fact_inventory_valuation": STOCK_COUNTS}


def fact_month() -> Column:
    """The month that a fact row is kept under; 0 without a date in the calendar."""
    return F.coalesce(F.floor(F.col("date_key") / 100), F.lit(0)).cast("int")


def changed_members(old: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that find other surrogate keys in ``new`` than in ``old``, or find
    them more or less often."""
    columns = list(dict.fromkeys([column, *(name for name in new.columns if name.endswith("_key"))]))
    both = old.select(*columns, F.lit(-1).alias("more")).unionAll(
        new.select(*columns, F.lit(1).alias("more")))
    return both.groupBy(*columns).agg(F.sum("more").alias("more")).where("more <> 0").select(
        column).distinct()


class StoredMart:
    """The twenty models as stored under ``location``.

    Raw rows are given as Parquet folders, one for each raw table, which must stay where they
    are.  ``calendar`` is the [start, end) range of the date dimension; facts outside of it and
    undated ones share one part.
    """

    def __init__(self, spark: SparkSession, location: str,
                 calendar: tuple[str | dt.date, str | dt.date]) -> None:
        self.spark, self.location, self.calendar = spark, location, calendar

    def state(self, version: str | None = None) -> State:
        """The parts of every table, by table and part; empty before the first build."""
        version = version or current_version(self.spark, self.location, STATE)
        state: State = {}
        if version:
            for row in self.spark.read.parquet(version_path(self.location, STATE, version)).collect():
                state.setdefault(row["table_name"], {})[row["part"]] = row["path"]
        return state

    def _commit(self, state: State) -> None:
        rows = [(name, part, path) for name, parts in state.items() for part, path in parts.items()]
        table = self.spark.createDataFrame(rows, "table_name string, part string, path string")
        publish(table.coalesce(1), self.location, STATE)

    def _raw(self, state: Mapping[str, Mapping[str, str]]) -> dict[str, DataFrame]:
        return {name: self.spark.read.schema(RAW_SCHEMAS[name]).parquet(*state[name].values())
                if state.get(name) else self.spark.createDataFrame([], RAW_SCHEMAS[name])
                for name in RAW_TABLES}

    def _stars(self, state: State) -> StarSchema:
        """The models of a state: dimensions and facts as stored, staging models over raw parts."""
        models = {name: self.spark.read.parquet(*state[name].values())
                  for name in DIMENSION_NAMES if state.get(name)}
        models |= {STORED_AS.get(name, name): self._months(state[name])
                   for name in FACT_NAMES if state.get(name)}
        return StarSchema(self.spark, self._raw(state), self.calendar, False, models)

    def _months(self, paths: Mapping[str, str]) -> DataFrame:
        """A fact from the folder of each of its months."""
        months: dict[str, list[int]] = {}
        for month, path in paths.items():
            months.setdefault(path, []).append(int(month))
        return reduce(DataFrame.unionAll, [
            self.spark.read.parquet(path).where(fact_month().isin(held)) for path, held in months.items()])

    def model(self, name: str) -> DataFrame:
        """Any of the twenty models as last committed."""
        return self._stars(self.state()).model(name)

    def _month(self, day: Column) -> Column:
        """The part of a fact row by its document's day."""
        start, end = (F.lit(str(limit)).cast("date") for limit in self.calendar)
        day = day.cast("date")
        return F.when((day >= start) & (day < end), F.year(day) * 100 + F.month(day)).otherwise(0)

    def _store_dimensions(self, stars: StarSchema) -> State:
        def store(name: str) -> str:
            version = write_version(stars.dimension(name), self.location, name)
            return version_path(self.location, name, version)

        for name in DIMENSION_NAMES:
            stars.dimension(name)
        with ThreadPoolExecutor(len(DIMENSION_NAMES)) as pool:
            return {name: {"all": path} for name, path in zip(
                DIMENSION_NAMES, pool.map(store, DIMENSION_NAMES), strict=True)}

    def _store_months(self, name: str, fact: DataFrame) -> dict[str, str]:
        """Write a fact to a new folder; returns that folder for each month in it."""
        path = version_path(self.location, name, write_version(fact, self.location, name))
        months = self.spark.read.schema(fact.schema).parquet(path).select(
            fact_month().alias("month")).distinct()
        return {str(row["month"]): path for row in months.collect()}

    def build(self, paths: Mapping[str, str]) -> None:
        """Build all models from raw tables and replace whatever the mart held."""
        state: State = {name: {"first": path} for name, path in paths.items()}
        state |= self._store_dimensions(StarSchema(self.spark, self._raw(state), self.calendar, False))
        stars = self._stars(state)
        facts = {name: stars.fact(STORED_AS.get(name, name)) for name in FACT_NAMES}
        with ThreadPoolExecutor(len(facts)) as pool:
            stored = dict(zip(facts, pool.map(self._store_months, facts, facts.values()), strict=True))
        self._commit(state | stored)

    def _changes(self, old: StarSchema, new: StarSchema) -> dict[tuple[str, str], DataFrame]:
        """The changed members of every dimension whose keys are stored in facts, where there are any."""
        looked_up = sorted({member[:2] for source in FACT_SOURCES.values() for member in source.members
                            if member != COUNTERS})
        parts = [changed_members(old.dimension(name), new.dimension(name), column).select(
            F.lit(name).alias("name"), F.lit(column).alias("column"), F.col(column).alias("value"))
            for name, column in looked_up]
        changes = stored_lookup(reduce(DataFrame.unionAll, parts))
        found = changes.select("name", "column").distinct().collect()
        return {(row["name"], row["column"]): changes.where(
            (F.col("name") == row["name"]) & (F.col("column") == row["column"])).select("value")
            for row in found}

    def touched_months(self, source: FactSource, new: StarSchema, delivered: StarSchema,
                       changes: Mapping[tuple[str, str], DataFrame]) -> list[int]:
        """Months of a fact that a delivery changes, itself or through a dimension."""
        headers, lines = new.staging(source.headers), new.staging(source.lines)
        documents = [delivered.staging(part).select(source.document)
                     for part in (source.headers, source.lines)]
        found = []
        for name, column, used in source.members:
            for own in used if (name, column) in changes else ():
                changed = changes[name, column].withColumnRenamed("value", own)
                if own in headers.columns:
                    found.append(headers.join(changed, own, "left_semi"))
                else:
                    documents.append(lines.join(changed, own, "left_semi").select(source.document))
        changed = reduce(DataFrame.unionAll, documents)
        found.append(possible_match(headers, changed, source.document).where("possible").join(
            changed, source.document, "left_semi"))
        months = [rows.select(self._month(F.col(source.day)).alias("month")) for rows in found]
        return sorted(row["month"] for row in reduce(DataFrame.unionAll, months).distinct().collect())

    def refresh(self, delivery: str, paths: Mapping[str, str]) -> dict[str, list[int]]:
        """Take in a delivery of raw rows and return the months written again, by fact.

        All models end as a full build over all raw rows would leave them.  A delivery that the
        mart holds already changes nothing.  A refresh that stops before its end leaves the mart
        as it was, and can be run again.
        """
        before = self.state()
        if delivery in before.get(DELIVERIES, {}):
            return {}
        version = current_version(self.spark, self.location, STATE) or ""
        state = before | {name: before.get(name, {}) | {delivery: path} for name, path in paths.items()}
        state[DELIVERIES] = before.get(DELIVERIES, {}) | {delivery: version}
        state |= self._store_dimensions(StarSchema(self.spark, self._raw(state), self.calendar, False))
        old, new = self._stars(before), self._stars(state)
        delivered = StarSchema(self.spark, self._raw({name: {"new": path} for name, path in paths.items()}),
                               self.calendar, False)
        changes = self._changes(old, new)

        def renew(name: str) -> list[int]:
            source = FACT_SOURCES[name]
            months = self.touched_months(source, new, delivered, changes)
            if months:
                # Only documents of these months, and the lines that may be theirs.
                headers = new.staging(source.headers).where(self._month(F.col(source.day)).isin(months))
                lines = possible_match(new.staging(source.lines), headers, source.document).where("possible")
                models = {dimension: new.dimension(dimension) for dimension in DIMENSION_NAMES}
                part = StarSchema(self.spark, new.raw, self.calendar, False,
                                  models | {source.headers: headers, source.lines: lines})
                kept = {month: path for month, path in before[name].items() if int(month) not in months}
                state[name] = kept | self._store_months(name, part.fact(STORED_AS.get(name, name)))
            return months

        with ThreadPoolExecutor(len(FACT_NAMES)) as pool:
            written = dict(zip(FACT_NAMES, pool.map(renew, FACT_NAMES), strict=True))
        self._commit(state)
        return written

    def roll_back(self, delivery: str) -> bool:
        """Take the mart back to its state before ``delivery``, later deliveries included.

        Returns whether the mart held the delivery.  It can be applied again afterwards.
        """
        version = self.state().get(DELIVERIES, {}).get(delivery)
        if version is None:
            return False
        self._commit(self.state(version))
        return True
