"""Streaming builds over ticket lines arriving as files.

Lines stream in; tickets and dimensions are static tables read when the query
starts.  Progress lives in the query's checkpoint folder, so a stopped query resumes
where it left off without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.plans.facts import fact_sales
from larder.plans.staging import stg_sales_order_lines
from larder.schemas import RAW_SCHEMAS
from larder.sources import tables
from larder.sources.incremental import applied_through, commit_progress

TICKET = "order_ticket_number"
STORE_DAY = ("store_id", "sales_date")
# Micro-batches whose tickets are stored apart before they are put together.
TICKET_PARTS = 50


def read_line_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines as a stream of Parquet files dropped into ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["sales_order_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_fact_sales_stream(
    line_stream: DataFrame, headers: DataFrame, lookups: Mapping[str, DataFrame],
    output: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Key each micro-batch of raw lines against the dimensions and append it to the
    sales fact at ``output``.

    The fact is the same plan as the batch build (inner join to the static tickets,
    then broadcast lookups), run per micro-batch.  The Parquet file sink commits each
    batch in its own log, so output read back through that log has every row exactly
    once even after a restart.
    """
    fact = fact_sales(stg_sales_order_lines(line_stream), headers, lookups)
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def ticket_totals(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines and net sales of each dated ticket, by store and day."""
    h = headers.where("order_timestamp is not null").select(
        TICKET, "store_id", F.to_date("order_timestamp").alias("sales_date"))
    return lines.select(TICKET, "net_sales_amount").join(h, TICKET).groupBy(*STORE_DAY, TICKET).agg(
        F.count("*").alias("lines"), F.sum("net_sales_amount").alias("net_sales"))


def _keep_ticket_totals(lines: DataFrame, headers: DataFrame, location: str, name: str,
                        batch_id: int) -> tuple[DataFrame, DataFrame | None]:
    """Store the ticket totals of a micro-batch, unless that is done; returns them and the
    tickets of all earlier ones, if there are any."""
    spark = lines.sparkSession
    parts = tables.current_parts(spark, location, name)
    through = applied_through(spark, location, name)
    if through is None or batch_id > through:
        if len(parts) >= TICKET_PARTS:
            seen = tables.read_parts(spark, location, name, parts)
            parts = [tables.write_version(seen.dropDuplicates([*STORE_DAY, TICKET]), location, name)]
        version = tables.write_version(ticket_totals(lines, headers), location, name)
        parts = [*parts, version]
        commit_progress(spark, location, name, version, batch_id, parts)
    earlier = tables.read_parts(spark, location, name, parts[:-1]) if parts[1:] else None
    return tables.read_parts(spark, location, name, parts[-1:]), earlier


def _add_to_result(headers: DataFrame, location: str, name: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink adding a micro-batch of lines to the result table.

    Keys match NULL to NULL, so tickets without a store keep a single running row.  A batch id
    already committed is skipped, so a replayed micro-batch is harmless.
    """
    def apply(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        through = applied_through(spark, location, name)
        if through is not None and batch_id <= through:
            return
        batch, earlier = _keep_ticket_totals(lines, headers, location, f"{name}_tickets", batch_id)
        new = batch
        if earlier is not None:
            new = batch.join(earlier, [batch[k].eqNullSafe(earlier[k]) for k in (*STORE_DAY, TICKET)],
                             "left_anti")
        totals = batch.select(*STORE_DAY, "lines", F.lit(0).alias("tickets"), "net_sales").unionAll(
            new.select(*STORE_DAY, F.lit(0), F.lit(1), F.lit(None)))
        if through is not None:
            totals = totals.unionByName(tables.read_table(spark, location, name))
        merged = totals.groupBy(*STORE_DAY).agg(
            F.sum("lines").alias("lines"), F.sum("tickets").alias("tickets"),
            F.sum("net_sales").cast("decimal(20,2)").alias("net_sales"))
        commit_progress(spark, location, name, tables.write_version(merged, location, name), batch_id)

    return apply


def start_daily_store_sales_stream(
    line_stream: DataFrame, headers: DataFrame, location: str, name: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep table ``name`` under ``location`` current after every micro-batch: lines, distinct
    tickets and net sales by (store_id, sales_date).

    Lines and amounts are added up.  A ticket counts when its first line arrives; which tickets
    came before is kept in table ``<name>_tickets``, not in the memory of the stream.  There is
    no watermark: lines for old or future days always count.
    """
    writer = line_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _add_to_result(headers, location, name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
