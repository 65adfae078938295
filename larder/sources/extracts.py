"""CSV extracts: read with a fixed positional schema, validate every field, load by
full refresh; and write tables back out in the same dialect.

The dialect: UTF-8, comma-delimited, one header line of display labels (ignored on
read; columns bind by position), optional double quotes with doubled inner quotes,
an empty field is NULL, dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss``
without zone, booleans ``True``/``False`` and plain decimals.

Every column is read as text and converted with an explicit check, so one bad value
or a row with the wrong number of fields fails the whole load of that table, whatever
the session's ANSI setting.  Because the CSV reader only parses columns that are
used, validation happens while writing *all* columns to a new table version; the
version is committed only after the write succeeds (see ``larder.sources.tables``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schemas import EXTRACT_LABELS, RAW_SCHEMAS, RAW_TABLES
from larder.sources import tables

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exact text shapes accepted for dates and wall-clock timestamps (no zone).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_CSV = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ExtractRejected(RuntimeError):
    """An extract failed validation; the table it was meant for was left unchanged."""


def _text_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True)
                         for f in RAW_SCHEMAS[name].fields])


def _checked(text: Column, parsed: Column, what: str) -> Column:
    bad = F.concat(F.lit(f"{what}: cannot read value '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(bad)).otherwise(parsed)


def _convert(text: Column, dtype: T.DataType, what: str) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        parsed = F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))
    elif isinstance(dtype, T.DateType):
        parsed = F.when(text.rlike(DATE_PATTERN), text.try_cast(dtype))
    elif isinstance(dtype, T.TimestampNTZType):
        parsed = F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        plain = rf"^-?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?\z"
        parsed = F.when(text.rlike(plain), text.try_cast(dtype))
    else:
        parsed = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(dtype))
    return _checked(text, parsed, what).cast(dtype)


def read_extract(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Typed rows of one extract folder or file, validated lazily (see module doc).

    ``multi_line`` allows quoted values with line breaks, at the cost of reading each
    file in one task.
    """
    raw = (spark.read.schema(_text_schema(name)).options(**_CSV)
           .option("mode", "FAILFAST").option("multiLine", str(multi_line).lower()).csv(path))
    return raw.select(*[
        _convert(F.col(f.name), f.dataType, f"{name}.{f.name}").alias(f.name)
        for f in RAW_SCHEMAS[name].fields
    ])


def load_table(spark: SparkSession, path: str, name: str, location: str,
               multi_line: bool = False) -> str:
    """Full refresh of raw table ``name`` from an extract; returns the new version's path.

    Raises ExtractRejected naming the table if any value or row is malformed; the
    previous version stays current and no row of the failed extract becomes visible.
    """
    version = tables.new_version_id()
    try:
        tables.write_version(read_extract(spark, path, name, multi_line), location, name, version)
    except Exception as err:
        raise ExtractRejected(f"extract for table {name} rejected: {err}") from err
    tables.commit_version(spark, location, name, version)
    return tables.version_path(location, name, version)


def load_raw_extracts(
    spark: SparkSession, extract_dir: str, location: str,
    names: Iterable[str] = RAW_TABLES, multi_line: bool = False,
    database: str | None = "raw",
) -> DataFrame:
    """Load ``<extract_dir>/<table>`` for each table into raw tables under ``location``.

    Each table is replaced only when its own extract loads; a rejected table keeps
    its previous version and the error is raised after the other tables are loaded.
    Returns (table_name, rows_loaded) read from the committed tables.  With
    ``database`` the tables are also registered in that catalog namespace.
    """
    loaded: dict[str, str] = {}
    failures: list[str] = []
    for name in names:
        try:
            loaded[name] = load_table(spark, f"{extract_dir.rstrip('/')}/{name}", name, location,
                                      multi_line)
        except ExtractRejected as err:
            failures.append(str(err))
    if failures:
        raise ExtractRejected("; ".join(failures))
    if database:
        for name, path in loaded.items():
            tables.register(spark, database, name, path, f"{location.rstrip('/')}/_catalog")
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_loaded"))
              .select(F.lit(name).alias("table_name"), "rows_loaded")
              for name, path in loaded.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _as_text(c: str, dtype: T.DataType) -> Column:
    col = F.col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    if isinstance(dtype, T.DateType):
        return F.date_format(col, DATE_FORMAT)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, TIMESTAMP_FORMAT)
    return col.cast("string")


def write_extract(df: DataFrame, name: str, path: str) -> None:
    """Write a raw table as a headed CSV extract folder in the load dialect."""
    schema = RAW_SCHEMAS[name]
    labels = EXTRACT_LABELS[name]
    text = df.select(*[_as_text(f.name, f.dataType).alias(label)
                       for f, label in zip(schema.fields, labels)])
    text.write.mode("errorifexists").options(**_CSV).csv(path)


def write_extracts(tables_by_name: Mapping[str, DataFrame], extract_dir: str) -> None:
    """One extract folder per table, named after the table, under ``extract_dir``."""
    for name, df in tables_by_name.items():
        write_extract(df, name, f"{extract_dir.rstrip('/')}/{name}")
