"""A content-addressed web archive.

An archive is two tables: ``payloads`` holds each distinct payload once under its SHA-256,
and ``headers`` holds the exact header bytes of every record.  Joined, they give back the
original WARC records; the digest of each payload is verified when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base-32 SHA-1 of binary ``data``."""
    digits = F.concat(*[
        # 10 hexadecimal digits are 40 bits, which are 8 digits to base 32.
        F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0")
        for at in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _lines(*lines: tuple[str, Column]) -> Column:
    """Header lines; a line whose value is NULL is left out."""
    return F.concat_ws(CRLF, *[F.concat(F.lit(f"{name}: "), value) for name, value in lines])


def write_archive(pages: DataFrame, location: str, captured_at: str = "1970-01-01T00:00:00Z",
                  revisit_bytes: int = 0) -> None:
    """Write one WARC record for each row of ``pages`` (page_id, url, html) under ``location``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest page_id is the response and the others revisit it; smaller payloads are always
    responses.  A NULL html is an empty payload.  Rows that repeat a page_id together with
    its payload get the same type of record.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "sha256", F.sha2("payload", 256))
    # Copies within a task are joined before the shuffle, so a common payload moves little.
    (rows.groupBy("sha256")
     .agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"))
     .withColumn("sha1", base32_sha1(F.col("payload")))
     .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
     .write.parquet(f"{location}/payloads"))
    known = spark.read.parquet(f"{location}/payloads").drop("payload")
    revisit = ((F.col("payload_bytes") >= revisit_bytes)
               & ~F.col("page_id").eqNullSafe(F.col("first_page")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
                          "Content-Length: "), F.col("payload_bytes").cast("string"),
                    F.lit(CRLF * 2))
    block_bytes = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(
        F.col("payload_bytes"))
    warc = _lines(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(F.col("revisit"), _record_id(F.col("first_page")))),
        ("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", block_bytes.cast("string")))
    (rows.drop("payload").join(known, "sha256")
     .withColumn("revisit", revisit).withColumn("http", http)
     .select("sha256", F.concat(F.lit(f"WARC/1.1{CRLF}"), warc, F.lit(CRLF * 2), F.col("http"))
             .cast("binary").alias("header"))
     .write.parquet(f"{location}/headers"))


def _verified_payloads(spark: SparkSession, location: str) -> DataFrame:
    stored = spark.read.parquet(f"{location}/payloads").select("sha256", "payload")
    intact = F.sha2("payload", 256) == F.col("sha256")
    return stored.withColumn("payload", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256")))))


def _field(name: str) -> Column:
    return F.regexp_extract(F.col("header").cast("string"), rf"(?m)^{name}: (.*)$", 1)


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """The original records, as bytes without the blank lines that end a record: ``record``."""
    headers = spark.read.parquet(f"{location}/headers")
    revisit = _field("WARC-Type") == "revisit"
    responses = headers.where(~revisit).join(_verified_payloads(spark, location), "sha256")
    return responses.select(F.concat("header", "payload").alias("record")).unionByName(
        headers.where(revisit).select(F.col("header").alias("record")))


def export_warc(spark: SparkSession, location: str, path: str) -> None:
    """Write the archive as gzip-compressed WARC files into the new folder ``path``."""
    # The text writer copies bytes as they are, and each record ends in two blank lines.
    records = read_records(spark, location).select(F.col("record").cast("string"))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """One row per record, from its header and the stored payload that it stands for.

    Columns: page_id, payload_bytes, payload_digest (base-32 SHA-1), record_type (response or
    revisit), refers_to (the page_id of the response that a revisit names, else NULL).
    """
    contents = _verified_payloads(spark, location).select(
        "sha256", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    page = r"<urn:page:(-?\d+)>"
    number = F.regexp_extract(_field("WARC-Record-ID"), page, 1)
    refers = F.regexp_extract(_field("WARC-Refers-To"), page, 1)
    headers = spark.read.parquet(f"{location}/headers").select(
        "sha256", F.when(number != "", number).cast("long").alias("page_id"),
        _field("WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"))
    return headers.join(contents, "sha256").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
