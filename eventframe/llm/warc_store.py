"""A content-addressed WARC archive.

Each distinct payload is stored once, under its SHA-256 digest.  The exact
header block of every record is stored separately with the digest it refers
to.  Reading joins the two and gives the original records back, byte for
byte, after checking each payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.llm.corpus import read_table
from eventframe.workspace import fresh_dir

LEAST_SHARED = 100  # bytes from which a repeated payload is written as a revisit
CRLF = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null; line breaks in a value become %0D and %0A."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(CRLF)), F.lit(""))


def write_archive(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    The payload is the html in UTF-8; a null is an empty one.  Of the records
    with equal payloads of at least ``least_shared`` bytes, the one with the
    smallest ``page_id`` is the response and the others revisit it; all
    smaller ones are responses.  Repeated rows of the smallest id are all
    responses.  Rows without a ``page_id`` are revisits of a payload that a
    numbered page has, else responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(
        f"{path}/payloads"
    )
    slim = rows.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("length"))
    first = slim.where(F.col("length") >= least_shared).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    is_revisit = F.col("refers_to").isNotNull()
    http_length = len(HTTP_HEADER)
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.lit("<urn:page:unnumbered>"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _field("WARC-Profile", F.when(is_revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.when(is_revisit, F.lit(http_length)).otherwise(F.col("length") + http_length)),
        F.lit(CRLF),
        F.lit(HTTP_HEADER),
    )
    slim.join(first, "digest", "left").withColumn("refers_to", refers_to).select(
        "page_id", "digest", header.cast("binary").alias("header")
    ).write.option("compression", "zstd").parquet(f"{path}/headers")


def _header_value(name: str) -> Column:
    value = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, each joined from its header and payload.

    Returns ``page_id``, ``record_type``, ``record_id``, ``refers_to_id`` (record
    ids as written), ``payload_digest`` and ``payload_bytes`` of the full
    payload, ``payload``, and ``record``, the original record byte for byte (a
    revisit holds no payload).  Fails on a stored payload that does not match
    its digest.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    found = F.sha2("payload", 256)
    checked = payloads.select(
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(found == F.col("digest"), found)
        .otherwise(F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest"))))
        .alias("payload_digest"),
    )
    headers = spark.read.schema("page_id long, digest string, header binary").parquet(f"{path}/headers")
    kind = _header_value("WARC-Type")
    body = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(checked, headers["digest"] == checked["payload_digest"]).select(
        "page_id",
        kind.alias("record_type"),
        _header_value("WARC-Record-ID").alias("record_id"),
        _header_value("WARC-Refers-To").alias("refers_to_id"),
        "payload_digest",
        "payload_bytes",
        "payload",
        F.concat("header", body, F.lit((CRLF * 2).encode())).alias("record"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    path = fresh_dir(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to_id", r"^<urn:page:(-?\d+)>$", 1).cast("long").alias("refers_to"),
    )
