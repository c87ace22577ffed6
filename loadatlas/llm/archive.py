"""Content-addressed web archive: every distinct payload once, record headers apart.

Pages with equal payloads share one stored copy, found by its SHA-256 digest.
The header block of every WARC record is kept exactly as written, with the
SHA-1 digest that WARC readers expect, so joining headers and payloads by
address gives back the original records. Among equal
payloads the page with the largest id is the ``response`` record; the others
are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADERS, PAYLOADS = "headers", "payloads"
CAPTURED_AT = "1970-01-01T00:00:00Z"

_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column: five hex digits make four base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX_DIGITS, _BASE32_DIGITS)


def address(payload: Column) -> Column:
    """SHA-256 of a binary column, the key of the payload store."""
    return F.unhex(F.sha2(payload, 256))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header_block(captured_at: str) -> Column:
    """The header lines of one record, up to and including the empty line."""
    revisit = F.col("page_id") < F.col("keeper")
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        # A line break inside a URL would end the header early.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("keeper")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))  # concat_ws leaves nulls out


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                  html: str = "html", captured_at: str = CAPTURED_AT) -> None:
    """Write a record per row: header blocks to ``path/headers``, payloads to ``path/payloads``.

    Null payloads count as empty; a row without a page id is always a
    response of its own, and rows that repeat the largest page id are all
    responses. An empty table leaves an empty archive. Other columns are ignored.
    """
    rows = (pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                         F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
            .withColumn("address", address(F.col("payload"))))
    slim = rows.select("page_id", "url", "address", sha1_base32(F.col("payload")).alias("payload_digest"),
                       F.octet_length("payload").alias("payload_bytes"))
    keepers = slim.groupBy("address").agg(F.max("page_id").alias("keeper"))
    (slim.join(keepers, "address").select("page_id", "address", _header_block(captured_at).alias("header"))
     .write.parquet(f"{path}/{HEADERS}"))
    # Joined and made distinct by the same two columns, payloads are shuffled once.
    named = rows.join(keepers.select("address", F.col("keeper").alias("page_id")), ["address", "page_id"], "left_semi")
    nameless = rows.where("page_id is null").join(keepers.where("keeper is null"), "address", "left_semi")
    (named.dropDuplicates(["address", "page_id"]).select("address", "payload")
     .unionByName(nameless.dropDuplicates(["address"]).select("address", "payload"))
     .write.parquet(f"{path}/{PAYLOADS}"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the records: what their headers say, the full payload and the record's own bytes.

    Every stored payload is hashed again; one that does not match its digest
    stops the job. Only the columns that are used are read and joined.
    """
    header = F.col("header")
    payloads = spark.read.parquet(f"{path}/{PAYLOADS}").select(
        F.when(address(F.col("payload")) == F.col("address"), F.col("address"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.hex("address"))).cast("binary"))
        .alias("address"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), "payload")
    number = r"<urn:page:(-?\d+)>"
    found = spark.read.parquet(f"{path}/{HEADERS}").select(
        "header", "address", F.regexp_extract(header, r"WARC-Payload-Digest: sha1:(\w+)", 1).alias("payload_digest"),
        F.regexp_extract(header, "WARC-Type: (.*?)\r", 1).alias("record_type"),
        F.nullif(F.regexp_extract(header, "WARC-Record-ID: " + number, 1), F.lit("")).cast("long").alias("page_id"),
        F.nullif(F.regexp_extract(header, "WARC-Refers-To: " + number, 1), F.lit("")).cast("long")
        .alias("refers_to"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return found.join(payloads, "address").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "header", "payload",
        F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))
