"""A content-addressed WARC archive.

Payload bytes are stored once per SHA-256 digest. The exact header block of
every record is stored apart from them, with the digest of its payload. The
original records come back by joining the two on the digest, and every payload
and header is hashed again as it is read, so a damaged archive fails instead of giving
wrong bytes.

Of records with equal payloads of at least ``min_shared`` bytes, the one with
the largest id is the response and the others are revisits that refer to it.
Smaller payloads are also stored once, but each of their records is a response.
A null payload is an empty one. Repeated rows give repeated records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED_BYTES = 1000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column, digest: Column) -> Column:
    name = F.sha2(F.concat_ws("/", page_id.cast("string"), digest).cast("binary"), 256)
    parts = [F.substring(name, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(captured_at: str) -> Column:
    """The WARC and HTTP header lines of a record, up to where its payload begins."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(HTTP_HEAD + "Content-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # Line breaks in a URL would end its header line.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    fields = [
        ("WARC-Type: ", F.col("record_type")),
        ("WARC-Record-ID: ", _record_id(F.col("page_id"), F.col("digest"))),
        (f"WARC-Date: {captured_at}", F.lit("")),
        ("WARC-Target-URI: ", url),
        ("WARC-Payload-Digest: sha256:", F.col("digest")),
        ("WARC-Refers-To: ", F.when(revisit, _record_id(F.col("refers_to"), F.col("digest")))),
        (f"WARC-Profile: {REVISIT_PROFILE}", F.when(revisit, F.lit(""))),
        ("Content-Type: application/http; msgtype=response", F.lit("")),
        ("Content-Length: ", size.cast("string")),
    ]
    lines = [F.concat(F.lit(name), value) for name, value in fields]  # null where the value is
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), http).cast("binary")


def write_archive(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_shared: int = MIN_SHARED_BYTES,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row of ``pages`` below ``folder``: the tables ``payloads`` and ``headers``."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))
    source.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("page_id").alias("holder")).write.parquet(
        f"{folder}/payloads"
    )
    holders = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "holder")
    records = source.select("page_id", "url", "digest", F.length("payload").cast("bigint").alias("payload_bytes")).join(
        holders, "digest"
    )
    repeats = (F.col("payload_bytes") >= min_shared) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    records = records.withColumn("record_type", F.when(repeats, "revisit").otherwise("response")).withColumn(
        "refers_to", F.when(repeats, F.col("holder"))
    )
    records = records.select("page_id", "digest", "refers_to", _header(captured_at).alias("header"))
    records.withColumn("header_digest", F.sha2("header", 256)).write.parquet(f"{folder}/headers")


def _intact(name: str, digest: str) -> Column:
    """A binary column, which fails where it does not have its digest."""
    damaged = F.raise_error(F.concat(F.lit(f"damaged {name} "), F.col(digest))).cast("binary")
    return F.when(F.sha2(name, 256) == F.col(digest), F.col(name)).otherwise(damaged)


def _verified(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/payloads").select("digest", _intact("payload", "digest").alias("payload"))


def _field(record: Column, name: str) -> Column:
    """A field of the WARC header that a record begins with, or null."""
    head = F.substring_index(record.cast("string"), "\r\n\r\n", 1)
    return F.nullif(F.regexp_extract(head, rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, as rebuilt: the size and SHA-1 of its full payload, its type and what it refers to."""
    records = read_records(spark, folder)
    # The header names the record referred to by a digest of its id.
    same = _field(F.col("record"), "WARC-Refers-To").eqNullSafe(_record_id(F.col("refers_to"), F.sha2("payload", 256)))
    refers_to = F.when(same, F.col("refers_to")).otherwise(F.raise_error(F.lit("damaged reference")).cast("bigint"))
    return records.select(
        "page_id", F.length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), "record_type",
        F.when(F.col("record_type") == "revisit", refers_to).alias("refers_to"),
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: its bytes as in a WARC file, and the full payload, which a revisit has from the record it refers to."""
    headers = spark.read.parquet(f"{folder}/headers").withColumn("header", _intact("header", "header_digest"))
    joined = headers.join(_verified(spark, folder), "digest").withColumn("record_type", _field(F.col("header"), "WARC-Type"))
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat("header", block, F.lit(b"\r\n\r\n"))
    return joined.select("page_id", "record_type", "refers_to", record.alias("record"), "payload")
