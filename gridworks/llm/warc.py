"""A content-addressed web archive: payloads once by digest, record headers apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are never recorded as revisits.
SMALLEST_REVISITED = 100
END = "\r\n"


def _header(name: str, value: Column) -> Column:
    """A header line, null where ``value`` is; line breaks inside a value are percent-encoded."""
    return F.concat(F.lit(name + ": "), F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))


def _field(name: str, pattern: str = r"([^\r\n]*)") -> Column:
    found = F.regexp_extract("header", rf"\r\n{name}: {pattern}", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", min_revisit_bytes: int = SMALLEST_REVISITED) -> None:
    """Write one WARC record per row below ``path``, which must not exist yet.

    ``records`` holds every record's exact header and its payload's SHA-256 digest;
    ``payloads`` holds the bytes of every distinct payload once. Of rows with equal
    payloads of at least ``min_revisit_bytes`` the smallest id is a response and the others
    are revisits of it; shorter payloads are all responses. A null payload is empty, a null
    url leaves out its header. Rows that repeat the response's id are responses too.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    revisit = (F.col("bytes") >= min_revisit_bytes) & (F.col("id") > F.col("first"))
    uri = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    header = F.concat_ws(
        END, F.lit("WARC/1.1"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", uri(F.col("id"))), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Refers-To", F.when(revisit, uri(F.col("first")))), F.lit("Content-Type: text/html"),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")), F.lit(END))
    rows.join(first, "digest").select("digest", header.alias("header")).write.parquet(f"{path}/records", compression="zstd")
    (pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).dropDuplicates(["digest"])
     .write.parquet(f"{path}/payloads", compression="zstd"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct the records: parsed header fields, ``header`` and the full ``payload``.

    Revisits get the payload they refer to. Reading fails if a payload no longer has its digest.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    sound = stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    return spark.read.parquet(f"{path}/records").join(sound, "digest").select(
        _field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint").alias("page_id"), _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"), _field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint").alias("refers_to"),
        F.col("digest").alias("payload_digest"), "header", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """The records as they stand in a ``.warc`` file, in the column ``record``."""
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat(F.col("header").cast("binary"), block, F.lit((END * 2).encode())).alias("record"))
