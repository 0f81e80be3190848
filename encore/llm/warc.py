"""Web archive with content-addressed payloads.

The archive holds two tables. `payloads` keeps the bytes of each distinct payload once, under
its SHA-256 digest. `records` keeps the exact header of every WARC record with the digest of its
payload. Joining the two gives back every record byte for byte. Of the pages with equal payloads
of at least `min_revisit_bytes`, the one with the largest id is a response record and the others
are revisit records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import fresh_work_dir
from encore.tables import read_table

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, *value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))


def record_head(page_id: Column, url: Column, sha1: Column, n_bytes: Column, refers_to: Column, date: str) -> Column:
    """WARC and HTTP headers of a record; `refers_to` is null for a response."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    n_bytes.cast("string"), F.lit("\r\n\r\n"))
    revisit = refers_to.isNotNull()
    uri = F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    length = F.length(http) + F.when(revisit, F.lit(0)).otherwise(n_bytes)
    return F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.lit("<urn:page:"), page_id.cast("string"), F.lit(">")),
        _line("WARC-Date", F.lit(date)), F.coalesce(_line("WARC-Target-URI", uri), F.lit("")),
        _line("WARC-Payload-Digest", F.lit("sha1:"), sha1),
        F.coalesce(F.concat(_line("WARC-Refers-To", F.lit("<urn:page:"), refers_to.cast("string"), F.lit(">")),
                            _line("WARC-Profile", F.lit(REVISIT_PROFILE))), F.lit("")),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", length.cast("string")), F.lit("\r\n"), http)


def _address(payload: str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of `pages` (page_id, url, html) under `folder`.

    A null html is an empty payload; a null url leaves out the target line. Rows that repeat a
    page id and its html give equal records. Payloads with one SHA-256 digest must also agree in
    length and SHA-1, else the write fails instead of storing one in place of the other.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    described = rows.select("page_id", "url", _address("payload").alias("digest"), F.sha1("payload").alias("sha1"),
                            F.octet_length("payload").cast("long").alias("n_bytes"))
    described.write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    same = (F.min("sha1") == F.max("sha1")) & (F.min("n_bytes") == F.max("n_bytes"))
    owners = described.groupBy("digest").agg(
        F.when(same, F.max("page_id")).otherwise(F.raise_error(F.lit("two payloads share a digest"))).alias("owner"))
    refers = F.when((F.col("n_bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("owner")), F.col("owner"))
    (described.join(owners, "digest")
     .select("page_id", "digest", record_head(F.col("page_id"), F.col("url"), F.col("sha1"), F.col("n_bytes"), refers,
                                              date).alias("head"))
     .write.parquet(f"{folder}/records"))
    # Copies of a payload drop out in each task before the bytes are shuffled.
    (rows.select(_address("payload").alias("digest"), "payload").dropDuplicates(["digest"])
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: page_id, its head, its payload (a revisit's from the record it refers to) and `record`.

    `record` holds the exact bytes of the WARC record; a revisit's end after its HTTP header.
    """
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads")
    head = F.encode("head", "UTF-8")
    body = F.when(F.col("head").contains("\r\nWARC-Refers-To: "), F.lit(b"")).otherwise(F.col("payload"))
    return (records.join(payloads, "digest")
            .select("page_id", "head", "payload", F.concat(head, body, F.lit(b"\r\n\r\n")).alias("record")))


def describe_records(records: DataFrame) -> DataFrame:
    """Per record, what its head says and what its payload really is."""
    refers = F.regexp_extract("head", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1)
    return records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                          F.sha1("payload").alias("payload_digest"),
                          F.regexp_extract("head", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
                          F.when(refers != "", refers).cast("long").alias("refers_to"))


def archive_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    folder = fresh_work_dir(spark, "web-archive")
    write_archive(read_table(spark, tables, "pages"), folder)
    return describe_records(read_archive(spark, folder))
