"""A content-addressed archive of web pages in WARC files.

Payload bytes are stored once, under their SHA-256 digest. Every capture keeps
its exact headers in a record of its own: the capture with the largest id
holds the payload (a ``response``), all others with the same payload are
``revisit`` records, which have headers only and name the digest. The original
records come back by joining headers with payloads on the digest; a payload
whose bytes do not match its digest stops the job.

The files are gzip-compressed WARC 1.1, written by Spark's text writer: a
WARC record ends with two line breaks, which serve as the writer's separator.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import stored
from souqlens.operators.skew import join_spread
from souqlens.session import checkpoint_root

END = "\r\n\r\n"
#: Payloads shorter than this stay with each capture; a reference would save little.
LEAST_SHARED = 1000
#: Bounds the size of a file, which one task reads back.
RECORDS_PER_FILE = 20_000
#: Payload bytes in one batch of records read back.
BATCH_BYTES = 1 << 23
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _record(captured_at: Column) -> Column:
    """The text of a capture's WARC record, without the separator that ends it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    shared = F.col("_refers_to").isNotNull()
    url = F.coalesce(F.col("url"), F.lit("about:blank"))
    for mark in ("\r", "\n", " "):
        url = F.replace(url, F.lit(mark), F.lit(f"%{ord(mark):02X}"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length("_payload").cast("string")),
        F.lit("\r\n"),
    )
    length = F.octet_length(http) + F.when(shared, 0).otherwise(F.octet_length("_payload"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(shared, "revisit").otherwise("response")),
        line("WARC-Record-ID", _name(F.col("page_id"))),
        line("WARC-Date", F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("_digest"))),
        F.when(shared, F.concat(line("WARC-Refers-To", _name(F.col("_refers_to"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        http,
        F.when(shared, "").otherwise(F.col("_payload")),
    )


def write_archive(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new ``folder``.

    A null ``html`` is an empty payload, a null ``url`` becomes ``about:blank``,
    and other columns are ignored. Rows that repeat both id and payload are all
    responses; a null id never holds a payload that a row with an id has too.
    """
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("_payload"), F.sha2(payload.cast("binary"), 256).alias("_digest"))
    groups = stored(captures.groupBy("_digest").agg(
        F.count("*").alias("_n"), F.max("page_id").alias("_holder"), F.max(F.octet_length("_payload")).alias("_bytes")
    ))
    shared = groups.filter((F.col("_n") > 1) & (F.col("_bytes") >= least_shared)).select("_digest", "_holder")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("_holder")), F.col("_holder"))
    records = join_spread(captures, shared, "_digest", "page_id", groups.select("_digest", "_n")).withColumn("_refers_to", refers_to)
    writer = records.select(_record(F.current_timestamp()).alias("value")).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip", lineSep=END)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[str, bytes | None]]:
    """Exact headers and payload of each record in a WARC file; revisits have no payload."""
    while line := file.readline():
        if line == b"\r\n":
            continue
        headers = [line]
        while (line := file.readline()) != b"\r\n":
            if not line:
                raise EOFError("a WARC record ends inside its headers")
            headers.append(line)
        head = b"".join(headers) + b"\r\n"
        block = file.read(int(re.search(rb"(?i)^content-length: *(\d+)", head, re.M)[1]))
        http = block.index(b"\r\n\r\n") + 4
        revisit = re.search(rb"(?i)^warc-type: *revisit", head, re.M)
        yield (head + block[:http]).decode(), None if revisit else block[http:]


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``record_type``, ``refers_to``, ``digest``, ``headers``, ``payload``.

    ``headers`` are the exact WARC and HTTP headers; ``payload`` is null for revisits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["headers", "payload"]
        )
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    rows.append(record)
                    size += len(record[0]) + len(record[1] or b"")
                    if size > BATCH_BYTES:
                        yield pack(rows)
                        rows, size = [], 0
                yield pack(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    records = files.select("content").mapInArrow(run, "headers string, payload binary")
    field = lambda pattern: F.nullif(F.regexp_extract("headers", pattern, 1), F.lit(""))
    digest = field(r"\r\nWARC-Payload-Digest: sha256:(\w+)")
    checked = F.when(F.col("payload").isNull() | (F.sha2("payload", 256) == digest), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match digest "), digest)).cast("binary")
    )
    return records.select(
        field(r"\r\nWARC-Record-ID: <urn:x-page:(-?\d+)>").cast("long").alias("page_id"),
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:x-page:(-?\d+)>").cast("long").alias("refers_to"),
        digest.alias("digest"),
        "headers",
        checked.alias("payload"),
    )


def restore(records: DataFrame, columns: list[str]) -> DataFrame:
    """Give revisits the values that the record with their payload has in ``columns``.

    With ``["payload"]`` every record gets its full payload back.
    """
    revisits = records.filter("record_type = 'revisit'")
    counts = revisits.groupBy("digest").agg(F.count("*").alias("_n"))
    held = (
        records.filter("record_type = 'response'")
        .join(counts, "digest", "left_semi")
        .groupBy("digest")
        .agg(*[F.any_value(c).alias(c) for c in columns])
    )
    back = join_spread(revisits.drop(*columns), held, "digest", "page_id", counts)
    return records.filter("record_type = 'response'").unionByName(back.select(*records.columns))


def run_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe every page's record and full payload."""
    folder = f"{checkpoint_root(spark)}/web-archive-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    records = read_archive(spark, folder).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "digest",
    )
    return restore(stored(records), ["payload_bytes", "payload_digest"]).drop("digest")
