"""Deduplicated WARC archives: a payload is stored once, later captures of it become revisit records.

Headers are shuffled by payload digest to find, for every payload that several records share, the one
that keeps it. Each record is then written with fresh headers. The text writer ends every line with a
line feed; as a record's text ends in CR LF CR here, the files are exact WARC files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.session import scratch_folder, stored

RECORD_SCHEMA = "page_id string, record_type string, payload_digest string, payload_bytes long, refers_to string"
_ID = "urn:page:"
_HEADERS = 500  # a record's headers take about so many bytes


def _header(name: str, value: Column | str) -> Column:
    """One header line; line breaks inside the value are percent-encoded, null is empty."""
    value = F.coalesce(value.cast("string"), F.lit("")) if isinstance(value, Column) else F.lit(value)
    return F.concat(F.lit(f"{name}: "), F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
                    F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, file_bytes: int = 1 << 25,
                   records_per_file: int | None = None) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to files in the new folder ``path``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the greatest ``page_id`` is a response and
    the others revisit it; rows that repeat the greatest id are all responses. Smaller payloads are all
    responses. A null ``html`` is an empty payload; a null id never keeps a payload that a row with an id has.
    Other columns are ignored. Files hold about ``file_bytes`` bytes each, by the mean size of a page, or ``records_per_file`` records.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest"))
    shared = stored(rows.filter(F.col("bytes") >= min_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                    .filter("n > 1 and original is not null").select("digest", "original"), "payloads")
    if records_per_file is None:
        mean = rows.agg(F.avg("bytes")).first()[0] or 0
        records_per_file = max(1, int(file_bytes / (mean + _HEADERS)))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    common = F.concat(_header("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
                      _header("WARC-Target-URI", F.col("url")),
                      _header("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                      _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                      _header("Content-Type", "application/http; msgtype=response"))
    response_record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\n"), common,
                               _header("Content-Length", F.octet_length(http) + F.col("bytes")), F.lit("\r\n"), http, "payload")
    revisit_record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: revisit\r\n"), common,
        _header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("original").cast("string"), F.lit(">"))),
        _header("Content-Length", F.octet_length(http)), F.lit("\r\n"), http)
    (rows.join(shared, "digest", "left")
     .select(F.concat(F.when(revisit, revisit_record).otherwise(response_record), F.lit("\r\n\r")).alias("value"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(data: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Yield each record's headers, by lower-case name, and its block."""
    at, raw = 0, data.obj if isinstance(data.obj, bytes) else bytes(data)
    while at < len(raw):
        end = raw.index(b"\r\n\r\n", at)
        version, *lines = raw[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        size = int(headers["content-length"])
        yield headers, data[end + 4:end + 4 + size]
        at = end + 8 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: one row for each record, with the digest and size of its full payload.

    A response's payload is measured and must match its digest; a revisit has its payload's digest and gets the
    size from the response that it refers to. Each file is read by one task, so a file must fit into its memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_records(memoryview(content.as_buffer().to_pybytes())):
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    page, original = (headers.get(name, "").strip("<>").removeprefix(_ID) or None
                                      for name in ("warc-record-id", "warc-refers-to"))
                    size = None
                    if headers["warc-type"] == "response":
                        head = bytes(block[:1000]).index(b"\r\n\r\n") + 4
                        size = len(block) - head
                        if hashlib.sha1(block[head:]).hexdigest() != digest:
                            raise ValueError(f"the payload of record {page} doesn't match its digest")
                    rows.append((page, headers["warc-type"], digest, size, original))
                if rows:
                    kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     [c.split()[0] for c in RECORD_SCHEMA.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = stored(files.mapInArrow(read, RECORD_SCHEMA), "records")
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    originals = (records.filter("record_type = 'response'")
                 .select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("_digest"), "payload_bytes"))
    # An id may have several responses; those with the revisit's digest hold its payload.
    sizes = stored(originals.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
                   .groupBy("refers_to", "_digest").agg(F.max("payload_bytes").alias("payload_bytes")), "originals")
    resolved = (revisits.alias("r").join(sizes.alias("o"), (F.col("r.refers_to") == F.col("o.refers_to"))
                                         & (F.col("payload_digest") == F.col("_digest")), "left")
                .select("page_id", "record_type", "payload_digest", "payload_bytes", "r.refers_to"))
    return records.filter("record_type != 'revisit'").unionByName(resolved)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages without repeated payloads, and list the records that the archives hold."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    path = scratch_folder(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
