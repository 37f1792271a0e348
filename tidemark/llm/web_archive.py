"""WARC archives: write web pages as archive records and read records back.

Writing: equal payloads are stored once; later pages with the same payload
become ``revisit`` records that name the stored one.  Responses use chunked
transfer framing, and records over ``segment_bytes`` are cut into a first record
and ``continuation`` records, which may lie in different files.

Reading: continuation records are grouped by the record they continue, ordered by
segment number and checked against the total length; then the HTTP head is taken
off and chunked framing is decoded.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

END = b"\r\n"


def chunked(body: bytes, size: int = 8192) -> bytes:
    """HTTP/1.1 chunked framing: each chunk after its length in hexadecimal, then an empty chunk."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (body[i:i + size] for i in range(0, len(body), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The body behind chunked framing; chunk extensions and trailers are passed over."""
    parts, at = [], 0
    while True:
        line = body.index(END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One archive record without the two line ends that follow it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: one ``revisit``, or a ``response`` and its continuations."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{page['record_id']}>",
              "WARC-Target-URI": re.sub(r"\s", "%20", page["url"] or ""), "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body = (page["html"] or "").encode()
    if page["refers_to"]:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{page['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield record(fields, head + b"Content-Length: %d\r\n\r\n" % len(body))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(body)
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{page['record_id']}:{number}>",
                      "WARC-Date": fields["WARC-Date"], "WARC-Segment-Origin-ID": f"<{page['record_id']}>"}
        last = {"WARC-Segment-Total-Length": len(block)} if at + segment_bytes >= len(block) else {}
        yield record(fields | {"WARC-Segment-Number": number} | last, block[at:at + segment_bytes])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, segment_bytes: int = 1 << 14,
                   records_per_file: int = 4000) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files to a new folder.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id holds the payload.  A NULL html is an empty payload; a NULL
    id counts as the smallest.  Rows equal in id and payload share a record id
    and are read back as one.  Files hold up to ``records_per_file`` records
    of up to ``segment_bytes`` each, which bounds what the task that reads one holds (64 MiB by default).
    """
    text = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(text.cast("binary")).alias("digest"), F.octet_length(text).alias("bytes"))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"))
    kept = (pages.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    pages = pages.join(kept, "digest", "left").select(
        "url", "html", "digest", name(F.col("page_id")).alias("record_id"),
        F.when(F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("page_id")), name(F.col("kept"))).alias("refers_to"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": [r for page in batch.to_dict("records") for r in page_records(page, segment_bytes)]})

    # The text writer adds the two line ends that close a record.
    (pages.mapInPandas(render, "record binary").select(F.col("record").cast("string"))
          .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an archive, plain or gzipped."""
    at, data = 0, gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no archive record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(fields["content-length"])
        yield fields, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


RECORD = "record_id string, type string, refers_to string, digest string, number int, total bigint, block binary"


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder; a record without segments is its own first and last one."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for batch in batches for c in batch["content"]):
            rows = []
            for f, block in parse_archive(content):
                number = int(f.get("warc-segment-number", 1))
                total = f.get("warc-segment-total-length", None if "warc-segment-number" in f else len(block))
                rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]).strip("<>"), f["warc-type"],
                             f.get("warc-refers-to", "").strip("<>") or None, f.get("warc-payload-digest", "").removeprefix("sha1:"),
                             number, total and int(total), block))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(parse, RECORD)


def reassemble(segments: DataFrame) -> DataFrame:
    """Join the segments of each record in order; a missing or short segment is an error."""
    order = F.array_sort(F.collect_set(F.struct("number", "block")))
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    joined = segments.groupBy("record_id").agg(first("type"), first("refers_to"), first("digest"),
                                               F.max("total").alias("total"), order.alias("parts"))
    block = F.aggregate("parts.block", F.lit(b""), lambda acc, b: F.concat(acc, b))
    joined = joined.withColumn("block", block)
    ok = (F.size("parts") == F.element_at("parts", -1)["number"]) & (F.octet_length("block") == F.col("total"))
    return joined.withColumn("block", F.when(F.coalesce(ok, F.lit(False)), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments missing or short: "), F.col("record_id"))))).drop("parts", "total")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page: record_id, type, refers_to, digest, payload (NULL for a revisit) and payload_bytes."""
    records = reassemble(read_records(spark, folder))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads, sizes = [], []
            for kind, block in zip(batch["type"], batch.pop("block")):
                head, _, body = block.partition(b"\r\n\r\n")
                fields = dict(re.findall(rb"(?m)^([^:\r\n]+): *([^\r\n]*)", head.lower()))
                body = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
                payloads.append(None if kind == "revisit" else body)
                sizes.append(int(fields.get(b"content-length", len(body))))
            yield batch.assign(payload=payloads, payload_bytes=sizes)

    return records.mapInPandas(decode, "record_id string, type string, refers_to string, digest string, payload binary, payload_bytes bigint")


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and return each page's record."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+):", 1).try_cast("bigint")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
