"""WARC archives: write pages as records, read them back and put segmented records together.

Pages with equal payloads are stored once; the others become revisit records that
point to it. HTTP bodies are sent in chunks, and blocks above a size are cut
into segments: the first is the response record, the rest are continuation
records with its id as origin. Reading parses each archive file by the records'
stated lengths, groups segments by origin, orders them by number, verifies the
total length and takes the chunk framing off.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.textbytes import text_bytes
from tallyspark.session import new_work_dir

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
RECORDS_PER_FILE = 2000  # bounds an archive file to what a task can hold
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT = "page_id string, record_type string, origin string, number int, total bigint, digest string, refers_to string, block binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A body in HTTP chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The body without its chunked framing; chunk extensions are allowed."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk ends early")
        at = end + 4 + size


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record without the two line ends that close it; headers that are None are left out."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> list[bytes]:
    """A page as one response or revisit record, or as a response and its continuations."""
    name = uuid.uuid4().urn
    target = (url or "about:blank").translate({10: "%0A", 13: "%0D"})
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": target, "X-Page-Id": page_id}
    digest = f"sha1:{payload_digest(payload)}"
    if refers_to is not None:
        more = {"WARC-Payload-Digest": digest, "WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Page-Id": refers_to, "X-Payload-Length": len(payload)}
        return [record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", **common, **more}, HTTP_HEAD)]
    block = HTTP_HEAD + chunked(payload)
    cuts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    several = len(cuts) > 1
    out = [
        record(
            {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", **common, "WARC-Payload-Digest": digest, "WARC-Segment-Number": 1 if several else None},
            cuts[0],
        )
    ]
    for number, cut in enumerate(cuts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block) if number == len(cuts) else None}
        own = {"WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number}
        out.append(record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", **common, **own, **last}, cut))
    return out


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as compressed WARC files into a new folder.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with
    the largest id is stored, the others revisit it. A null html is an empty
    payload; pages without an id are always stored.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), text_bytes("html").alias("payload"))
    keyed = pages.withColumn("_key", F.sha1("payload"))
    kept = keyed.groupBy("_key").agg(F.max("page_id").alias("_kept"))
    other = (F.col("_kept") != F.col("page_id")) & (F.octet_length("payload") >= least_revisit_bytes)
    told = keyed.join(kept, "_key", "left").select("page_id", "url", "payload", F.when(other, F.col("_kept")).alias("refers_to"))

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                rows = batch.slice(i, 64).to_pylist()
                records = [r for row in rows for r in page_records(row["page_id"], row["url"], row["payload"], row["refers_to"])]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = told.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    # Each record ends with two line ends, which the text writer adds.
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_archive(data: bytes):
    """``(headers, block)`` of each record; header names in lower case."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        block = data[end + 4 : end + 4 + size]
        if len(block) != size:
            raise ValueError(f"the record at byte {at} ends early")
        yield headers, block
        at = end + 8 + size


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, payload`` of each page in the archives.

    Payloads of responses are put together from their segments and digested
    again; a missing segment, a wrong total length or a wrong digest is an error.
    Revisits state the length and digest of the payload they refer to and have
    a null payload. Archives of other writers will do too: their pages have no ``page_id``,
    chunks are taken apart where the response says that it has them, and records that are no
    pages, such as requests, are skipped. Without archives there are no rows.
    """
    names = [field.split()[0] for field in SEGMENT.split(", ")]

    def segments(batches):
        for batch in batches:
            for content in batch.column("content"):
                data, rows, held = gzip.decompress(content.as_buffer()), [], 0
                for head, block in parse_archive(data):
                    if head["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    revisit = head["warc-type"] == "revisit"
                    total = head.get("x-payload-length") if revisit else head.get("warc-segment-total-length")
                    origin, number = head.get("warc-segment-origin-id", head["warc-record-id"]), head.get("warc-segment-number")
                    row = [head.get("x-page-id"), head["warc-type"], origin, int(number or 0), int(total) if total else None]
                    rows.append([*row, head.get("warc-payload-digest", "").removeprefix("sha1:"), head.get("x-refers-to-page-id"), None if revisit else block])
                    held += len(block)
                    if held > 4 << 20:
                        yield _batch(rows, names, SEGMENT)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names, SEGMENT)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    parts = files.mapInArrow(segments, SEGMENT)
    cut = (
        parts.filter("number > 0")
        .groupBy("origin")
        .agg(F.array_sort(F.collect_list(F.struct("number", "block", "total", "page_id", "digest"))).alias("parts"))
    )
    whole = parts.filter("number = 0").select(
        "page_id", "record_type", F.array("block").alias("blocks"), F.array("number").alias("numbers"), "total", "digest", "refers_to"
    )
    joined = cut.select(
        F.col("parts")[0]["page_id"].alias("page_id"), F.lit("response").alias("record_type"), F.col("parts.block").alias("blocks"),
        F.col("parts.number").alias("numbers"), F.coalesce(F.array_max("parts.total"), F.lit(-1)).alias("total"),
        F.col("parts")[0]["digest"].alias("digest"), F.lit(None).cast("string").alias("refers_to"),
    )
    return whole.unionByName(joined).mapInArrow(_pages, PAGE)


PAGE = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _batch(rows: list, names: list[str], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


def _pages(batches):
    names = [field.split()[0] for field in PAGE.split(", ")]
    for batch in batches:
        for i in range(0, batch.num_rows, 64):
            rows = []
            for row in batch.slice(i, 64).to_pylist():
                page, kind, refers = (None if row[c] is None else row[c] for c in ("page_id", "record_type", "refers_to"))
                if kind == "revisit":
                    rows.append([None if page is None else int(page), row["total"], row["digest"], kind, None if refers is None else int(refers), None])
                    continue
                block = b"".join(row["blocks"])
                if row["numbers"] != [0] and (row["numbers"] != list(range(1, len(row["numbers"]) + 1)) or len(block) != row["total"]):
                    raise ValueError(f"page {page}: segments {row['numbers']} have {len(block)} bytes, not {row['total']}")
                head, _, payload = block.partition(b"\r\n\r\n")
                if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
                    payload = unchunked(payload)
                digest = payload_digest(payload)
                if row["digest"] not in ("", digest):
                    raise ValueError(f"page {page}: the payload does not have its digest")
                rows.append([None if page is None else int(page), len(payload), digest, kind, None, payload])
            yield _batch(rows, names, PAGE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and tell how each was stored."""
    folder = f"{new_work_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).drop("payload")
