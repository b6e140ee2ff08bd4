"""Web pages as WARC archives, and archives read back with their segments joined.

Writing: a page's html travels as an HTTP response in chunked transfer framing.
A payload of at least ``REVISIT_BYTES`` that several pages share is stored once,
under the smallest page id; the others are revisit records that name it. A block
longer than ``segment_bytes`` is split over continuation records.

Reading: every record is parsed by its declared length. Continuation records are
brought together by the identifier of their origin, ordered by segment number and
checked against the declared total length, then the chunked framing is decoded.
Segments may lie in different archives. Only segmented records are shuffled.

Record ids are ``<urn:page:ID#N>``: N tells rows that repeat a page id apart, and
a revisit refers to ``<urn:page:ID>``.

Defined cases: a null payload is empty; a null url gives no target header; a page without
an id is always stored in full, with nothing in the place of ID; a
record whose segments are missing, repeated or of the wrong total length is
returned with a null payload; an empty table gives empty archives; other columns
are ignored.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_dir

REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
CHUNK_BYTES = 8192

RECORDS = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
SEGMENTS = "origin string, number int, total long, target_uri string, block binary"


def _binary(text: str) -> Column:
    return F.lit(text).cast("binary")


def _split(data: Column, size: int) -> Column:
    count = F.ceil(F.octet_length(data) / size).cast("int")
    starts = F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)
    return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _join(parts: Column) -> Column:
    # Strings here are plain byte sequences: no step looks at characters.
    return F.array_join(F.transform(parts, lambda part: part.cast("string")), "").cast("binary")


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 32768) -> None:
    """Write ``pages(page_id, url, html)`` as compressed WARC archives into ``folder``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")
    )
    # Small payloads match nothing, so they are spread instead of meeting under one digest.
    match = F.when(F.col("size") >= REVISIT_BYTES, F.col("digest")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    sized = sized.withColumn("match", match)
    shared = (
        sized.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("match")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    frames = F.transform(
        _split(F.col("payload"), CHUNK_BYTES),
        lambda part: F.when(F.octet_length(part) == 0, _binary("")).otherwise(
            F.concat(F.hex(F.octet_length(part)).cast("binary"), _binary("\r\n"), part, _binary("\r\n"))
        ),
    )
    chunked = F.concat(
        _binary("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"),
        _join(frames),
        _binary("0\r\n\r\n"),
    )
    known = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n")).cast("binary")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("page_id"))
    blocks = (
        sized.join(shared, "match", "left")
        .withColumn("revisit", revisit)
        .withColumn("record_id", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("#"), F.monotonically_increasing_id(), F.lit(">")))
        .withColumn("block", F.when(F.col("revisit"), known).otherwise(chunked))
        .withColumn("total", F.octet_length("block"))
        .select("*", F.posexplode(_split(F.col("block"), segment_bytes)).alias("place", "part"))
    )
    number, last = F.col("place") + 1, (F.col("place") + 1) * segment_bytes >= F.col("total")
    segmented = F.col("total") > segment_bytes

    def header(name: str, value: Column, only: Column | None = None) -> Column:
        line = F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))
        return F.coalesce(line if only is None else F.when(only, line), F.lit(""))

    own_id = F.when(number == 1, F.col("record_id")).otherwise(F.concat(F.rtrim(F.col("record_id"), F.lit(">")), F.lit("."), number, F.lit(">")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(number > 1, "continuation").when(F.col("revisit"), "revisit").otherwise("response"),
        header("WARC-Record-ID", own_id),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")), number == 1),
        header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), F.col("revisit")),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("original"), F.lit(">")), F.col("revisit")),
        header("WARC-Segment-Number", number, segmented),
        header("WARC-Segment-Origin-ID", F.col("record_id"), segmented & (number > 1)),
        header("WARC-Segment-Total-Length", F.col("total"), segmented & last),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length("part")),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(head.cast("binary"), F.col("part")).cast("string")
    blocks.select(record.alias("record")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an archive, compressed or not."""
    if archive[:2] == b"\x1f\x8b":
        parts = []
        while archive:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(archive))
            archive = member.unused_data
        archive = b"".join(parts)
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, archive[end + 4 : at]


def decode_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of an HTTP response, chunked transfer framing removed."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = dict(re.findall(r"(?m)^([^:\r\n]+):[ \t]*(.*?)\r?$", head.decode("latin-1").lower()))
    if headers.get("transfer-encoding") != "chunked":
        return headers, body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return headers, b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _response(record_id: str, uri: str | None, block: bytes | None) -> dict:
    row = {"record_id": record_id, "record_type": "response", "target_uri": uri}
    if block is None:
        return row
    payload = decode_http(block)[1]
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}


def _batches(rows: Iterator[dict], schema: pa.Schema, blob: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get(blob) or b"")
        if size > most_bytes:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    for batch in batches:
        for content in batch.column(0):
            yield from parse_records(content.as_py())


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for headers, block in _archives(batches):
            if "warc-segment-number" in headers:
                continue
            if headers["warc-type"] == "response":
                yield _response(headers["warc-record-id"], headers.get("warc-target-uri"), block)
            elif headers["warc-type"] == "revisit":
                length = decode_http(block)[0].get("content-length")
                yield {
                    "record_id": headers["warc-record-id"],
                    "record_type": "revisit",
                    "refers_to": headers.get("warc-refers-to"),
                    "target_uri": headers.get("warc-target-uri"),
                    "payload_bytes": length and int(length),
                    "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                }

    return _batches(rows(), RECORDS, "payload")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("target_uri", pa.string()), ("block", pa.binary())]
    )
    rows = (
        {
            "origin": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
            "number": int(headers["warc-segment-number"]),
            "total": int(headers["warc-segment-total-length"]) if "warc-segment-total-length" in headers else None,
            "target_uri": headers.get("warc-target-uri"),
            "block": block,
        }
        for headers, block in _archives(batches)
        if "warc-segment-number" in headers
    )
    return _batches(rows, schema, "block")


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join segments that arrive sorted by origin and number."""

    def finish(parts: list[dict]) -> dict:
        whole = b"".join(p["block"] for p in parts)
        right = [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(whole)
        return _response(parts[0]["origin"], parts[0]["target_uri"], whole if right else None)

    def rows() -> Iterator[dict]:
        parts: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if parts and parts[0]["origin"] != row["origin"]:
                    yield finish(parts)
                    parts = []
                parts.append(row)
        if parts:
            yield finish(parts)

    return _batches(rows(), RECORDS, "payload")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit in the archives of ``folder``.

    ``record_id, record_type, refers_to, target_uri, payload_bytes,
    payload_digest, payload``; a revisit has no payload of its own.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    schema = ", ".join(f"{f.name} {kinds[f.type]}" for f in RECORDS)
    segments = files.mapInArrow(_segments, SEGMENTS).repartition("origin").sortWithinPartitions("origin", "number")
    return files.mapInArrow(_whole, schema).unionByName(segments.mapInArrow(_reassemble, schema))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold."""
    folder = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)", 1).try_cast("long")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
