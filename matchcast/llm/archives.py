"""Convert legacy ARC web archives to WARC.

An ARC file opens with a version block, whose version decides how the header
line of every record reads; a record's body is as long as its header declares.
The WARC records get what ARC lacks: identifiers, types, timestamps in ISO form
and digests. Repeated payloads become revisits of their earliest capture.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line, by version of the file.
FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
#: Smaller payloads are stored each time.
LEAST_REVISIT = 100
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = ("file string, place bigint, url string, ip string, date string, content_type string, "
            "head binary, payload binary, payload_digest string")
RECORDS = "type string, record_id string, headers map<string,string>, http map<string,string>, payload binary"


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its closing blank line, and the payload."""
    if block.startswith(b"HTTP/"):
        head, blank, payload = block.partition(b"\r\n\r\n")
        if blank:
            return head + blank, payload
    return b"", block


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(place, header fields, body) of every capture of an ARC file.

    The version block itself is no capture. An unknown version, a header line
    with missing fields or a body shorter than declared raises ValueError.
    """
    at, fields = 0, None
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):  # between records
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].rstrip(b"\r")
        if fields is None:
            length = int(line.rsplit(b" ", 1)[-1])
            version = content[end + 1:end + 2]
            if not line.startswith(b"filedesc://") or version not in FIELDS:
                raise ValueError(f"no ARC version block: {line[:80]!r}")
            fields = FIELDS[version]
            at = end + 1 + length
            continue
        # A content type may hold spaces; the fields around it never do.
        parts = line.split(b" ")
        extra = len(parts) - len(fields)
        if extra < 0 or end < 0:
            raise ValueError(f"ARC header line at {at} lacks fields: {line[:80]!r}")
        parts[3:4 + extra] = [b" ".join(parts[3:4 + extra])]
        header = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts)))
        body = content[end + 1:end + 1 + int(header["length"])]
        if len(body) < int(header["length"]):
            raise ValueError(f"ARC record at {at} is cut short")
        yield at, header, body
        at = end + 1 + len(body)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture of the ARC files in a folder, compressed or not."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for place, header, body in arc_records(unpacked(packed.as_buffer().to_pybytes())):
                    head, payload = split_http(body)
                    rows.append({k: header[k] for k in ("url", "ip", "date", "content_type")} | {
                        "file": file, "place": place, "head": head, "payload": payload,
                        "payload_digest": hashlib.sha256(payload).hexdigest()})
                    size += len(body)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, CAPTURE_SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, CAPTURE_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(parse, CAPTURES)


CAPTURE_SCHEMA = pa.schema([
    (name, {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
    for name, kind in (field.split() for field in CAPTURES.split(", "))])


def record_id(file: str, place: int) -> str:
    """The same identifier each time a capture is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{place}')}>"


def iso_date(date: str) -> str:
    """An ARC timestamp of 14 digits, or of 12 or 8 in old files, in ISO form."""
    digits = (date + "000000")[:14] if re.fullmatch(r"\d{8}|\d{12}|\d{14}", date) else "19700101000000"
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def warc_record(capture: dict) -> bytes:
    """One WARC record without the two line ends that close it."""
    first = capture["first"]
    revisit = first is not None and (first["file"], first["place"]) != (capture["file"], capture["place"])
    http = bool(capture["head"])
    block = capture["head"] + (b"" if revisit else capture["payload"])
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response' if http else 'resource'}",
             f"WARC-Record-ID: {record_id(capture['file'], capture['place'])}", f"WARC-Date: {iso_date(capture['date'])}",
             f"WARC-Target-URI: {capture['url']}", f"WARC-IP-Address: {capture['ip']}",
             f"Content-Type: {'application/http; msgtype=response' if http else capture['content_type']}",
             f"WARC-Payload-Digest: sha256:{capture['payload_digest']}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if revisit:
        lines += [f"WARC-Profile: {IDENTICAL_PAYLOAD}", f"WARC-Refers-To: {record_id(first['file'], first['place'])}",
                  f"WARC-Refers-To-Target-URI: {first['url']}", f"WARC-Refers-To-Date: {iso_date(first['date'])}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def convert_arc(spark: SparkSession, source: str, target: str) -> None:
    """Write the captures of the ARC files in `source` as WARC files to the new folder `target`.

    Captures with equal payloads of 100 bytes or more become one response, the
    earliest by date (then by URL, file and place), and revisits of it. An empty
    archive gives files without records.
    """
    captures = read_arc(spark, source)
    large = F.length("payload") >= LEAST_REVISIT
    repeated = (captures.where(large).groupBy("payload_digest")
                .agg(F.min(F.struct("date", "url", "file", "place")).alias("first"), F.count("*").alias("times"))
                .where("times > 1").select("payload_digest", "first"))
    key = F.when(large, F.col("payload_digest"))  # nulls meet nothing

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc_record(c) for c in batch.to_pylist()], pa.binary())], names=["value"])

    joined = captures.withColumn("key", key).join(repeated.withColumnRenamed("payload_digest", "key"), "key", "left").drop("key")
    # Two line ends close a record, which is all the text format adds.
    (joined.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record; names of headers in small letters."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        headers = _fields(content[at:end])
        start = end + 4
        at = start + int(headers["content-length"])
        if content[at:at + 4] != b"\r\n\r\n":
            raise ValueError(f"WARC record {headers.get('warc-record-id')} does not end as declared")
        yield headers, content[start:at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: `type`, `record_id`, its `headers`, those of HTTP, and the payload."""
    names = ["type", "record_id", "headers", "http", "payload"]
    fields = pa.map_(pa.string(), pa.string())
    schema = pa.schema(list(zip(names, (pa.string(), pa.string(), fields, fields, pa.binary()))))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            for packed in batch.column(0):
                rows, size = [], 0
                for headers, block in warc_records(unpacked(packed.as_buffer().to_pybytes())):
                    head, payload = split_http(block)
                    rows.append((headers["warc-type"], headers["warc-record-id"], list(headers.items()),
                                 list(_fields(head).items()), payload))
                    size += len(block)
                    if size > 1 << 22:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, RECORDS)
