"""Converts legacy ARC web archives to WARC and reads WARC archives back.

An ARC file opens with a version block that names the fields of all later
header lines: version 1 has five, version 2 ten. Each record's declared length
says where its content ends, so content may hold anything. The converter gives
each record what WARC asks for and ARC lacks: an identifier, an ISO timestamp,
a type and a payload digest. A payload that an earlier record already holds is
stored once; the others become revisit records that refer to it.

Archives are written by Spark's text writer with raw bytes and the WARC record
end as line separator, so they can live in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
BATCH_BYTES = 1 << 23
ARC_COLUMNS = "record_id string, order_key long, uri string, ip string, date string, mime string, http binary, payload binary, payload_digest string, payload_bytes long"
WARC_COLUMNS = "record_id string, record_type string, uri string, date string, refers_to string, http binary, payload binary, payload_digest string"


def _inflate(data: bytes) -> bytes:
    """The content of a file that may be compressed, as one stream or one per record."""
    return gzip.GzipFile(fileobj=io.BytesIO(data)).read() if data[:2] == b"\x1f\x8b" else data


def read_arc(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content of every record after the version block; an empty file has none."""
    if not data:
        return
    end = data.index(b"\n")
    length = int(data[:end].rsplit(b" ", 1)[1])
    version = data[end + 1 : end + 1 + length].decode("latin-1").split("\n")
    fields = version[1].split(" ")
    at = end + 1 + length
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.index(b"\n", at)
        values = data[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)  # only the address may hold blanks
        header = dict(zip(fields, values, strict=True))
        length = int(header["Archive-length"])
        if end + 1 + length > len(data):
            raise ValueError(f"the record at byte {at} is cut off")
        yield at, header, data[end + 1 : end + 1 + length]
        at = end + 1 + length


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += len(RECORD_END)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP status line and headers with the blank line, and the body; no headers if there is no HTTP message."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: end.end()], block[end.end() :]) if end else (b"", block)


def http_number(http: bytes, name: str | None) -> int | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(-?\d+)[ \t]*\r?$", http) if name else None
    return int(found[1]) if found else None


def _batches(rows: Iterator[tuple], columns: str, size_of: int) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def arc_records(spark: SparkSession, folder: str, order_header: str | None = None) -> DataFrame:
    """All records of the ARC files in a folder, with the identifiers, digests and split contents WARC needs.

    ``order_header`` names an HTTP header with a number that orders equal payloads.
    """

    def parse(batches):
        def rows():
            for batch in batches:
                for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                    name = path.rsplit("/", 1)[-1]
                    for at, header, block in read_arc(_inflate(content.as_py())):
                        http, payload = split_http(block)
                        identifier = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{at}"))
                        d = header["Archive-date"].ljust(14, "0")
                        date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                        digest = hashlib.sha256(payload).hexdigest()
                        yield (identifier, http_number(http, order_header), header["URL"], header["IP-address"], date, header["Content-type"], http, payload, digest, len(payload))

        yield from _batches(rows(), ARC_COLUMNS, 7)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(parse, ARC_COLUMNS)


def _warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, order_header: str | None = None, least_bytes: int = 100) -> None:
    """Write every ARC record as a WARC record to a new folder of gzip archives.

    Of equal payloads of at least ``least_bytes`` bytes, the first by order
    number, then by identifier, is kept; the others become revisits of it.
    """
    records = arc_records(spark, arc_folder, order_header)
    known = records.where(F.col("payload_bytes") >= least_bytes).select("record_id", "order_key", "payload_digest", "uri", "date")
    order = F.struct(F.coalesce("order_key", F.lit((1 << 63) - 1)).alias("k"), "record_id", "uri", "date")
    first = known.groupBy("payload_digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = known.join(first, "payload_digest").where("record_id != first.record_id").select("record_id", "first")

    def build(batches):
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                original = r["first"]
                kind = "revisit" if original else "response" if r["http"] else "resource"
                headers = {
                    "WARC-Type": kind,
                    "WARC-Record-ID": f"<urn:uuid:{r['record_id']}>",
                    "WARC-Date": r["date"],
                    "WARC-Target-URI": r["uri"],
                    "WARC-IP-Address": r["ip"] if r["ip"] != "0.0.0.0" else None,
                    "WARC-Payload-Digest": f"sha256:{r['payload_digest']}",
                    "Content-Type": "application/http;msgtype=response" if r["http"] else r["mime"],
                }
                if original:
                    headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:uuid:{original['record_id']}>", "WARC-Refers-To-Target-URI": original["uri"], "WARC-Refers-To-Date": original["date"]}
                out.append(_warc_record(headers, r["http"] + (b"" if original else r["payload"])))
            yield pa.RecordBatch.from_pydict({"record": pa.array(out, pa.binary())})

    records.join(again, "record_id", "left").mapInArrow(build, "record binary").select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_folder)


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in a folder. The digest is taken from the payload, for revisits from the header."""
    bare = re.compile(r"^<urn:uuid:(.*)>$")

    def parse(batches):
        def rows():
            for batch in batches:
                for content in batch.column("content"):
                    for headers, block in read_warc(_inflate(content.as_py())):
                        http, payload = split_http(block)
                        revisit = headers["warc-type"] == "revisit"
                        digest = headers["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
                        identifier, original = (bare.sub(r"\1", headers[n]) if n in headers else None for n in ("warc-record-id", "warc-refers-to"))
                        yield identifier, headers["warc-type"], headers.get("warc-target-uri"), headers["warc-date"], original, http, None if revisit else payload, digest

        yield from _batches(rows(), WARC_COLUMNS, 6)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, WARC_COLUMNS)
