"""Conversion of legacy ARC archives into WARC.

An ARC file opens with a version block that says which fields its record
lines have: version 1 gives URL, IP address, date, type and length, version 2
adds a result code, checksum, location, offset and file name before the
length. Each record becomes a WARC record with the identifiers, timestamps,
types and digests that WARC asks for. Records that repeat a payload become
revisits of the latest capture that has it.

Archives are read and written by Spark, so any storage it reaches will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.session import write_table

LINE_FIELDS = {1: 5, 2: 10}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 1 << 23
FEW_ORIGINALS = 1 << 16

ARC_SCHEMA = (
    "record_id string, uri string, ip string, date string, mime string, is_http boolean, truncated boolean, "
    "head binary, payload binary, payload_digest string, payload_bytes long"
)
WARC_SCHEMA = (
    "record_id string, type string, uri string, date string, refers_to string, payload_sha1 string, "
    "http_head string, payload binary"
)


def _opened(content: bytes) -> io.BufferedIOBase:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def _payload_start(block: bytes) -> int:
    """Where the payload of an HTTP response starts; 0 if ``block`` has no complete HTTP head."""
    if not block.startswith(b"HTTP/"):
        return 0
    ends = [m.end() for m in [re.search(rb"\r?\n\r?\n", block)] if m]
    return ends[0] if ends else 0


def _iso_date(digits: str) -> str | None:
    """A 14-digit ARC date, or the 12 digits of older files, as a WARC date."""
    try:
        return datetime.strptime(digits.ljust(14, "0")[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def parse_arc(content: bytes, name: str = "") -> Iterator[dict]:
    """The records of one ARC file, its version block left out.

    A line that is no record line, as after a wrong length, starts a record
    of its own that lasts up to the next record line, so no bytes get lost.
    """
    stream = _opened(content)
    fields = LINE_FIELDS[1]
    at, stray = 0, []

    def record(uri: str, ip: str, date: str | None, mime: str, block: bytes, truncated: bool) -> dict:
        start = _payload_start(block)
        payload = block[start:]
        digest = hashlib.sha1(payload)
        own = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {date} {digest.hexdigest()} {name} {at}")
        return {
            "record_id": f"<urn:uuid:{own}>", "uri": uri, "ip": ip, "date": date or "1970-01-01T00:00:00Z", "mime": mime, "is_http": start > 0, "truncated": truncated,
            "head": block[:start], "payload": payload, "payload_digest": "sha1:" + base64.b32encode(digest.digest()).decode(), "payload_bytes": len(payload),
        }

    def strays() -> Iterator[dict]:
        if stray:
            yield record(f"urn:arc:{name}:{at}", "0.0.0.0", None, "application/octet-stream", b"".join(stray), True)
            stray.clear()

    while line := stream.readline():
        parts = line.decode("utf-8", "surrogateescape").rstrip("\r\n").split(" ")
        if not stray and parts == [""]:
            at += len(line)
            continue
        if len(parts) < 5 or not parts[-1].isascii() or not parts[-1].isdigit() or not (parts[0].startswith("filedesc:") or len(parts) >= fields and _iso_date(parts[-fields + 2])):
            stray.append(line)
            continue
        yield from strays()
        length = int(parts[-1])
        block = stream.read(length)
        if parts[0].startswith("filedesc:"):
            version = re.match(rb"\s*(\d+)", block)
            fields = LINE_FIELDS.get(int(version[1]) if version else 1, LINE_FIELDS[2])
        else:
            # Unescaped spaces belong to the URL, the first field.
            uri = " ".join(parts[: len(parts) - fields + 1]).encode("utf-8", "surrogateescape").decode("utf-8", "replace")
            ip, date, mime = parts[-fields + 1 : -fields + 4]
            yield record(uri, ip, _iso_date(date), mime, block, len(block) < length)
        at += len(line) + len(block)
    yield from strays()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of at most about ``BATCH_BYTES`` of payload."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    kinds = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((name.as_py(), content.as_py()) for batch in batches for name, content in zip(*batch.columns))
        return _batches((row for name, content in files for row in parse(content, name)), kinds)

    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1), "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of the ARC files at ``path``, gzipped or not; a file must fit in a task's memory."""
    return _read(spark, path, parse_arc, ARC_SCHEMA)


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record without the two line ends that close it; null fields are left out."""
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', v)}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _as_warc(row: dict) -> bytes:
    revisit = row["original_id"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if row["is_http"] else "resource",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["uri"],
        "WARC-IP-Address": None if row["ip"] == "0.0.0.0" else row["ip"],
        "WARC-Payload-Digest": row["payload_digest"],
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Truncated": "unspecified" if row["truncated"] else None,
        "Content-Type": "application/http; msgtype=response" if row["is_http"] else row["mime"],
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": row["original_id"], "WARC-Refers-To-Target-URI": row["original_uri"], "WARC-Refers-To-Date": row["original_date"]}
    return warc_record(fields, block)


def convert_arc(spark: SparkSession, source: str, target: str, revisit_bytes: int = 1000) -> None:
    """Write the records of the ARC files at ``source`` as gzipped WARC files into the new folder ``target``.

    HTTP records become ``response`` and others ``resource``. Of records with
    equal payloads of at least ``revisit_bytes`` bytes, the latest by date
    (then by URL and identifier) keeps its payload and the others become
    ``revisit``. Every file starts with a ``warcinfo`` record.
    """
    records = read_arc(spark, source)
    latest = F.max(F.struct("date", "uri", "record_id"))
    slim = records.where((F.col("payload_bytes") >= revisit_bytes) & F.col("is_http")).select("payload_digest", "date", "uri", "record_id")
    repeated = slim.groupBy("payload_digest").agg(latest.alias("original"), F.count("*").alias("copies")).where("copies > 1")
    originals = write_table(repeated.select("payload_digest", F.col("original.record_id").alias("original_id"), F.col("original.uri").alias("original_uri"), F.col("original.date").alias("original_date")), "warc-originals")
    if originals.count() <= FEW_ORIGINALS:
        originals = F.broadcast(originals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": datetime.now().strftime("%Y-%m-%dT%H:%M:%SZ"), "Content-Type": "application/warc-fields"}
        held, size = [warc_record(info, b"format: WARC File Format 1.1\r\nconformsTo: http://iipc.github.io/warc-specifications/specifications/warc-format/warc-1.1/\r\n")], 0
        for batch in batches:
            names = batch.schema.names
            for row in zip(*batch.columns):
                held.append(_as_warc({k: v.as_py() for k, v in zip(names, row)}))
                size += len(held[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])
                    held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])

    other = ~F.col("record_id").eqNullSafe(F.col("original_id")) & (F.col("payload_bytes") >= revisit_bytes) & F.col("is_http")
    joined = records.join(originals, "payload_digest", "left")
    for name in ("original_uri", "original_date", "original_id"):
        joined = joined.withColumn(name, F.when(other, F.col(name)))
    # The writer puts the line separator after every record, which closes it.
    lines = joined.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(target)


def _sha1_hex(digest: str | None) -> str | None:
    """The digest of a WARC field in hex, if it is a SHA-1 in base 32."""
    kind, _, value = (digest or "").partition(":")
    return base64.b32decode(value).hex() if kind.lower() == "sha1" else None


def parse_warc(content: bytes, name: str = "") -> Iterator[dict]:
    """The records of one WARC file, ``warcinfo`` left out."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if fields["warc-type"] == "warcinfo":
            continue
        start = _payload_start(block)
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"], "type": fields["warc-type"], "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"), "payload_sha1": _sha1_hex(fields.get("warc-payload-digest")),
            "http_head": block[: start or len(block) * revisit].decode("utf-8", "replace"), "payload": None if revisit else block[start:],
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of the WARC files at ``path``; revisits have a null payload."""
    return _read(spark, path, parse_warc, WARC_SCHEMA)
