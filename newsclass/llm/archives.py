"""Web archives: legacy ARC files converted to WARC, and WARC files read.

ARC, versions 1 and 2, has one header line and a declared length for each record. WARC names
record types, ids, digests and payloads that were stored before; the converter works these out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsclass.llm.work import written

#: Header fields of both ARC versions, for archives whose version block doesn't list them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    """One archived answer: its place among the archive's records, header fields and content."""

    number: int
    fields: dict[str, str]
    block: bytes


def opened(content: bytes) -> BinaryIO:
    """An archive file, which may be gzipped as a whole or record by record. It is unpacked while it is read."""
    return io.BufferedReader(gzip.open(io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(archive: BinaryIO) -> Iterator[ArcRecord]:
    """Records of one ARC file, without its version block.

    The version block names the fields of header lines. Fields are counted from the right, as old URLs may
    hold spaces. Reading ends at a header line without a valid length: nothing after it can be placed.
    """
    number, names = 0, ARC_FIELDS["1"]
    while raw := archive.readline():
        if not (line := raw.decode("utf-8", "replace").rstrip("\r\n")):
            continue
        version = line.startswith("filedesc:")
        parts = line.rsplit(" ", len(ARC_FIELDS["1"] if version else names) - 1)
        if not parts[-1].isdigit() or len(parts) < 2:
            return
        block = archive.read(int(parts[-1]))
        if version:
            lines = block.decode("utf-8", "replace").splitlines()
            names = lines[1].split() if len(lines) > 1 and lines[1].startswith("URL") else ARC_FIELDS.get(lines[0][:1] if lines else "1", names)
        else:
            yield ArcRecord(number, dict(zip(names, parts, strict=False)), block)
            number += 1


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Head (with its blank line) and payload of an HTTP answer; no head for other protocols."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    m = re.search(rb"\r?\n\r?\n", block)
    return (block[:m.end()], block[m.end():]) if m else (block, b"")


def warc_date(arc_date: str) -> str:
    """ISO time of an ARC date of 14 digits; shorter dates begin their period, others are the epoch."""
    digits = (arc_date + "00000101000000"[len(arc_date):])[:14]
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def record_id(path: str, record: ArcRecord) -> str:
    """An id that depends on the record's archive and place only, so a repeated task writes the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rsplit("/", 1)[-1]}#{record.number}')}>"


def warc_record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record, without the line break that ends it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {"WARC-Type": kind, **fields, "Content-Length": len(block)}.items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r"


def _converted(path: str, content: bytes, earlier: dict[int, str]) -> Iterator[bytes]:
    """WARC records of one ARC file; `earlier` has the id of the first capture for each record that repeats one."""
    yield warc_record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, path)}>", "WARC-Date": "1970-01-01T00:00:00Z",
                                   "Content-Type": "application/warc-fields"}, f"description: converted from {path.rsplit('/', 1)[-1]}\r\n".encode())
    for record in arc_records(opened(content)):
        head, payload = split_http(record.block)
        fields = {"WARC-Record-ID": record_id(path, record), "WARC-Target-URI": record.fields.get("URL", ""),
                  "WARC-Date": warc_date(record.fields.get("Archive-date", "")), "WARC-IP-Address": record.fields.get("IP-address", "0.0.0.0"),
                  "WARC-Payload-Digest": f"sha1:{digest(payload)}",
                  "Content-Type": "application/http; msgtype=response" if head else record.fields.get("Content-type", "application/octet-stream")}
        if first := earlier.get(record.number):
            yield warc_record("revisit", fields | {"WARC-Profile": REVISIT, "WARC-Refers-To": first, "WARC-Original-Payload-Length": str(len(payload))}, head)
        else:
            yield warc_record("response" if head else "resource", fields, record.block)


def write_archives(records: DataFrame, folder: str, per_file: int = 0) -> None:
    """Write each `record`, whole bytes without their last line break, to gzipped archive files in `folder`.

    Records of ARC and WARC end with a line break, so Spark's text writer makes valid archives of them, in any store that it
    knows, and replaces what a repeated task has left. `per_file` limits the records of a file."""
    (records.select(F.col("record").cast("string")).write.options(compression="gzip", maxRecordsPerFile=per_file)
     .option("zlib.compress.level", "BEST_SPEED").text(folder))


def archive_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(`path`, `content`) of the archive files of a folder, in any store that Spark reads."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")


def _by_file(schema: pa.Schema, rows_of, batch_bytes: int = 1 << 24):
    """Apply `rows_of(row of the batch)` to each file and send its rows on in small batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held, size = [], 0
                for row, n in rows_of({k: batch[k][i].as_py() for k in batch.schema.names}):
                    held.append(row)
                    size += n + 100
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)
    return run


def convert(archives: DataFrame, folder: str, order_header: str | None = None) -> None:
    """Convert ARC files (`path`, `content`) to WARC files in `folder`.

    Of records with equal payloads the one captured first is a response; the others become revisits that refer to it. At the
    same moment the smaller whole number in the HTTP header `order_header` is first, if it is given, then the archive's name and the place. Answers by
    other protocols become resources. Only digests are shuffled, not contents; each archive is one row, which must fit a
    task in its packed form. Without archives, `folder` has no records.
    """
    number = re.compile(rb"(?im)^%s: *(-?\d{1,19})\r?$" % (order_header or "").encode()) if order_header else None

    def index(row):
        for r in arc_records(opened(row["content"])):
            head, payload = split_http(r.block)
            order = number.search(head) if number else None
            yield {"path": row["path"], "number": r.number, "id": record_id(row["path"], r), "date": warc_date(r.fields.get("Archive-date", "")),
                   "order": int(order[1]) if order else None, "digest": digest(payload)}, 0

    kinds = pa.schema([("path", pa.string()), ("number", pa.int32()), ("id", pa.string()), ("date", pa.string()), ("order", pa.int64()), ("digest", pa.string())])
    records = written(archives.mapInArrow(_by_file(kinds, index), "path string, number int, id string, date string, order long, digest string"), "arc-index")
    capture = F.struct("date", F.col("order").isNull().alias("unordered"), "order", "path", "number", "id")
    first = records.groupBy("digest").agg(F.min(capture).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (records.join(first, "digest").where("id <> first.id")
                .groupBy(F.col("path").alias("archive")).agg(F.collect_list(F.struct("number", F.col("first.id").alias("id"))).alias("earlier")))

    def convert_one(row):
        for record in _converted(row["path"], row["content"], {x["number"]: x["id"] for x in row["earlier"] or ()}):
            yield {"record": record}, len(record)

    made = archives.join(written(revisits, "revisits"), F.col("path") == F.col("archive"), "left").select("path", "content", "earlier")
    write_archives(made.mapInArrow(_by_file(pa.schema([("record", pa.binary())]), convert_one), "record binary"), folder)


def warc_items(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file."""
    while line := archive.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while head := archive.readline().rstrip(b"\r\n"):
                name, _, value = head.decode("utf-8", "replace").partition(":")
                fields[name] = value.strip()
            yield fields, archive.read(int(fields["Content-Length"]))


def warc_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of WARC files (`path`, `content`), but for their own descriptions.

    Digest and length are those of the full payload, also for revisits, which don't hold it. `payload` is null for
    revisits, and for all records unless `payloads`. `http` is the head of the HTTP answer.
    """
    def rows(row):
        for fields, block in warc_items(opened(row["content"])):
            if fields["WARC-Type"] == "warcinfo":
                continue
            head, payload = split_http(block)
            revisit = fields["WARC-Type"] == "revisit"
            yield {"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"], "date": fields["WARC-Date"],
                   "refers_to": fields.get("WARC-Refers-To"), "http": head.decode("utf-8", "replace"),
                   "payload_bytes": int(fields["WARC-Original-Payload-Length"]) if revisit else len(payload),
                   "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
                   "payload": payload if payloads and not revisit else None}, len(payload) * payloads

    names = ["record_id", "record_type", "url", "date", "refers_to", "http"]
    schema = pa.schema([*((n, pa.string()) for n in names), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    return archives.mapInArrow(_by_file(schema, rows), ", ".join(f"{n} string" for n in names) + ", payload_bytes long, payload_digest string, payload binary")
