"""Legacy ARC archives converted to WARC, and WARC archives read.

An ARC archive begins with a version block, which tells how the header lines of
its records are laid out; each header line ends with the length of the record's
body.  The WARC fields that ARC lacks - record ids, dates, types and digests -
are made from the record itself, so a second conversion gives the same archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lendspark.llm.shared import BROADCAST_ROWS, stage

# fields of a header line after the URL, the length last
FIELDS = {"1": ("ip", "date", "mime", "length"),
          "2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length")}
END = b"\r\n\r\n"
#: Rows of a batch that is read from WARC files.
READ_TOGETHER = 4096


class ArcRecord(NamedTuple):
    offset: int
    url: str
    ip: str
    date: str
    mime: str
    body: bytes
    problem: str | None


def arc_records(data: bytes) -> Iterator[ArcRecord]:
    """The records of an archive after its version block.

    URLs may hold spaces.  A body shorter than declared is kept and marked
    `truncated`.  From a header line that can't be read on, the rest of the
    archive is one record marked `unreadable`.
    """
    fields, at = FIELDS["1"], 0
    while True:
        while data[at:at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(data):
            return
        stop = data.find(b"\n", at)
        parts = data[at:stop].decode("utf-8", "replace").strip().rsplit(" ", len(fields)) if stop > 0 else []
        first = at == 0 and data.startswith(b"filedesc:")
        if first:
            parts = data[at:stop].decode("utf-8", "replace").split()
        if len(parts) < 2 or not re.fullmatch("[0-9]+", parts[-1]) or not first and len(parts) != len(fields) + 1:
            yield ArcRecord(at, "", "", "", "", data[at:], "unreadable")
            return
        end = stop + 1 + int(parts[-1])
        body = data[stop + 1:end]
        if first:
            fields = FIELDS.get(body[:1].decode("ascii", "replace"), fields)
        else:
            named = dict(zip(fields, parts[1:]))
            yield ArcRecord(at, parts[0], named["ip"], named["date"], named["mime"], body,
                            "truncated" if end > len(data) else None)
        at = end


def sha1(data: bytes) -> str:
    """SHA-1 in base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def payload_of(block: bytes) -> bytes:
    """What follows the HTTP header; the whole block if there is none."""
    head, gap, payload = block.partition(END) if block.startswith(b"HTTP/") else (b"", b"", block)
    return payload if gap or not head else b""


def record_id(archive_no: int, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'arc:{archive_no}:{offset}')}>"


def warc_date(date: str) -> str:
    """A 14-digit ARC date, or the leading part of one, in ISO form."""
    full = date if re.fullmatch("[0-9]{4,14}", date) else ""
    full += "19700101000000"[len(full):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def warc_record(archive_no: int, r: ArcRecord, original: tuple[int, int] | None) -> bytes:
    """The WARC record of an ARC record; of a repeated payload only the HTTP header is kept."""
    payload = payload_of(r.body)
    http = r.body.startswith(b"HTTP/")
    block = r.body[:len(r.body) - len(payload)] if original else r.body
    fields = {
        "WARC-Type": "revisit" if original else "response" if http else "resource",
        "WARC-Record-ID": record_id(archive_no, r.offset),
        "WARC-Date": warc_date(r.date),
        "WARC-Target-URI": r.url or None,
        "WARC-IP-Address": r.ip if re.fullmatch(r"[0-9a-fA-F.:]+", r.ip) and r.ip != "0.0.0.0" else None,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "WARC-Truncated": "unspecified" if r.problem else None,
        "Content-Type": "application/http;msgtype=response" if http else r.mime or "application/octet-stream",
        "ARC-Source": f"{archive_no}:{r.offset}",
        "ARC-Payload-Length": str(len(payload)),
    }
    if original:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": record_id(*original), "ARC-Refers-To": f"{original[0]}:{original[1]}"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def convert_archives(archives: DataFrame, path: str, least_bytes: int = 0, run_bytes: int = 1 << 24,
                     runs_per_file: int = 4) -> None:
    """Write the records of ARC archives (`archive_no`, `content`) as WARC files to a new folder.

    Of records with equal payloads of `least_bytes` or more, the first by
    archive and place is written whole and the others refer to it.  Archive
    numbers are unique.  Records are written in runs that end with the record
    that brings them to `run_bytes`; a gzip-compressed file holds
    `runs_per_file` runs at most, so its size is bounded whatever the records
    are.  Null and empty archives give no records.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(no, r.offset, hashlib.sha1(payload).digest())
                    for no, data in zip(batch.column("archive_no").to_pylist(), batch.column("content").to_pylist())
                    for r in arc_records(data or b"") if len(payload := payload_of(r.body)) >= least_bytes]
            yield pa.RecordBatch.from_pylist([dict(zip(("archive_no", "place", "digest"), r)) for r in rows],
                                             pa.schema([("archive_no", pa.int64()), ("place", pa.int64()),
                                                        ("digest", pa.binary())]))

    archives = archives.select(F.col("archive_no").cast("long"), "content")
    seen = stage(archives.mapInArrow(digests, "archive_no bigint, place bigint, digest binary"), "payload-digests")
    firsts = (seen.groupBy("digest").agg(F.min(F.struct("archive_no", "place")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    repeats = stage(seen.join(firsts, "digest").where(F.struct("archive_no", "place") != F.col("first"))
                    .groupBy("archive_no").agg(F.collect_list(F.struct("place", "first")).alias("repeats")), "repeats")
    if (repeats.agg(F.sum(F.size("repeats"))).first()[0] or 0) <= BROADCAST_ROWS:
        repeats = F.broadcast(repeats)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def run() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([END.join(held)], pa.binary())], ["run"])

        for batch in batches:
            for no, data, known in zip(*(batch.column(c) for c in ("archive_no", "content", "repeats"))):
                no = no.as_py()
                first = {x["place"]: (x["first"]["archive_no"], x["first"]["place"]) for x in known.as_py() or ()}
                for r in arc_records(data.as_py() or b""):
                    held.append(warc_record(no, r, first.get(r.offset)))
                    size += len(held[-1])
                    if size >= run_bytes:
                        yield run()
                        held, size = [], 0
        if held:
            yield run()

    # every record is followed by two line ends; after the last of a run the text writer adds them
    (archives.join(repeats, "archive_no", "left").select("archive_no", "content", "repeats")
     .mapInArrow(records, "run binary").select(F.col("run").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", runs_per_file).text(path))


def warc_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record, read one at a time by the declared lengths."""
    while line := archive.readline():
        if line.strip():  # the version; blank lines stand between records
            fields = {}
            while line := archive.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name] = value.strip()
            yield fields, archive.read(int(fields["Content-Length"]))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files in a folder, with its `payload` if asked for.

    Length and digest are those of the whole payload: taken from the bytes
    read, or for a revisit from its fields.  `archive_no` and `refers_to_no`
    name the ARC archives of a record and of the one that it repeats.
    """
    schema = ("record_id string, record_type string, url string, archive_no bigint, refers_to_no bigint, "
              "payload_bytes bigint, payload_digest string, payload binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        rows, size = [], 0

        def read() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              [part.split()[0] for part in schema.split(", ")])

        for batch in batches:
            for content in batch.column("content"):
                for fields, block in warc_records(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                    whole = fields["WARC-Type"] != "revisit"
                    payload = payload_of(block) if whole else None
                    source, first = fields.get("ARC-Source", ":"), fields.get("ARC-Refers-To", ":")
                    rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"),
                                 int(source.split(":")[0] or -1), int(first.split(":")[0]) if first != ":" else None,
                                 len(payload) if whole else int(fields["ARC-Payload-Length"]),
                                 sha1(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 payload if payloads else None))
                    size += len(payload or b"") if payloads else 0
                    if len(rows) == READ_TOGETHER or size >= 1 << 24:
                        yield read()
                        rows, size = [], 0
        if rows:
            yield read()

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)
