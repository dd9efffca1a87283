"""Conversion of legacy ARC archives to WARC.

An ARC archive begins with a record that names its version and the fields of all later
header lines; each record is such a line and as many bytes as it declares.  Every record
becomes a WARC record with what the old format lacks: an identifier, a timestamp in ISO
form, a type, and digests of its block and payload.

Payloads of at least ``revisit_from`` bytes that occur more than once are stored once: the
record with the greatest ``order`` keeps it, the others become revisits that refer to it.

Archives come as (path, content) rows, as Spark's ``binaryFile`` source gives them, plain or
gzipped.  The WARC files are written by the tasks to a folder that all of them share, under
names of their own; a table of contents lists only what finished tasks wrote, so a task that
ran twice does no harm.

Defined results: an archive without records gives none, and neither does a null or empty
content.  An empty payload is a response of 0 bytes.  Records repeated exactly are all kept.
A record that declares more bytes than there are is an error that names the archive.
Archive paths must be unique.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored
from clickflow.session import scratch_path, shuffle_partitions

#: Fields of a header line by archive version, for archives that don't list them.
FIELDS = {"1": "URL IP-address Archive-date Content-type Archive-length",
          "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}



@dataclass
class ArcRecord:
    offset: int
    uri: str
    address: str
    date: str
    content_type: str
    block: bytes

    @property
    def is_http(self) -> bool:
        return self.block.startswith(b"HTTP/")

    @property
    def payload_start(self) -> int:
        """Where the payload begins: after the HTTP header if there is one."""
        end = self.block.find(b"\r\n\r\n") if self.is_http else -4
        return end + 4 if end != -1 else len(self.block)


def iso_date(digits: str) -> str:
    """An archive date of 4 to 14 digits as an ISO timestamp; missing parts are the earliest possible."""
    full = digits + "00000101000000"[len(digits):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def read_arc(content: bytes | None, name: str = "archive") -> Iterator[ArcRecord]:
    """The records of an archive after its first, which describes the archive."""
    if not content:
        return
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    fields, at = None, 0
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end != -1 else len(data)].decode("utf-8", "replace").rstrip("\r")
        parts = line.rsplit(" ", len(fields) - 1) if fields else line.split(" ")
        if end == -1 or (fields and len(parts) != len(fields)) or not parts[-1].isdigit():
            raise ValueError(f"{name}: no record header at byte {at}: {line[:100]!r}")
        start, at_record = end + 1, at
        at = start + int(parts[-1])
        if at > len(data):
            raise ValueError(f"{name}: the record at byte {at_record} is cut short")
        if not fields:
            about = data[start:at].decode("utf-8", "replace").splitlines()
            version = about[0].split(" ")[0] if about else "1"
            fields = (about[1] if len(about) > 1 and about[1].startswith("URL ") else FIELDS[version]).split(" ")
            continue
        named = dict(zip(fields, parts))
        yield ArcRecord(at_record, named["URL"], named["IP-address"], iso_date(named["Archive-date"]), named["Content-type"], data[start:at])


def record_id(path: str, offset: int) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}"


def sha1_label(data: bytes) -> str:
    """A digest in the form that WARC uses."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(record: ArcRecord, own_id: str, original: dict | None) -> bytes:
    """One WARC record; with ``original`` (id, uri, date) a revisit without its payload."""
    kind = "revisit" if original else "response" if record.is_http else "resource"
    block = record.block[:record.payload_start] if original else record.block
    head = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{own_id}>", "WARC-Date": record.date, "WARC-Target-URI": record.uri,
        "WARC-IP-Address": record.address, "Content-Type": "application/http; msgtype=response" if record.is_http else record.content_type,
        "WARC-Block-Digest": sha1_label(block), "WARC-Payload-Digest": sha1_label(record.block[record.payload_start:])}
    if original:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{original['id']}>",
                 "WARC-Refers-To-Target-URI": original["uri"], "WARC-Refers-To-Date": original["date"]}
    head["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_warc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an unpacked WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:60]!r}")
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            head[name] = value.strip()
        block = stream.read(int(head["Content-Length"]))
        if len(block) < int(head["Content-Length"]):
            raise ValueError(f"{head.get('WARC-Record-ID')} is cut short")
        yield head, block


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _order_of(header: bytes, field: bytes) -> int | None:
    found = re.search(rb"\r\n" + re.escape(field) + rb": *(-?[0-9]+)", header, re.I)
    return int(found[1]) if found else None


def _contents(order_field: bytes, revisit_from: int):
    """What decides on revisits: record, order and digest of each payload that is long enough."""
    def run(batches):
        for batch in batches:
            rows = []
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                for r in read_arc(content, path):
                    if len(r.block) - r.payload_start >= revisit_from:
                        rows.append((path, r.offset, _order_of(r.block[:r.payload_start], order_field), r.uri, r.date, hashlib.sha1(r.block[r.payload_start:]).digest()))
            names = ["path", "offset", "order", "uri", "date", "digest"]
            types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
    return run


def _convert(folder: str):
    def run(batches):
        system, root = _open_folder(folder)
        system.create_dir(root, recursive=True)
        for batch in batches:
            for path, content, revisits in zip(*(c.to_pylist() for c in batch.columns)):
                originals = {r["offset"]: {"id": record_id(r["path"], r["at"]), "uri": r["uri"], "date": r["date"]} for r in revisits or ()}
                name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                with system.open_output_stream(f"{root}/{name}", compression=None) as out:
                    for r in read_arc(content, path):
                        out.write(gzip.compress(warc_record(r, record_id(path, r.offset), originals.get(r.offset)), 1))
                        count += 1
                yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], ["file", "records"])
    return run


def convert_archives(archives: DataFrame, folder: str, order_field: str = "X-Crawl-Number", revisit_from: int = 1000) -> DataFrame:
    """Write ``archives`` (path, content) as WARC files below ``folder``; returns (file, records) of each file.

    ``order_field`` names the HTTP header whose number decides which of equal payloads is kept.
    """
    archives = archives.select("path", "content")
    contents = stored(archives.mapInArrow(_contents(order_field.encode(), revisit_from),
                                          "path string, offset long, order long, uri string, date string, digest binary"), "arc-contents")
    first = (contents.groupBy("digest").agg(F.count("*").alias("n"), F.max(F.struct("order", "path", "offset", "uri", "date")).alias("kept"))
             .where("n > 1").drop("n"))
    revisits = (contents.join(first, "digest").where(~((F.col("path") == F.col("kept.path")) & (F.col("offset") == F.col("kept.offset"))))
                .groupBy("path").agg(F.collect_list(F.struct("offset", "kept.path", F.col("kept.offset").alias("at"), "kept.uri", "kept.date")).alias("revisits")))
    return stored(archives.join(revisits, "path", "left").mapInArrow(_convert(folder), "file string, records long"), "warc-files")


def _read_files(batches):
    for batch in batches:
        for file in batch.column(0).to_pylist():
            system, path = _open_folder(file)
            rows = []
            with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for head, block in read_warc(stream):
                    start = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
                    rows.append((head["WARC-Record-ID"].strip("<>"), head["WARC-Type"], head["WARC-Target-URI"], head["WARC-Date"],
                                 block[:start].decode("utf-8", "replace"), None if head["WARC-Type"] == "revisit" else len(block) - start,
                                 base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), head.get("WARC-Refers-To", "").strip("<>") or None))
            names = ["record_id", "record_type", "uri", "date", "http_header", "payload_bytes", "payload_digest", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64() if n == "payload_bytes" else pa.string()) for i, n in enumerate(names)], names)


def read_archives(files: DataFrame) -> DataFrame:
    """The records of WARC files (file): id, type, uri, date, HTTP header, and size and digest of the payload.

    A revisit has no payload of its own, so its size is null.
    """
    spread = files.select("file").repartition(shuffle_partitions(files.sparkSession), "file")
    return spread.mapInArrow(_read_files, "record_id string, record_type string, uri string, date string, http_header string, "
                                          "payload_bytes long, payload_digest string, refers_to string")


def converted_records(archives: DataFrame, order_field: str = "X-Crawl-Number", revisit_from: int = 1000) -> DataFrame:
    """Convert ``archives`` and read them back: per record its order number, and for a revisit that of its original."""
    folder = scratch_path(archives.sparkSession, "warc")
    records = stored(read_archives(convert_archives(archives, folder, order_field, revisit_from)), "warc-records")
    number = F.regexp_extract("http_header", rf"(?i)\r\n{order_field}: *(-?[0-9]+)", 1)
    numbered = records.withColumn("number", F.when(number != "", number.cast("long")))
    originals = (numbered.join(numbered.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct(), "record_id")
                 .select(F.col("record_id").alias("refers_to"), F.col("number").alias("original"), F.col("payload_bytes").alias("original_bytes")))
    return (numbered.join(originals, "refers_to", "left")
            .select("number", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("original").alias("refers_to")))
