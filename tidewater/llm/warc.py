"""Write web pages to compressed WARC archives and read archives back in parallel.

Every record is a gzip member of its own, so an archive can be read from any member on. A reading
task gets a range of bytes: it looks for the gzip magic, accepts a candidate only if the member's
first bytes decode to a WARC header, and owns the records that start inside its range, also where
they end beyond it. Large archives are thus read by many tasks without an index.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import packed
from tidewater.session import ensure_context_checkpoint, work_path
from tidewater.sources.tables import read_table

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "path string, position long, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _record(row: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header only."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = "".join(row["target_uri"] or row["record_id"]).replace("\r", "%0D").replace("\n", "%0A")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{row['refers_to']}>"}
    block = http if revisit else http + payload
    fields["Content-Length"] = str(len(block))
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write this task's records to one archive and report it; an attempt that fails reports none."""
    store, path = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.warc.gz"
    size = records = 0
    archive = None
    for batch in batches:
        for i in range(batch.num_rows):
            row = {column: batch.column(column)[i].as_py() for column in batch.schema.names}
            if archive is None:
                archive = store.open_output_stream(f"{path}/{name}", compression=None)
            packer = zlib.compressobj(wbits=31)
            member = packer.compress(_record(row, date)) + packer.flush()
            archive.write(member)
            size += len(member)
            records += 1
    if archive is not None:
        archive.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [records]})


def write_warc(pages: DataFrame, folder: str, least_revisit: int = 1000) -> DataFrame:
    """Write one WARC record per row of `pages` to archives in `folder`.

    `pages` has record_id (an integer), target_uri and payload (binary); other columns are ignored.
    Of records with equal payloads of at least `least_revisit` bytes, the one with the largest
    record_id becomes a response and the others revisits of it. All others are responses. Null
    payloads are empty; a missing address is replaced by the record's own id; line breaks in an
    address are escaped. Rows that share a record_id are written as often as they occur, each with
    what its own payload gives, and a copy of the response's row is a response too.

    `folder` must be reachable from every executor by a path that pyarrow opens. Returns (path,
    bytes, records) of the archives. Only these count: a task that was lost may have left others.
    """
    ensure_context_checkpoint(pages.sparkSession)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    known = pages.select(
        F.col("record_id").cast("long").alias("record"), "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    repeated = (
        known.where(F.col("size") >= least_revisit).groupBy("digest", "size")
        .agg(F.max("record").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (
        known.join(repeated, ["digest", "size"], "left")
        .select(
            _urn(F.col("record")).alias("record_id"), "target_uri", "payload",
            F.when(F.col("record") != F.col("original"), _urn(F.col("original"))).alias("refers_to"),
        )
        .mapInArrow(partial(_write, folder=folder, date=date), "path string, bytes long, records long")
        .checkpoint()
    )


def _urn(record: Column) -> Column:
    return F.concat(F.lit("urn:record:"), F.coalesce(record.cast("string"), F.lit("")))


def record_number(urn: Column) -> Column:
    """The integer that `write_warc` was given for a record."""
    return F.substring_index(urn, ":", -1).try_cast("long")


class Stretches:
    """Reads a range of a file in long stretches, each of which serves many records.

    Nothing beyond the range's end is read ahead, only what its last record asks for.
    """

    def __init__(self, file: pa.NativeFile, end: int, ahead: int = 4 << 20) -> None:
        self.file, self.end, self.ahead = file, end, ahead
        self.start, self.data = 0, b""

    def read(self, position: int, size: int, least: int = 1) -> bytes:
        """Up to `size` bytes from `position` on; fewer than `least` only at the end of the file."""
        at = position - self.start
        if at < 0 or at + least > len(self.data):
            self.file.seek(position)
            self.data = self.file.read(max(size, min(self.ahead, self.end - position)))
            self.start, at = position, 0
        return self.data[at : at + size]


class Member:
    """Decodes one gzip member of a file from a position on."""

    def __init__(self, file: Stretches, position: int, step: int = 1 << 14) -> None:
        self.file, self.step = file, step
        self.inflater = zlib.decompressobj(wbits=31)
        self.read_to = position
        self.data = bytearray()

    def more(self) -> bool:
        """Decode another stretch; false at the end of the member or of the file."""
        if self.inflater.eof:
            return False
        raw = self.file.read(self.read_to, self.step)
        self.read_to += len(raw)
        self.step = min(2 * self.step, 1 << 24)
        self.data += self.inflater.decompress(raw)
        return bool(raw)

    @property
    def end(self) -> int:
        return self.read_to - len(self.inflater.unused_data)


def _open_record(file: Stretches, position: int) -> Member | None:
    """The member at `position` if it decodes and begins with a WARC header."""
    member = Member(file, position)
    try:
        while len(member.data) < 7 and member.more():
            pass
        if not member.data.startswith(b"WARC/1."):
            return None
        while member.more():
            pass
    except zlib.error:
        return None
    return member if member.inflater.eof else None


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parse(data: bytes) -> dict:
    header, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(header)
    payload = rest[: int(fields.get("content-length", 0))]
    size = len(payload)
    if payload.startswith(b"HTTP/"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", len(payload)))
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": base64.b32decode(digest).hex() if kind == "sha1" and len(digest) == 32 else None,
        "payload_bytes": size if revisit else len(payload),
        "payload": None if revisit else bytes(payload),
    }


def scan_range(file: pa.NativeFile, start: int, end: int, window: int = 1 << 20) -> Iterator[tuple[int, dict]]:
    """Position and content of every record that starts in [start, end)."""
    position, stretches, overlap = start, Stretches(file, end), len(GZIP_MAGIC) - 1
    while position < end:
        data = stretches.read(position, min(window, end - position) + overlap, len(GZIP_MAGIC))
        found = data.find(GZIP_MAGIC)
        if found < 0:
            position += max(1, len(data) - overlap)
            continue
        position += found
        member = _open_record(stretches, position)
        while member:
            yield position, _parse(member.data)
            position = member.end
            member = _open_record(stretches, position) if position < end else None
            if member is None:
                position -= 1  # not a record right here: look for the next one
        position += 1


def _read(batches: Iterator[pa.RecordBatch], flush_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    types = pa.schema([
        ("path", pa.string()), ("position", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
        ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])
    for batch in batches:
        for task in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(task["path"])
            rows, held = [], 0
            with store.open_input_file(path) as file:
                for position, record in scan_range(file, task["start"], task["end"]):
                    rows.append({"path": task["path"], "position": position, **record})
                    held += len(record["payload"] or b"")
                    if held > flush_bytes:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, types)


def read_warc(archives: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """Read the records of gzip-compressed WARC archives, given as (path, bytes).

    Returns path, position, record_type, record_id, refers_to, target_uri, payload_digest (SHA-1 as
    lower-case hex), payload_bytes (of the full payload, for revisits too) and payload (null for
    revisits). Bytes that belong to no record, such as a damaged member, are skipped.
    """
    ranges = archives.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start"))
    ranges = ranges.select("path", "start", F.least("bytes", F.col("start") + range_bytes).alias("end"))
    return ranges.repartition(packed.shuffle_width(ranges.sparkSession)).mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page, read the archives back and list what they hold of each page."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.encode(F.col("html"), "UTF-8").alias("payload")
    )
    records = read_warc(write_warc(pages, work_path(spark, "warc")))
    return records.select(
        record_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        record_number(F.col("refers_to")).alias("refers_to"),
    )
