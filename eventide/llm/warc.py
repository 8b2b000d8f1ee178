"""Write WARC archives from a table, and read archives back, damaged ones too.

Archives are files of gzip members, one for each record. The reader checks every
record. After a failed check it looks for the next valid member or version line,
whichever comes first, goes on from there, and reports the bytes between as a gap.
Plain archives and members of several records are read too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.batches import stored

#: Size from which a task starts the next archive, and that of one read.
ARCHIVE_BYTES = 256_000_000
READ_BYTES = 1 << 20

#: Bytes unpacked at once; what such a piece holds before damage is lost with it.
UNPACKED_BYTES = 1 << 12
MAX_TASKS = 100_000

_DATE = "2026-01-01T00:00:00Z"
_MAGIC = b"\x1f\x8b"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MARK = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_MARK_BYTES, _VERSION_BYTES = 7, 10
_END = b"\r\n\r\n"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    record_id: str, url: str | None, payload: bytes, refers_to: str | None
) -> bytes:
    """An HTTP response; one that ``refers_to`` an equal one has no payload of its own."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{record_id}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        safe = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)
        lines.insert(3, f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        lines.insert(3, f"WARC-Refers-To: <urn:record:{refers_to}>")
        lines.insert(3, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                        "identical-payload-digest")
    return "\r\n".join(lines).encode() + _END + block + _END


def parse_record(raw: bytes) -> tuple[dict, int]:
    """The first record of ``raw`` and its length; ValueError if a check fails."""
    if not _VERSION.match(raw):
        raise ValueError("no version line")
    head, mark, _ = raw.partition(_END)
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    if not mark or not length.isascii() or not length.isdigit():
        raise ValueError("no complete header")
    start = len(head) + len(_END)
    end = start + int(length)
    if raw[end : end + len(_END)] != _END:
        raise ValueError("no end of record where its length puts it")
    block = raw[start:end]
    digest = fields.get("warc-block-digest")
    if digest and digest.startswith("sha1:") and digest[5:] != payload_digest(block):
        raise ValueError("the block has another digest")
    http, _, payload = block.partition(_END)
    size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    plain_id = lambda value: re.sub(r"^<(?:urn:record:)?|>$", "", value) if value else None
    return {
        "record_id": plain_id(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "refers_to": plain_id(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(size[1]) if size else len(payload),
        "payload_digest": (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
        "payload": payload if fields.get("warc-type") != "revisit" else None,
    }, end + len(_END)


class _Source:
    """A buffer over a file that can look ahead without an end in sight."""

    def __init__(self, file) -> None:
        self.file, self.held, self.at = file, b"", 0

    def more(self) -> bool:
        got = self.file.read(READ_BYTES)
        self.held += got
        return bool(got)

    def skip(self, n: int) -> None:
        self.held, self.at = self.held[n:], self.at + n

    def skip_to_mark(self) -> None:
        """Go to where the next record may start after this place, or to the end."""
        self.skip(1)
        while not (found := _MARK.search(self.held)):
            self.skip(max(0, len(self.held) - _MARK_BYTES + 1))
            if not self.more():
                self.skip(len(self.held))
                return
        self.skip(found.start())


class _Unpacked:
    """The content of the gzip member at a source's start, as a file."""

    def __init__(self, source: _Source) -> None:
        self.source, self.unpack, self.fed, self.error = source, zlib.decompressobj(31), 0, ""

    def read(self, n: int) -> bytes:
        parts, size = [], 0
        while size < n and not self.unpack.eof and not self.error:
            if self.fed == len(self.source.held) and not self.source.more():
                self.error = "the member has no end"
                break
            piece = self.source.held[self.fed : self.fed + UNPACKED_BYTES]
            try:
                parts.append(self.unpack.decompress(piece))
            except zlib.error as error:
                self.error = f"the member is damaged: {error}"
                break
            self.fed += len(piece) - len(self.unpack.unused_data)
            size += len(parts[-1])
        if self.error and not size:
            raise ValueError(self.error)
        return b"".join(parts)


def _member(source: _Source) -> Iterator[dict]:
    """The records in the gzip member at the source's start, which is moved past them.

    A record counts once the member has ended soundly, or goes on after it.
    """
    start, content = source.at, _Unpacked(source)
    inner, record, failed, several = _Source(content), None, "", False
    while inner.held or inner.more():
        if record:
            yield record | {"offset": start, "length": None}
            record, several = None, True
            source.skip(content.fed)
            content.fed = 0
        try:
            found, length = _plain(inner)
        except ValueError as error:
            failed = failed or str(error)
            inner.skip_to_mark()
            continue
        if failed:
            yield {"offset": start, "length": None, "reason": failed}
            failed, several = "", True
        record = found
        inner.skip(length)
    if not record and not several:
        raise ValueError(failed or "the member holds no record")
    length = None if several else content.fed
    source.skip(content.fed)
    if record:
        yield record | {"offset": start, "length": length}
    if failed:
        yield {"offset": start, "length": None, "reason": failed}


def _plain(source: _Source) -> tuple[dict, int]:
    """The record at the source's start and its length."""
    while True:
        try:
            return parse_record(source.held)
        except ValueError:
            if len(source.held) >= _VERSION_BYTES and not _VERSION.match(source.held):
                raise
            end = source.held.find(_END)
            announced = re.search(
                rb"(?i)\r\ncontent-length:\s*(\d{1,15})\r\n", source.held[: end + 2]
            ) if end >= 0 else None
            whole = end >= 0 and (
                not announced or len(source.held) >= end + int(announced[1]) + 2 * len(_END)
            )
            next_one = _VERSION.search(source.held, 1)
            if whole or next_one and end < 0 or not source.more():
                raise


def _single(source: _Source) -> Iterator[dict]:
    """The plain record at the source's start, which is moved past it."""
    record, length = _plain(source)
    start = source.at
    source.skip(length)
    yield record | {"offset": start, "length": length}


def read_records(file) -> Iterator[dict]:
    """Every sound record of an archive, and a gap for each run of bytes without one.

    Records have ``offset`` and ``length`` in the file. A gap has these, the
    ``reason`` of the first failed check, and no other field. Where a gzip member holds
    several records, they and gaps between them have its offset and no length.
    """
    source = _Source(file)
    gap: tuple[int, str] | None = None
    while source.held or source.more():
        while len(source.held) < _VERSION_BYTES and source.more():
            pass
        try:
            for record in _member(source) if source.held[:2] == _MAGIC else _single(source):
                if gap:
                    yield {"offset": gap[0], "length": record["offset"] - gap[0], "reason": gap[1]}
                    gap = None
                yield record
        except ValueError as error:
            gap = gap or (source.at, str(error))
            source.skip_to_mark()
    if gap:
        yield {"offset": gap[0], "length": source.at - gap[0], "reason": gap[1]}


def write_archives(
    records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write (record_id, url, payload, refers_to) into archives under ``folder``.

    Returns the list of archives (path, n_records), which is to be written
    before it is used: a task that runs twice leaves files of other names, and only
    those of the attempt that counts are listed. ``folder`` must be one that all
    executors share.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size, n = store.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                pack = zlib.compressobj(4, wbits=31)
                raw = format_record(**row)
                member = pack.compress(raw) + pack.flush()
                out.write(member)
                size, n = size + len(member), n + 1
                if size >= archive_bytes:
                    out.close()
                    done, out = [*done, (f"{folder}/{name}", n)], None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", n))
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "n_records": n} for path, n in done],
            pa.schema([("path", pa.string()), ("n_records", pa.int64())]),
        )

    fields = records.select("record_id", "url", "payload", "refers_to")
    return fields.mapInArrow(run, "path string, n_records bigint")


RECORD_FIELDS = (
    "path string, offset bigint, length bigint, reason string, record_id string, "
    "record_type string, refers_to string, url string, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records and gaps of the archives listed in column ``path``.

    Gaps have a ``reason`` and no record fields. One archive is read by one task, in
    pieces, with one record in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_FIELDS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for record in read_records(file):
                    if not payloads:
                        record.pop("payload", None)
                    rows.append(record | {"path": path})
                    size += len(record.get("payload") or b"")
                    if len(rows) == 1_000 or size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = min(max(1, archives.count()), MAX_TASKS)
    return archives.select("path").repartition(tasks, "path").mapInArrow(run, RECORD_FIELDS)


def first_of_equal(pages: DataFrame, page_id: str, payload: str) -> DataFrame:
    """Add ``first_id``: the smallest id among pages of an equal payload.

    Null where no other page has the payload. Payloads are compared by their SHA-256.
    The list of shared ones is stored first: Spark then knows its size, and can split
    the join where very many pages are equal.
    """
    digest = F.sha2(F.col(payload), 256)
    shared = (
        pages.select(digest.alias("sha"), F.col(page_id).alias("id"))
        .groupBy("sha")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("sha").alias("_sha"), "first_id")
    )
    keyed = pages.drop("first_id").withColumn("_sha", digest)
    return keyed.join(stored(shared, "payloads"), "_sha", "left").drop("_sha")
