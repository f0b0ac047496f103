"""WARC archives: written with revisit records, read with salvage.

Writing: a page whose payload is stored already becomes a short revisit record that refers to the
response with the payload. Each record is a gzip member of its own, so a reader can start at any.

Reading: the version line, lengths and digests of every record are checked. After a failed
check, the reader looks for the next gzip member or version line that starts a valid record,
goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm import files
from lakemarts.session import join_path, materialize, work_dir

RESPONSE, REVISIT = "response", "revisit"
VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An archive is closed and another begun after about so many bytes.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
MEMBER = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
VERSION_START = re.compile(rb"WARC/1\.")
# So many bytes of a gzip member are inflated at once; the smaller number is for damaged ones.
STEP, SMALL_STEP = 1 << 14, 1 << 8


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One record with its headers: a response, or a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        ("WARC-Type", REVISIT if refers_to else RESPONSE),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        headers.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{refers_to}>")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class Damaged(Exception):
    """What is at a place in an archive isn't a whole record."""


@dataclass(frozen=True)
class Record:
    """A valid record; ``payload`` is what follows the HTTP headers."""

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int


@dataclass(frozen=True)
class Gap:
    """Bytes of an archive that hold no valid record."""

    start: int
    end: int
    problem: str


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _checked(data: bytes, start: int, end: int) -> Record:
    """The record that ``data`` is, without the empty lines after it."""
    head, blank, block = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not re.fullmatch(rb"WARC/1\.\d", version) or not blank:
        raise Damaged("no version line")
    headers = _headers(lines)
    if headers.get("content-length") != str(len(block)):
        raise Damaged("wrong length")
    names = [line.partition(b":")[0].strip().lower() for line in lines.split(b"\r\n") if b":" in line]
    if any(names.count(n) != 1 for n in (b"warc-record-id", b"warc-type", b"content-length")) or len(names) <= lines.count(b"\r\n"):
        raise Damaged("broken headers")  # after a cut, they can run into those of the next record
    stated = headers.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated != f"sha1:{digest(block)}":
        raise Damaged("wrong block digest")
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if headers.get("warc-type") == REVISIT:
            full = _headers(http).get("content-length", "0")
            size = int(full) if full.isdecimal() else 0
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == RESPONSE and stated.startswith("sha1:") and stated != f"sha1:{digest(payload)}":
        raise Damaged("wrong payload digest")
    return Record(start, end, headers, payload, size)


def _inflated(file, start: int, step: int) -> Iterator[tuple[bytes, int]]:
    """The gzip member at ``start`` in pieces, each with the place in ``file`` where its source ends."""
    inflate, at = zlib.decompressobj(wbits=31), start
    while chunk := file.read_at(CHUNK if at > start else 1 << 14, at):
        for begin in range(0, len(chunk), step):
            source = chunk[begin : begin + step]
            try:
                piece = inflate.decompress(source)
            except zlib.error as error:
                raise Damaged("broken gzip member") from error
            yield piece, at + begin + len(source) - len(inflate.unused_data)
            if inflate.eof:
                return
        at += len(chunk)
    raise Damaged("cut off")


class _Member:
    """What a gzip member holds, as a file that is read forwards.

    A first pass finds ``end`` and size, and the ``problem`` if only a part can be inflated. Only
    what is read and not yet forgotten is in memory, so all of an archive may be one member.
    """

    def __init__(self, file, start: int):
        self.problem = self._measure(file, start, STEP)
        if self.problem:  # what was inflated together with the damage is lost, so take little at a time
            self._measure(file, start, SMALL_STEP)
        if self._size > len(self._held):
            self._held = bytearray()
            self._pieces = _inflated(file, start, SMALL_STEP if self.problem else STEP)
        self._forgotten = 0

    def _measure(self, file, start: int, step: int) -> str | None:
        self._size, self._held, self.end = 0, bytearray(), start
        try:
            for piece, self.end in _inflated(file, start, step):
                if self._size < CHUNK:
                    self._held += piece
                self._size += len(piece)
        except Damaged as error:
            return str(error)
        return None

    def size(self) -> int:
        return self._size

    def forget(self, before: int) -> None:
        """Free what lies before a place; it can't be read again."""
        del self._held[: before - self._forgotten]
        self._forgotten = before

    def read_at(self, count: int, at: int) -> bytes:
        end = min(at + count, self._size)
        while self._forgotten + len(self._held) < end:
            self._held += next(self._pieces)[0]
        return bytes(self._held[at - self._forgotten : end - self._forgotten])


def _head_at(file, start: int) -> bytes:
    """Version line, headers and the empty line after them, of any length."""
    head = b""
    while True:
        chunk = file.read_at(max(1 << 14, len(head)), start + len(head))
        searched = max(len(head) - 3, 0)
        head += chunk
        end = head.find(b"\r\n\r\n", searched)
        if end >= 0:
            return head[: end + 4]
        if not chunk or any(b":" not in line for line in head.split(b"\r\n")[1:-1]):
            raise Damaged("no end of headers")


def _record_at(file, start: int) -> Record:
    """The uncompressed record at ``start``."""
    if file.read_at(7, start) != b"WARC/1.":
        raise Damaged("no record starts here")
    head = _head_at(file, start)
    length = _headers(head).get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or start + len(head) + int(length) + 4 > file.size():
        raise Damaged("wrong length")
    rest = file.read_at(int(length) + 4, start + len(head))
    if not rest.endswith(b"\r\n\r\n"):
        raise Damaged("no end of record")
    return _checked(head + rest[:-4], start, start + len(head) + len(rest))


def _next_start(file, at: int, start: re.Pattern[bytes]) -> int:
    """The next place from ``at`` on that looks like the start of a record; else the end."""
    while chunk := file.read_at(CHUNK, at):
        if found := start.search(chunk):
            return at + found.start()
        if len(chunk) < 7:
            break
        at += len(chunk) - 6  # a start may lie across two chunks
    return file.size()


def _try_record(file, at: int) -> Record | Damaged:
    try:
        return _record_at(file, at)
    except Damaged as error:
        return error


def _read_member(member: _Member) -> Iterator[Record | Damaged]:
    """The valid records of a member, and what is wrong where there is none."""
    at = 0
    while at < member.size():
        member.forget(at)
        found = _try_record(member, at)
        yield found
        at = found.end if isinstance(found, Record) else _next_start(member, at + 1, VERSION_START)


def read_archive(file) -> Iterator[Record | Gap]:
    """All valid records of an archive in order, and the gaps between them.

    A gzip member may hold any number of records, and all of them have its place. If a part of it
    is damaged, the other records come first, and then a gap that begins where the member does.
    """
    at, size, lost, problem = 0, file.size(), None, ""
    while at < size:
        member = _Member(file, at) if file.read_at(len(MEMBER), at) == MEMBER else None
        wrong, end = (member.problem, member.end) if member else (None, at)
        for found in _read_member(member) if member else [_try_record(file, at)]:
            if isinstance(found, Damaged):
                wrong = wrong or str(found)
                continue
            if lost is not None:
                yield Gap(lost, at, problem)
                lost = None
            yield replace(found, start=at, end=end) if member else found
            end = end if member else found.end
        if wrong and lost is None:
            lost, problem = at, wrong
        astray = member.problem if member else wrong
        at = _next_start(file, at + 1, START) if astray else end
    if lost is not None:
        yield Gap(lost, size, problem)


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``record_id, url, payload, refers_to`` rows as archives; returns their ``path``.

    Each task writes files of its own, named anew on every attempt. Only files of finished
    tasks are in the result, so what a lost executor leaves behind is never read.
    """

    def write(batches):
        file = path = None
        written = 0
        for batch in batches:
            for row in zip(*(batch[name] for name in ("record_id", "url", "payload", "refers_to"))):
                record_id, url, payload, refers_to = (value.as_py() for value in row)
                if file is None:
                    path, written = join_path(folder, f"{uuid.uuid4().hex}.warc.gz"), 0
                    file = files.create(path)
                member = gzip.compress(record(record_id, url, payload or b"", date, refers_to), 3, mtime=0)
                file.write(member)
                written += len(member)
                if written >= ARCHIVE_BYTES:
                    file.close()
                    file = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    needed = records.select("record_id", "url", "payload", "refers_to")
    return materialize(needed.mapInArrow(write, "path string"))


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records and gaps of the archives at ``path``.

    Records have ``record_id, record_type, url, refers_to, payload_digest, payload_bytes`` and,
    on demand, ``payload``. Gaps have a ``problem`` instead. All have ``path, start, end``.
    Digest and size are those of the full payload, also for revisits, which don't store it.
    """
    schema = pa.schema(
        [("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string())]
        + [(name, pa.string()) for name in ("record_id", "record_type", "url", "refers_to", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def row(path: str, found: Record | Gap) -> dict:
        if isinstance(found, Gap):
            return {"path": path, "start": found.start, "end": found.end, "problem": found.problem}
        headers = found.headers
        return {
            "path": path,
            "start": found.start,
            "end": found.end,
            "record_id": headers["warc-record-id"].strip("<>"),
            "record_type": headers["warc-type"],
            "url": headers.get("warc-target-uri"),
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": found.payload_bytes,
            "payload": found.payload if with_payload else None,
        }

    def read(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, held = [], 0
                with files.open_at_random(path) as file:
                    for found in read_archive(file):
                        rows.append(row(path, found))
                        held += 1000 + len(rows[-1].get("payload") or b"")
                        if held > 32 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return paths.select("path").mapInArrow(read, ", ".join(f"{f.name} {names[f.type]}" for f in schema))


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``record_id, url, payload, refers_to`` for ``pages`` (``page_id, url, html``).

    Of pages with equal payloads of ``min_bytes`` or more, the one with the largest id is the
    response, and the others refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    stored = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    first = stored.where(F.length("payload") >= min_bytes).groupBy("sha1").agg(F.max("page_id").alias("response"))
    refers = F.when(F.col("page_id") != F.col("response"), F.concat(F.lit("urn:page:"), "response"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    return stored.join(first, "sha1", "left").select(name.alias("record_id"), "url", "payload", refers.alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in ``folder`` and read the archives back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each row.
    Null html is an empty payload, and a null url is left out of the headers. A page without an
    id is a response of its own; repeated rows are stored once each. Other columns have no
    influence, and an empty table gives an empty result. Gaps would show as rows of type ``gap``.
    """
    back = read_archives(write_archives(with_revisits(pages, min_bytes), folder), with_payload=False)

    def page(name: str):
        return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return back.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.coalesce("record_type", F.lit("gap")).alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder and read back."""
    pages = spark.read.parquet(join_path(root, "pages.parquet"))
    return archive_pages(pages, work_dir(spark, "warc"))
