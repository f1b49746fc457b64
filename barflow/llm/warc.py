"""Web archives: writing WARC files with revisit records for repeated payloads,
and reading them back even where they are damaged.

Every record is a gzip member of its own.  The reader checks each member and
the record inside; after a failed check it searches for the next valid member
or version line, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import materialize

#: Records in one archive file at most.
FILE_RECORDS = 20_000
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_MEMBER = b"\x1f\x8b\x08"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for URLs
_EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00" + b"\x00" * 8


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'page:{page_id}')}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, original: int | None,
                 date: str = "1970-01-01T00:00:00Z") -> bytes:
    """An uncompressed record: a response with its payload, or a revisit that
    names the page ``original`` and carries headers only."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    head += f"Content-Length: {len(payload)}\r\n\r\n".encode()
    block = head if original is not None else head + payload
    clean = re.sub(r"[\r\n]+", " ", url or "")
    fields = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", clean),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Page-ID", "" if page_id is None else page_id)]
    if original is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(original)),
                   ("Refers-To-Page-ID", original)]
    fields.append(("Content-Length", len(block)))
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def compress_record(record: bytes, level: int = 6) -> bytes:
    """A gzip member whose last byte is zero, which a line-based writer can add.

    That byte is the top of the length, zero below 16 MiB; longer records are
    followed by an empty member.
    """
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, min_payload: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    Null html is an empty payload.  Of the rows with equal payloads of at least
    ``min_payload`` bytes the one with the largest page_id is written as
    response, the others as revisits of it; copies of that very row, and rows
    without a page_id, are responses too.  Files are gzip members end to end,
    one file or more per partition.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"payload_key": F.sha2("html", 256), "size": F.octet_length("html")})
    last = (rows.where(F.col("size") >= min_payload).groupBy("payload_key")
            .agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
            .where("n > 1").select("payload_key", "last"))
    # written first: adaptive execution can split the partition of a payload that very many
    # pages share only if the other side is not grouped in the same stage
    last = materialize(last, "repeated-payloads")
    joined = rows.join(last, "payload_key", "left").select("page_id", "url", "html", "last")

    def run(batches):
        for batch in batches:
            out = []
            for page_id, url, html, last_id in zip(*(c.to_pylist() for c in batch.columns)):
                original = last_id if page_id is not None and page_id != last_id else None
                out.append(compress_record(build_record(page_id, url, html.encode(), original))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    records = joined.mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", FILE_RECORDS).text(
        path, lineSep="\x00")


@dataclass
class Salvage:
    """What one archive holds: records as (headers, block), and the byte ranges
    that no valid record covers, each with the reason."""

    records: list[tuple[dict[str, str], bytes]] = field(default_factory=list)
    gaps: list[tuple[int, int, str]] = field(default_factory=list)


def _parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int] | None:
    """The record at ``at`` and where it ends, or None if a check fails."""
    if not _VERSION_LINE.match(data, at):
        return None
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return None
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    start, end = head_end + 4, head_end + 4 + int(length)
    block = data[start:end]
    if len(block) != int(length) or data[end:end + 4] != b"\r\n\r\n":
        return None
    want = headers.get("warc-block-digest")
    if want and want != f"sha1:{digest(block)}":
        return None
    return headers, block, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and where it ends, if it is whole."""
    unpacker = zlib.decompressobj(31)
    view, content, size = memoryview(data), [], 1 << 12
    # the unpacker copies what it is given beyond the member, so it gets a little at a time
    while at < len(data) and not unpacker.eof:
        try:
            content.append(unpacker.decompress(view[at:at + size]))
        except zlib.error:
            return None
        at = min(at + size, len(data))
        size = min(2 * size, 1 << 20)
    return (b"".join(content), at - len(unpacker.unused_data)) if unpacker.eof else None


def _next_start(data: bytes, at: int) -> int:
    found = [i for i in (data.find(_MEMBER, at), data.find(b"WARC/", at)) if i >= 0]
    return min(found, default=len(data))


def salvage(data: bytes) -> Salvage:
    """Read an archive of gzip members, plain records or both."""
    out, at, gap, reason = Salvage(), 0, None, ""

    def close(end: int) -> None:
        nonlocal gap
        if gap is not None:
            out.gaps.append((gap, end, reason))
            gap = None

    while at < len(data):
        end, found, why = at, [], "no member or version line"
        if data.startswith(_MEMBER, at):
            why = "damaged member"
            if (member := _member(data, at)) is not None:
                content, end = member
                inside = 0
                while inside < len(content) and (record := _parse(content, inside)):
                    found.append(record[:2])
                    inside = record[2]
                if inside < len(content):
                    end, why = at, "damaged record in member"
        elif (record := _parse(data, at)) is not None:
            found, end = [record[:2]], record[2]
        elif data.startswith(b"WARC/", at):
            why = "damaged record"
        if end > at:
            close(at)
            out.records += found
            at = end
            continue
        out.records += found
        if gap is None:
            gap, reason = at, why
        at = _next_start(data, at + 1)
    close(len(data))
    return out


READ_FIELDS = ("file string, entry string, page_id bigint, url string, record_type string, payload binary, "
               "payload_digest string, payload_bytes bigint, refers_to bigint, gap_start bigint, gap_end bigint, "
               "reason string")
_READ_TYPES = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string(), pa.int64(),
               pa.int64(), pa.int64(), pa.int64(), pa.string()]


def _number(text: str | None) -> int | None:
    return int(text) if text and text.lstrip("-").isdigit() else None


def _row(headers: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    kind = headers.get("warc-type")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    full = kind != "revisit"
    return (_number(headers.get("page-id")), headers.get("warc-target-uri"), kind, payload if full else None,
            digest(payload) if full else stated, len(payload) if full else int(size[1]) if size else None,
            _number(headers.get("refers-to-page-id")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path`` (``entry`` is ``record``) and
    every byte range that had to be skipped (``gap``, with start, end and reason).

    A file is read whole by one task, so archives should stay well below the
    memory of a task; the writer puts at most ``FILE_RECORDS`` records into one.
    """
    names = [part.split()[0] for part in READ_FIELDS.split(", ")]

    def emit(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _READ_TYPES)], names=names)

    def run(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = salvage(content.as_py())
                rows = [(name, "record", *_row(h, b), None, None, None) for h, b in found.records]
                rows += [(name, "gap", *[None] * 7, *gap) for gap in found.gaps]
                for i in range(0, len(rows), 500):
                    yield emit(rows[i:i + 500])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, READ_FIELDS)
