"""Write pages as WARC archives and read archives back, past damaged records."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode, b64encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.work import stored, table
from ledgerline.session import new_work_folder

VERSION = re.compile(rb"(?m)^WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
DIGESTS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}
SMALLEST_REVISIT = 100
RECORDS_PER_FILE = 5000
PIECE = 1 << 16
RECORD = (
    "file string, start bigint, end bigint, status string, page_id bigint, uri string, record_type string, "
    "refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
)


def _record(date: str) -> Column:
    """The text of one WARC record, without the two line ends that close it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    revisit = ~F.col("first_id").eqNullSafe(F.col("page_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("payload_bytes")),
        F.lit("\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(revisit, line("WARC-Refers-To", page(F.col("first_id")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record, closed by two line ends, as a gzip member without its last byte, which is always zero.

    A member ends with its content's length, lowest byte first. From 16 MB on the last byte may
    differ from zero, so an empty member follows.
    """
    for batch in batches:
        packed = []
        for record in batch.column("value"):
            member = gzip.compress(record.as_py().encode() + b"\r\n\r\n", 6, mtime=0)
            packed.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])


def _name_as_gzip(spark: SparkSession, folder: str) -> None:
    """Give the text files just written to a new folder the ending of what they hold."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    for found in files.listStatus(path(folder)):
        name = found.getPath().getName()
        if name.endswith(".txt") and not files.rename(found.getPath(), path(folder, name.removesuffix("txt") + "warc.gz")):
            raise OSError(f"could not rename {name} in {folder}")


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) into gzipped archives.

    A page whose payload of 100 or more bytes equals that of a page with a smaller id becomes a
    revisit of the one with the smallest id. A null html is an empty payload; a null url gives a
    record without a target address, a null page_id one without a number. The writer ends each record with the two line ends that
    the format asks for, and makes it a gzip member of its own, so damage to one leaves the others.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id",
        "url",
        "html",
        F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
    )
    repeated = (
        pages.where(F.col("payload_bytes") >= SMALLEST_REVISIT)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    repeated = stored(spark, repeated, "repeated-payloads")
    known = pages.join(repeated, F.col("payload_digest") == F.col("digest"), "left")
    known = known.withColumn("first_id", F.coalesce("first_id", "page_id"))
    # The text writer copies bytes as they are; its line end supplies the zero that closes each member.
    packed = known.select(_record(date).alias("value")).mapInArrow(_members, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).option("compression", "none").text(folder)
    _name_as_gzip(spark, folder)


def _headers(raw: bytes) -> dict[bytes, bytes]:
    lines = (line.partition(b":") for line in raw.split(b"\r\n") if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _number(value: bytes | None) -> int | None:
    found = re.search(rb"-?\d+", value or b"")
    return int(found[0]) if found else None


def _is_http(head: dict[bytes, bytes], opening: bytes) -> bool:
    """Whether a record's block is an HTTP message, by its content type or, without one, by its first bytes."""
    return head.get(b"content-type", opening).lower().startswith((b"application/http", b"http/"))


def _agrees(digest: str, *contents: bytes) -> bool:
    """Whether a labelled digest fits one of the contents; a missing or unknown one fits all."""
    name, _, value = digest.partition(":")
    name, value = name.strip().lower().replace("-", ""), value.strip().rstrip("=")
    if name not in DIGESTS or not value:
        return True
    for content in contents:
        found = hashlib.new(name, content).digest()
        encoded = b32encode(found).decode().rstrip("="), b64encode(found).decode().rstrip("=")
        if value.lower() == found.hex() or value.upper() == encoded[0] or value == encoded[1]:
            return True
    return False


def _unchunked(body: bytes) -> bytes:
    """An HTTP body sent in chunks, put together; whatever follows a malformed chunk is left out."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
        if length == 0:
            break
    return b"".join(parts)


def parse_record(data: bytes, at: int) -> tuple[int, dict] | None:
    """The record that starts at ``at`` with the position after it, or None if any check fails."""
    first = VERSION.match(data, at)
    end = data.find(b"\r\n\r\n", at) if first else -1
    if end < 0:
        return None
    head = _headers(data[first.end() : end])
    length = head.get(b"content-length", b"")
    if not length.isdigit():
        return None
    body, stop = end + 4, end + 4 + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        return None
    kind = head.get(b"warc-type", b"").decode("utf-8", "replace")
    if not kind or b"warc-record-id" not in head:
        return None
    http_end = data.find(b"\r\n\r\n", body, stop) if _is_http(head, data[body : body + 5]) else -1
    http = _headers(data[body:http_end]) if http_end >= 0 else {}
    payload = data[http_end + 4 : stop] if http_end >= 0 else data[body:stop]
    label = lambda name: head.get(name, b"").decode("ascii", "replace")
    digest = label(b"warc-payload-digest")
    # The payload digest of a revisit, or of one segment of a record, is about bytes stored elsewhere.
    if kind not in ("revisit", "continuation") and b"warc-segment-number" not in head:
        chunked = b"chunked" in http.get(b"transfer-encoding", b"").lower()
        if not _agrees(digest, payload, *([_unchunked(payload)] if chunked else [])):
            return None
    if not _agrees(label(b"warc-block-digest"), data[body:stop]):
        return None
    return stop + 4, {
        "page_id": _number(head.get(b"warc-record-id")),
        "uri": head.get(b"warc-target-uri", b"").decode("utf-8", "replace") or None,
        "record_type": kind,
        "refers_to": _number(head.get(b"warc-refers-to")),
        "payload_digest": digest.removeprefix("sha256:") or None,
        "payload_bytes": _number(http.get(b"content-length")) if kind == "revisit" else len(payload),
        "payload": None if kind == "revisit" else payload,
    }


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """Records of an uncompressed archive as (start, end, fields), and gaps as (start, end, None).

    When the checks of a record fail, reading resumes at the next version line whose record
    passes them; the bytes between form a gap.
    """
    at, bad = 0, None
    while at < len(data):
        got = parse_record(data, at)
        if got:
            if bad is not None:
                yield bad, at, None
                bad = None
            yield at, got[0], got[1]
            at = got[0]
        else:
            bad = at if bad is None else bad
            later = VERSION.search(data, at + 1)
            at = later.start() if later else len(data)
    if bad is not None:
        yield bad, at, None


def _up_to_damage(data: bytes, start: int, piece: int) -> Iterator[bytes]:
    """What the damaged piece of a gzip member still gives, read byte by byte after the pieces before it."""
    reader = zlib.decompressobj(31)
    for at in range(start, piece, PIECE):
        reader.decompress(data[at : at + PIECE])
    try:
        for at in range(piece, min(piece + PIECE, len(data))):
            yield reader.decompress(data[at : at + 1])
    except zlib.error:
        return


def inflate(data: bytes) -> Iterator[tuple[int, int, bytes | None]]:
    """Gzip members as (start, end, content); a damaged one gives what it held up to the damage.

    After damage, reading resumes at the next member that opens properly; the compressed bytes
    between are a gap with no content.
    """
    at = 0
    while at < len(data):
        start, reader, parts = at, zlib.decompressobj(31), []
        try:
            for piece in range(at, len(data), PIECE):
                parts.append(reader.decompress(data[piece : piece + PIECE]))
                if reader.eof:
                    at = min(piece + PIECE, len(data)) - len(reader.unused_data)
                    break
        except zlib.error:
            parts.extend(_up_to_damage(data, start, piece))
        if reader.eof or any(parts):
            yield start, at if reader.eof else len(data), b"".join(parts)
        if not reader.eof:
            later = data.find(MEMBER, start + 1)
            at = later if later >= 0 else len(data)
            yield start, at, None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "uri", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(
        [("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("status", pa.string())]
        + list(zip(names, types, strict=True))
    )
    for batch in batches:
        for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            data = content.as_py()
            members = inflate(data) if data[:2] == MEMBER[:2] else [(0, len(data), data)]
            rows, held = [], 0
            for begin, stop, text in members:
                found = [(begin, stop, None)] if text is None else salvage(text)
                for start, end, fields in found:
                    status = "record" if fields else "damaged member" if text is None else "gap"
                    rows.append({"file": file, "start": start, "end": end, "status": status, **(fields or {})})
                    held += len((fields or {}).get("payload") or b"")
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and every damaged stretch of the archives in a folder, plain or gzipped.

    ``status`` is ``record`` for a sound record and ``gap`` for bytes between sound records that
    pass no check; both give ``start`` and ``end`` in the uncompressed member. ``damaged member``
    gives the compressed bytes of a gzip member that broke off, whose sound records are kept.

    Digests are checked by the algorithm they name; a record without one, or with an unknown one,
    is sound if its length and structure are. All types but revisits give their payload: the
    body of an HTTP message, else the whole block. ``payload_digest`` is the digest as recorded,
    without the label if that is ``sha256``.

    One task reads one file at a time, so a file must fit a task's memory.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read, RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then describe each record as read back from the archives."""
    archives = new_work_folder(spark, "archives")
    write_archives(spark, table(spark, folder, "pages"), archives)
    return (
        read_archives(spark, archives)
        .where("status = 'record'")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
