"""WARC archives: write pages with revisit records, read archives and salvage broken ones.

Archives are sets of .warc.gz files with one gzip member per record.  A record whose
payload an earlier page already has is stored as a revisit of that page's response.
The reader checks every record.  Where a check fails it looks for the next version line,
or the next gzip member if the packed bytes are damaged, goes on from there and reports
what it left out.  What a damaged member holds before the damage is read as well.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import scratch_path
from plinth.sources.tables import read_table

# Shorter payloads are stored again rather than as a revisit.
LEAST_REVISITED = 100
CHUNK = 1 << 20
PIECE = 1 << 16
# Longer contents of a gzip member are unpacked to a temporary file.
MOST_IN_MEMORY = 64 * CHUNK
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"

RECORD_SCHEMA = ("path string, offset long, length long, record_type string, record_id string, refers_to string, "
                 "url string, payload_digest string, payload_length long, payload binary, problem string")
_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (x.split() for x in RECORD_SCHEMA.split(", "))])


def format_record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    block = HTTP + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, ident: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive every row of ``pages`` in ``folder`` and return the paths written.

    Of rows with equal payloads of at least LEAST_REVISITED bytes, the one with the
    smallest id is a response and the others revisit it.  A null html is an empty
    payload.  Rows without an id are always responses.  Every task attempt writes a
    file of its own, and only those of successful attempts are in the returned table,
    so lost executors leave no half-written file in the result.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(ident).alias("page"), F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    facts = (pages.select(F.col(ident).alias("page"), F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"))
             .filter((F.col("size") >= LEAST_REVISITED) & F.col("page").isNotNull()))
    firsts = facts.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    told = (rows.join(firsts, "digest", "left")
            .select(F.col("page").cast("string").alias("page"), "url", "payload", "digest",
                    F.when(F.col("page") != F.col("first"), F.col("first").cast("string")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid4().hex}.warc.gz"
        count = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page, address, body, digest, first in zip(*(batch.column(i) for i in range(5)), strict=True):
                    record = format_record(page.as_py() or "", address.as_py(), body.as_py(), digest.as_py(), first.as_py())
                    out.write(gzip.compress(record, 5, mtime=0))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])

    return told.mapInArrow(write, "path string, records long").checkpoint()


@dataclass
class Window:
    """Bytes of a seekable file from ``start`` on, read as they are needed."""

    file: pa.NativeFile | BinaryIO
    start: int
    data: bytes = b""

    def need(self, size: int) -> bytes:
        while len(self.data) < size:
            self.file.seek(self.start + len(self.data))
            more = self.file.read(max(CHUNK, size - len(self.data)))
            if not more:
                break
            self.data += more
        return self.data


def _parse(record: bytes) -> tuple[dict, int]:
    """The fields and size of the record at the start of ``record``; ValueError if it is broken."""
    end = record.find(b"\r\n\r\n")
    if not record.startswith(VERSION) or end < 0:
        raise ValueError("no record head")
    head = dict(re.findall(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", record[:end].decode("utf-8", "replace"), re.M))
    head = {k.lower(): v for k, v in head.items()}
    if not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    size = end + 4 + int(head["content-length"])
    if record[size:size + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = record[end + 4:size]
    is_http = head.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha256:") or None
    own = hashlib.sha256(payload).hexdigest()
    checked = kind != "revisit" and digest is not None and len(digest) == 64
    if checked and digest != own:
        raise ValueError("wrong payload digest")
    bare = {k: v.strip("<>").removeprefix("urn:page:") for k, v in head.items() if k in ("warc-record-id", "warc-refers-to")}
    return {"checked": checked, "record_type": kind, "record_id": bare.get("warc-record-id"), "refers_to": bare.get("warc-refers-to"), "url": head.get("warc-target-uri"),
            "payload_digest": digest if kind == "revisit" else own, "payload": None if kind == "revisit" else payload,
            "payload_length": int(head.get("warc-payload-length", 0)) if kind == "revisit" else len(payload)}, size + 4


def _member(file: pa.NativeFile, at: int, content: BinaryIO) -> tuple[int, str]:
    """Unpack the gzip member at ``at`` into ``content``; returns its packed size and what is wrong with it, if anything.

    Of a damaged member everything before the damage is unpacked.
    """
    file.seek(at)
    unpack, fed = zlib.decompressobj(31), 0
    while not unpack.eof:
        piece = file.read(PIECE)
        if not piece:
            return fed, "cut off"
        before = unpack.copy()
        try:
            content.write(unpack.decompress(piece))
        except zlib.error as error:
            for i in range(len(piece)):  # a failing call gives nothing, so the damage is approached by single bytes
                try:
                    content.write(before.decompress(piece[i:i + 1]))
                except zlib.error:
                    return fed + i, str(error)
        fed += len(piece)
    return fed - len(unpack.unused_data), ""


def _packed_size(file: pa.NativeFile, at: int, size: int) -> int:
    """How many bytes of the gzip member at ``at`` surely belong to the first ``size`` bytes of its content."""
    file.seek(at)
    unpack, fed = zlib.decompressobj(31), 0
    size -= 1  # with the last byte, the end of the member might be checked as well
    while size > 0:
        piece = unpack.unconsumed_tail or file.read(PIECE)
        made = unpack.decompress(piece, size)
        if not piece and not made:
            break
        size -= len(made)
        fed += len(piece) - len(unpack.unconsumed_tail)
    return max(fed - 4, 1)  # up to four bytes are read ahead


def _records(content: BinaryIO, wrong: str) -> Iterator[tuple[int, dict | str]]:
    """The sound records of an unpacked member, each with its end, and a problem for every gap, with its start.

    If something is ``wrong`` with the member, its last record needs a digest to count as sound.
    """
    done, total, in_gap = 0, content.seek(0, 2), False
    while done < total:
        try:
            record, used = _plain(Window(content, done))
            if wrong and done + used >= total and not record["checked"]:
                raise ValueError(wrong)
        except ValueError as error:
            if not in_gap:
                yield done, str(error)
            in_gap = True
            done = _next_start(content, done + 1, total, (VERSION,))
            continue
        done, in_gap = done + used, False
        yield done, record


def _plain(window: Window) -> tuple[dict, int]:
    """The record at the start of an unpacked archive's ``window``."""
    size = CHUNK
    while True:
        data = window.need(size)
        end = data.find(b"\r\n\r\n")
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", data[:end]) if end >= 0 else None
        if end >= 0 or len(data) < size:
            return _parse(window.need(end + 8 + int(length[1])) if length else data)
        if size > 64 * CHUNK:
            raise ValueError("no record head")
        size *= 2


def _next_start(file: pa.NativeFile | BinaryIO, at: int, total: int, starts: tuple[bytes, ...] = (MEMBER, VERSION)) -> int:
    """Where the next gzip member or version line begins, or the end of the file."""
    while at < total:
        file.seek(at)
        data = file.read(CHUNK + len(VERSION))
        found = [i for i in map(data.find, starts) if i >= 0]
        if found:
            return at + min(found)
        at += CHUNK
    return total


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """All sound records of an archive, and a row with ``problem`` for every gap.

    Records of a gzip member, and gaps between them, have the offset and length of the
    member, or of what could be unpacked of it.  Memory follows the largest record, not
    the file.
    """
    at, total, gap, why = 0, file.size(), None, ""

    def lost(start: int, length: int, problem: str) -> dict:
        return {"record_type": "quarantined", "offset": start, "length": length, "problem": problem}

    while at < total:
        file.seek(at)
        start = file.read(len(VERSION))
        if start.startswith(MEMBER):
            with SpooledTemporaryFile(MOST_IN_MEMORY) as content:
                size, wrong = _member(file, at, content)
                sound, problem = 0, ""
                for end, found in _records(content, wrong):
                    if isinstance(found, str):
                        problem = found
                        continue
                    if gap is not None:
                        yield lost(gap, at - gap, why)
                        gap = None
                    if problem:
                        yield lost(at, size, problem)
                        problem = ""
                    sound = end
                    yield found | {"offset": at, "length": size}
            if wrong:
                rest = at + _packed_size(file, at, sound) if sound else at
                if gap is None:
                    gap, why = rest, wrong
                at = _next_start(file, max(rest, at + 1), total)
                continue
            if problem and sound:
                yield lost(at, size, problem)
            elif problem and gap is None:
                gap, why = at, problem
            elif gap is not None and not problem:
                yield lost(gap, at - gap, why)
                gap = None
            at += size
            continue
        try:
            if not start.startswith(VERSION):
                raise ValueError("no record start")
            record, size = _plain(Window(file, at))
        except ValueError as error:
            if gap is None:
                gap, why = at, str(error)
            at = _next_start(file, at + 1, total)
            continue
        if gap is not None:
            yield lost(gap, at - gap, why)
            gap = None
        yield record | {"offset": at, "length": size}
        at += size
    if gap is not None:
        yield lost(gap, total - gap, why)


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives named in ``paths``.path, packed or not.

    One row per record, and one of type ``quarantined`` for every range of bytes that
    holds no sound record.  Archives are read in parallel, each as a stream.  An empty
    archive has no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for record in salvage(file):
                        rows.append(record | {"path": path})
                        held += len(record.get("payload") or b"")
                        if held > 8 * CHUNK or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return paths.select("path").repartition("path").mapInArrow(read, RECORD_SCHEMA)


def archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages table and list what the archives hold."""
    pages = read_table(spark, root, "pages")
    written = write_archives(pages, scratch_path(spark, "warc"))
    kind = pages.schema["page_id"].dataType
    return read_archives(written).select(
        F.col("record_id").cast(kind).alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
