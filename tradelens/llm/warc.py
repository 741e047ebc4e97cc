"""Web archives (WARC): written from pages, and read back in byte ranges.

Each record is a gzip member of its own, so a reader can start anywhere: it looks
for the gzip magic, decodes the start of what may be a member, and takes the
records that begin inside its range.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import stored
from tradelens.session import fresh_path
from tradelens.sources.tables import read_table

#: Bytes of one range, and after how many an archive file is closed and a new one begun.
SPLIT_BYTES, FILE_BYTES = 1 << 25, 1 << 30
READ_BYTES = 1 << 20
MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def _open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path; Spark writes local URIs with one slash."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response, or one revisit that leaves its payload to the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{PAGE}{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"\s", "%20", url or "about:blank")),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to is not None:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{PAGE}{refers_to}>")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) as gzipped WARC files in ``folder``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest
    page_id is written as a response and the others as revisits of it.  A null html
    is an empty payload.  Rows without page_id are left out; repeated rows are each
    written.  Returns path and size of the files that hold the result; a task that
    ran twice leaves a file that is not among them.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.where("page_id IS NOT NULL")
    digests = stored(own.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha2(html, 256).alias("digest")), "digests")
    latest = stored(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "latest")
    revisits = digests.join(latest, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = _open_store(folder)
        store.create_dir(where, recursive=True)
        name, out, size = None, None, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})
        for batch in batches:
            columns = (batch[c] for c in ("page_id", "url", "payload", "refers_to"))
            for page_id, url, payload, refers_to in zip(*columns):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{where}/{name}", compression=None)
                data = record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return stored(own.select("page_id", "url", html.alias("payload"))
                  .join(revisits.hint("merge"), "page_id", "left")
                  .mapInArrow(write, "path string, size long"), "archives")


class Members:
    """The records of one archive file that start in a range of bytes."""

    def __init__(self, source: pa.NativeFile, size: int):
        self.source, self.size = source, size

    def _read(self, at: int, length: int) -> bytes:
        self.source.seek(at)
        return self.source.read(min(length, self.size - at))

    def _next_start(self, at: int, end: int) -> int | None:
        """The first place from ``at`` where a member begins that decodes to a record."""
        while at < end:
            data = self._read(at, READ_BYTES)
            found = data.find(MAGIC)
            if found < 0:
                at += max(1, len(data) - len(MAGIC) + 1)
                continue
            at += found
            if at < end:
                try:
                    if zlib.decompressobj(31).decompress(self._read(at, 512), 7) == b"WARC/1.":
                        return at
                except zlib.error:
                    pass
                at += 1
        return None

    def between(self, start: int, end: int) -> Iterator[bytes]:
        """Whole records, the last one read to its end beyond the range.  Bytes that
        are no member, or a damaged one, are passed over."""
        end = min(end, self.size)
        at = self._next_start(start, end)
        while at is not None:
            unpack, parts, to = zlib.decompressobj(31), [], at
            try:
                while not unpack.eof and to < self.size:
                    data = self._read(to, READ_BYTES)
                    parts.append(unpack.decompress(data))
                    to += len(data)
            except zlib.error:
                pass
            if unpack.eof:
                yield b"".join(parts)
                to -= len(unpack.unused_data)
            else:
                to = at + 1
            at = self._next_start(to, end)


def parse_record(data: bytes) -> dict:
    """Header fields in lower case, and the HTTP header and payload of the block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    http, _, payload = rest[:int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    return fields | {"http": http.decode("latin-1"), "payload": payload}


RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """The records of WARC files given as path and size, one row each.

    Columns: page_id, url, payload_bytes and payload_digest (of the full payload, for
    revisits too), record_type, refers_to, and payload (null for revisits, or
    without ``with_payload``).
    """
    splits = archives.where("size > 0").select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            store, where = _open_store(split["path"])
            with store.open_input_file(where) as source:
                rows, held = [], 0
                for data in Members(source, split["size"]).between(split["start"], split["start"] + split_bytes):
                    r = parse_record(data)
                    length = re.search(r"(?i)^content-length: *(\d+)", r["http"], re.M)
                    refers = r.get("warc-refers-to")
                    payload = r["payload"] if with_payload and not refers else None
                    rows.append((int(r["warc-record-id"][len(PAGE) + 1:-1]), r["warc-target-uri"], int(length[1]),
                                 r["warc-payload-digest"].removeprefix("sha1:"), r["warc-type"],
                                 int(refers[len(PAGE) + 1:-1]) if refers else None, payload))
                    held += len(payload or b"") + 200
                    if held > READ_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)
    return splits.repartition(max(1, splits.count())).mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      [c.split()[0] for c in RECORDS.split(", ")])


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` in the session's shared folder and list the records
    found there, without their payloads."""
    archives = write_warc(read_table(spark, tables_dir, "pages"), fresh_path(spark, "warc"))
    return read_warc(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
