"""Web archives: writing pages as WARC files and reading them with many tasks.

Each record is a gzip member of its own. The reader cuts every file into byte
ranges. A task looks for gzip's magic bytes in its range and checks a candidate
by decoding the first bytes, which must be a WARC header. It owns the records
that start inside its range and reads the last one to its end, beyond the
range if need be.

Pages with equal payloads of at least 100 bytes are stored once: the page with
the smallest id as a response, the others as revisits that refer to it.

Defined results: a null payload is an empty one; a page without an id or URL is
written without that field and read back with null; rows that repeat an id and
payload are all written, as responses if the id is the smallest.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import whole_text, write_and_read

SHARED_FROM_BYTES = 100
SPLIT_BYTES = 8 << 20
READ_BYTES = 1 << 20
MAGIC = b"\x1f\x8b\x08"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE_URN = "<urn:page:"

RECORD = ("record_type string, record_id string, refers_to string, url string, payload_digest string, "
          "payload_bytes bigint, payload binary")


def page_of(record_id: str) -> Column:
    """The page id inside the record id that the writer gave."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def record(page_id, url: str | None, payload: bytes, digest: str, first_id) -> bytes:
    """One compressed record: a response, or a revisit of ``first_id``'s response."""
    revisit = first_id is not None and first_id != page_id
    block = HTTP_HEAD + (b"" if revisit else payload)
    name = page_id if page_id is not None else uuid.uuid4()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"{PAGE_URN}{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(payload),
        "WARC-Refers-To": f"{PAGE_URN}{first_id}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archive(pages: DataFrame, work: str, page_id: str = "page_id", url: str = "url",
                  payload: str = "html") -> DataFrame:
    """Write all pages below ``work`` (shared storage); one row ``(path, size)`` per file.

    A task writes files of its own. Only the files of tasks that ended well are
    listed, so what a lost executor leaves behind is never read.
    """
    chosen = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                          whole_text(payload).alias("payload"))
    digest = F.sha2(F.col("payload").cast("binary"), 256)
    firsts = write_and_read(
        chosen.where(F.octet_length("payload") >= SHARED_FROM_BYTES).groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
        .drop("pages"), f"{work}/repeated")
    rows = chosen.withColumn("digest", digest).join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", "first_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{work}/archive")
        store.create_dir(folder, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    size += out.write(record(row[0], row[1], row[2].encode(), row[3], row[4]))
        yield pa.RecordBatch.from_pydict({"path": [f"{work}/archive/{name}"], "size": [size]})

    return write_and_read(rows.mapInArrow(run, "path string, size bigint"), f"{work}/files")


def members(source, start: int, end: int) -> Iterator[bytes]:
    """The decoded WARC members of a file that start in the byte range."""
    source.seek(start)
    data, at, more = b"", start, True  # data begins at byte ``at`` of the file
    while at < end:
        found = data.find(MAGIC)
        while more and (found < 0 or len(data) - found < 4096):
            chunk = source.read(READ_BYTES)
            more = bool(chunk)
            keep = max(len(data) - len(MAGIC) + 1, 0) if found < 0 else found
            data, at = data[keep:] + chunk, at + keep
            found = data.find(MAGIC)
            if at >= end:
                return
        if found < 0 or at + found >= end:
            return
        data, at = data[found:], at + found
        unpacker = zlib.decompressobj(31)
        try:
            head = unpacker.decompress(data[:4096])
        except zlib.error:
            head = b""
        if not head.startswith(b"WARC/"):
            data, at = data[1:], at + 1
            continue
        parts, taken = [head], min(len(data), 4096)
        rest = unpacker.unused_data if unpacker.eof else data[4096:]
        while not unpacker.eof:
            if not rest:
                rest = source.read(READ_BYTES)
                if not rest:
                    raise EOFError(f"the archive ends inside the record at byte {at}")
            parts.append(unpacker.decompress(rest))
            taken += len(rest)
            rest = b""
        yield b"".join(parts)
        tail = unpacker.unused_data
        if taken < len(data):  # the member ended within its first bytes
            tail += data[taken:]
            taken = len(data)
        data, at = tail, at + taken - len(tail)


def parse(member: bytes) -> dict:
    """The fields of one record; the digest and size are those of the payload itself for responses."""
    head, _, block = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_type": fields["WARC-Type"], "record_id": fields["WARC-Record-ID"],
        "refers_to": fields.get("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
        else hashlib.sha256(body).hexdigest(),
        "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else len(body),
        "payload": None if revisit else body,
    }


def read_archive(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the files ``(path, size)``, each read by the task whose range it starts in."""
    ranges = files.where("size > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes).cast("bigint"))).alias("start"))
    schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                        ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    rows, size = [], 0
                    for member in members(source, start, start + split_bytes):
                        rows.append(parse(member))
                        size += len(member)
                        if size >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # A stated number of tasks, since the few rows that name the ranges say nothing of the work behind them.
    return ranges.repartition(max(ranges.count(), 1), "path", "start").mapInArrow(run, RECORD)
