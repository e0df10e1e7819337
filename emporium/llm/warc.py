"""WARC archives of web pages, compressed record by record with a shared dictionary.

Each archive trains a Zstandard dictionary on its own records and begins with
it, in a skippable frame; every record is a frame of its own, so one can be
read without the others.  A page whose payload an earlier page already has
becomes a revisit record without payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.storage import new_run_folder

#: Marks the frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: Bytes of records that train a dictionary, spread over the archive.
TRAINING_BYTES = 1 << 20
IDENTICAL_PAYLOAD = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0, archive_bytes: int = 8 << 20) -> DataFrame:
    """Archives of ``pages`` (``page_id``, ``url``, ``html``): ``name`` and ``content`` of each file.

    The payload is the html in UTF-8; NULL is empty.  Of equal payloads of at
    least ``min_revisit_bytes``, the page with the smallest ``page_id`` is a
    response and the others refer to it; smaller payloads are always
    responses.  A page without id refers to one with, and is a response if there is none.  ``date`` is the records' WARC-Date.  Archives hold about
    ``archive_bytes`` of records.  Rows that repeat a ``page_id`` have records
    of their own; an empty table gives no archive.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    firsts = hashed.filter(F.col("size") >= min_revisit_bytes).groupBy("digest", "size").agg(F.min("page_id").alias("first"))
    marked = hashed.join(firsts, ["digest", "size"], "left")
    is_revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    rows = marked.select("page_id", "url", "digest", "size", F.when(is_revisit, F.col("first")).alias("refers_to"), F.when(~is_revisit, F.col("payload")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        records: list[bytes] = []
        size = number = 0
        for batch in batches:
            for row in batch.to_pylist():
                records.append(_record(date, **row))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield _archive(part, number, records)
                    records, size, number = [], 0, number + 1
        if records:
            yield _archive(part, number, records)

    return rows.mapInArrow(write, "name string, content binary")


def _record(date: str, page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, payload: str | None) -> bytes:
    identity = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or "").encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{identity}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"urn:page:{identity}",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _archive(part: int, number: int, records: list[bytes]) -> pa.RecordBatch:
    content = pack_records(records)
    return pa.RecordBatch.from_pydict({"name": [f"pages-{part:05d}-{number:05d}.warc.zst"], "content": pa.array([content], pa.binary())})


def pack_records(records: list[bytes]) -> bytes:
    """Compress each record with a dictionary trained on them; of too few to learn from, it is the records' own bytes."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    sample = records[::step]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES])
    writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    head = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
    return head + b"".join(map(writer.compress, records))


def unpack_records(content: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame after another; one without a dictionary can be read too."""
    view, at, dictionary = memoryview(content), 0, None
    if len(content) >= 8 and (head := struct.unpack("<II", view[:8]))[0] == DICTIONARY_MAGIC:
        at = 8 + head[1]
        dictionary = zstandard.ZstdCompressionDict(bytes(view[8:at]))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(content):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            piece = view[at : at + (1 << 14)]
            if not piece:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``, ``payload``.

    A revisit has no payload, but the size and digest of the full one.  A
    response whose payload doesn't match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = [_parse(record) for record in unpack_records(content.as_py())]
                for start in range(0, len(rows), 256):
                    yield pa.RecordBatch.from_pylist(rows[start : start + 256], schema=kinds)

    kinds = pa.schema(
        [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    return archives.select("content").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return {
        "page_id": _page(headers["WARC-Record-ID"]),
        "record_type": headers["WARC-Type"],
        "refers_to": _page(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _page(identity: str) -> int | None:
    number = identity.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_and_read_archives(spark, source: str) -> DataFrame:
    """Archive every page, then list the records found in the stored archives."""
    folder = new_run_folder(spark, "warc")
    archive_pages(spark.read.parquet(f"{source}/pages.parquet")).write.parquet(folder)
    return read_archives(spark.read.parquet(folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
