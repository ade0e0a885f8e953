"""WARC archives in Zstandard: one frame for each record, with a shared dictionary.

A file starts with a skippable frame that holds the dictionary; every record is a frame
of its own that needs it. Records with equal payloads are stored once: the one with the
largest id is a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.rawfiles import FILE_BYTES, read_files, write_files
from engagekit.llm.rows import slices, values_of

#: Skippable frames have one of sixteen marks; this one announces a dictionary.
DICTIONARY_MARK = 0x184D2A5D
#: A skippable frame without content, which ends each file.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Payloads from which each task's dictionary is made, and its size in bytes.
SAMPLES, DICTIONARY_BYTES = 200, 1 << 15
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(key: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit if another record holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def shared_dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p for p in payloads[:SAMPLES] if p])
    except zstandard.ZstdError:  # too few or too small samples
        return zstandard.ZstdCompressionDict(b"WARC/1.1\r\nWARC-Type: response\r\n")


def to_files(date: str, file_bytes: int):
    """Archives of the (key, url, payload, refers_to) rows: the dictionary's frame and one for each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, frames, size = None, [], 0

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join([start, *frames])], pa.binary())], names=["file"])

        for batch in slices(batches):
            payloads = values_of(batch.column(2))
            if compressor is None and payloads:
                shared = shared_dictionary(payloads)
                compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
                start = struct.pack("<II", DICTIONARY_MARK, len(shared.as_bytes())) + shared.as_bytes()
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), payloads, batch.column(3).to_pylist()):
                frames.append(compressor.compress(record(*row, date)))
                size += len(frames[-1])
                if size >= file_bytes:
                    yield archive()
                    frames, size = [], 0
        if frames:
            yield archive()

    return run


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> None:
    """Write one record for each page to archives of about ``file_bytes`` under ``path``.

    ``date`` is the time of capture. Null pages have an empty payload. Rows that repeat
    the id and payload of a response are responses too; rows without an id are left out.
    """
    rows = pages.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    kept = rows.groupBy("digest").agg(F.max("key").alias("response"))
    files = (rows.join(kept, "digest")
             .select("key", "url", "payload", F.when(F.col("key") < F.col("response"), F.col("response")))
             .mapInArrow(to_files(date, file_bytes), "file binary"))
    write_files(files, path, EMPTY_FRAME)


def frame_end(content: memoryview, at: int) -> int:
    """Where the frame at ``at`` ends, from the sizes of its blocks."""
    checksum = 4 if content[at + 4] & 4 else 0
    at += zstandard.frame_header_size(content[at:at + 18])
    last = False
    while not last:
        head = int.from_bytes(content[at:at + 3], "little")
        if at + 3 > len(content):
            raise ValueError("a frame is cut off")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + checksum


def records(content: memoryview) -> Iterator[bytes]:
    """The records of an archive, one from each frame."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(content):
        mark, size = struct.unpack_from("<II", content, at)
        if mark & 0xFFFFFFF0 == 0x184D2A50:
            if mark == DICTIONARY_MARK and at == 0:
                shared = bytes(content[8:8 + size])
                if shared[:4] == b"\x28\xb5\x2f\xfd":  # may itself be compressed
                    shared = decompressor.decompress(shared)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
            at += 8 + size
        else:
            end = frame_end(content, at)
            yield decompressor.decompressobj().decompress(content[at:end])  # the frame needn't state its size
            at = end


def named_fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def joined_chunks(body: bytes) -> bytes:
    """The content of a body that was sent in chunks."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 4 + size
        if at > len(body):
            raise ValueError("a chunk is cut off")
        parts.append(body[line + 2:at - 2])


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse(data: bytes) -> tuple[int | None, str | None, int | None, str | None, str, int | None, str | None] | None:
    """(record, url, payload_bytes, payload_digest, record_type, refers_to, payload) of a valid capture.

    Requests, metadata and the like give None.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = named_fields(lines)
    length = int(fields["content-length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields.get('warc-record-id')}: not a record of {length} bytes")
    kind = fields["warc-type"]
    if kind not in ("response", "revisit") or not fields.get("content-type", "").startswith("application/http"):
        return None
    http, _, body = rest[:length].partition(b"\r\n\r\n")
    sent = named_fields(http.decode("latin-1").split("\r\n")[1:])
    size = int(sent["content-length"]) if "content-length" in sent else None
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    text = None
    if kind == "response":
        chunked = sent.get("transfer-encoding", "").lower() == "chunked"
        payload = joined_chunks(body) if chunked else body
        # Of a chunked body, some crawlers digest what was sent and others what it holds.
        if (size is not None and not chunked and len(body) != size
                or algorithm == "sha1" and digest not in (digest_of(payload), digest_of(body))):
            raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its length or digest")
        size, digest, text = len(payload), digest_of(payload), payload.decode(errors="replace")
    own, other = (re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(f, "")) for f in ("warc-record-id", "warc-refers-to"))
    return (int(own[1]) if own else None, fields.get("warc-target-uri"), size, digest or None, kind,
            int(other[1]) if other else None, text)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each capture under ``path``; revisits have a null payload.

    ``record`` and ``refers_to`` are the ids that ``write_archives`` gave, null in other archives.
    A frame, header, length or digest that is wrong stops the read with an error.
    """
    names = ["record", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(1):
                rows = []
                for data in records(memoryview(content.as_buffer())):
                    if captured := parse(data):
                        rows.append(captured)
                    if len(rows) == 256:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return read_files(spark, path).mapInArrow(
        run, "record long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, payload string")
