"""Token files: the ids of many documents in compressed, checksummed blocks.

A file is a row of blocks. Each has a header (``HEADER``: mark, documents, ids,
vocabulary, lanes, bytes and checksum of the body), then the documents' keys and
lengths (doubled, plus one if the document goes on in the next block), the digits of each lane and the digits themselves, all little-endian, then a
line feed. A block can be read without any other. Files sorted by their first key hold
the documents in ascending order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm.bpe import encode_all, transducer
from engagekit.llm.rangecoder import BLOCK_IDS, compress, expand
from engagekit.llm.rawfiles import FILE_BYTES, read_files, write_files
from engagekit.llm.rows import slices, values_of

MARK = b"TOK1"
HEADER = struct.Struct("<4sIIIIII")
END = 2


def block(keys: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    vocabulary, used, digits = compress(ids)
    body = b"".join((np.array(keys, "<i8").tobytes(), np.array(lengths, "<u4").tobytes(),
                     used.astype("<u2").tobytes(), digits.tobytes()))
    return HEADER.pack(MARK, len(keys), len(ids), vocabulary, len(used), len(body), zlib.crc32(body)) + body


def headers(content: memoryview) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(start of the body, documents, ids, vocabulary, lanes, checksum) of each block."""
    at = 0
    while at < len(content):
        mark, docs, ids, vocabulary, lanes, size, check = HEADER.unpack_from(content, at)
        at += HEADER.size
        if mark != MARK or at + size >= len(content):
            raise ValueError(f"no whole block at byte {at - HEADER.size}")
        yield at, docs, ids, vocabulary, lanes, size, check
        at += size + 1


def documents(content: memoryview) -> Iterator[tuple[int, np.ndarray]]:
    """(key, ids) of each document of a file."""
    parts = []
    for at, docs, count, vocabulary, lanes, size, check in headers(content):
        body = content[at:at + size]
        if zlib.crc32(body) != check:
            raise ValueError(f"the block at byte {at} is damaged")
        keys = np.frombuffer(body, "<i8", docs)
        lengths = np.frombuffer(body, "<u4", docs, 8 * docs)
        used = np.frombuffer(body, "<u2", lanes, 12 * docs).astype(np.int64)
        ids = expand(count, vocabulary, used, np.frombuffer(body, "<u2", offset=12 * docs + 2 * lanes))
        split = np.split(ids.astype("<u4"), np.cumsum(lengths >> 1)[:-1])
        for key, part, goes_on in zip(keys.tolist(), split, (lengths & 1).tolist()):
            parts.append(part)
            if not goes_on:
                yield key, np.concatenate(parts)
                parts = []


def to_files(vocabulary: str, file_bytes: int):
    """Files of the (key, text) rows of a partition; no document is spread over two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(vocabulary)
        blocks: list[bytes] = []
        keys, lengths, parts, room = [], [], [], BLOCK_IDS

        def end_block() -> None:
            nonlocal keys, lengths, parts, room
            if keys:
                blocks.append(block(keys, lengths, np.concatenate(parts)))
            keys, lengths, parts, room = [], [], [], BLOCK_IDS

        def end_file() -> pa.RecordBatch:
            end_block()
            made = pa.array([b"\n".join(blocks)], pa.binary())
            blocks.clear()
            return pa.RecordBatch.from_arrays([made], names=["file"])

        for batch in slices(batches):
            for key, ids in zip(batch.column(0).to_pylist(), encode_all(machine, values_of(batch.column(1)))):
                ids = np.r_[ids, np.uint32(END)]
                while len(ids):
                    part, ids = ids[:room], ids[room:]
                    keys.append(key)
                    lengths.append(2 * len(part) + (len(ids) > 0))
                    parts.append(part)
                    room -= len(part)
                    if not room:
                        end_block()
                if sum(map(len, blocks)) >= file_bytes:
                    yield end_file()
        if keys or blocks:
            yield end_file()

    return run


def write_tokens(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                 file_bytes: int = FILE_BYTES) -> None:
    """Encode every text, end it with ``END`` and write the ids to files under ``path``.

    A file ends with the document that brings it to ``file_bytes``.

    Null texts are encoded as empty ones. Keys are integers; rows without one can't be
    found again and are left out. Equal rows are all written.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    files = (rows.repartitionByRange("key").sortWithinPartitions("key")
             .mapInArrow(to_files(vocabulary, file_bytes), "file binary"))
    write_files(files, path, "\n")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of each document: ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first, counts = [], []
            for content in map(memoryview, values_of(batch.column(1))):
                found = list(headers(content))
                first.append(int(np.frombuffer(content, "<i8", 1, found[0][0])[0]) if found else None)
                counts.append(sum(h[2] for h in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(first, pa.int64()), pa.array(counts, pa.int64())], names=["path", "first", "ids"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                start = batch.column(2)[at].as_py()
                rows: list[tuple[int, int, bytes]] = []
                for own, ids in documents(memoryview(batch.column(1)[at].as_buffer())):
                    rows.append((own, start, ids.tobytes()))
                    start += len(ids)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[key, "start", "ids"])
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[key, "start", "ids"])

    files = read_files(spark, path)
    before = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.mapInArrow(totals, "path string, first long, ids long")  # one row for each file
              .select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start")))
    return files.join(F.broadcast(starts), "path").mapInArrow(read, f"`{key}` long, start long, ids binary")
