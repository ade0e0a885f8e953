"""Exact removal of passages that repeat across documents.

A window is ``WINDOW`` consecutive words. The smallest hash among the short word
runs inside a window is its minimiser; neighbouring windows mostly share it. Such a
stretch of windows (a super-k-mer) travels as one packed string to the bucket of its
minimiser, so equal windows always meet, and each word is sent about four times
instead of fifty. The bucket sorts all windows and finds the first document in which
each one starts.

Minimisers are counted first. A window can repeat only if its minimiser does, so the
strings of all others stay where they are. A minimiser with very many strings, as a
footer makes, would fill its bucket; its windows are grouped by their digests instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from engagekit.llm.rows import MAX_BROADCAST, SLICE_ROWS, few_or_stored, slices, values_of
from engagekit.session import reliable_checkpoint

WINDOW = 50
#: Words of the runs whose hashes compete for minimiser; shorter lines that repeat have no say.
RUN = 14
#: Windows of one packed string at most, for texts that repeat one run endlessly.
MAX_STRETCH = 256
#: Packed text that a task gathers before it sends it, and packed strings that a bucket gets about.
CHUNK_BYTES, BUCKET_STRINGS = 16 << 20, 30_000
#: Bytes of text for one packed string, about.
STRING_BYTES = 120
#: Texts whose packed strings a task holds at a time.
TEXTS = 32
#: Strings from which on a minimiser gets no bucket.
HOT_STRINGS = 5_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` items, from the hashes of runs half as long."""
    if length == 1:
        return words
    half = run_hashes(words, length // 2)
    hashes = (half[:len(half) - length // 2] ^ half[:len(half) - length // 2] >> np.uint64(29)) * FACTOR
    hashes += half[length // 2:]
    if length % 2:
        hashes = hashes[:-1] * FACTOR + words[length - 1:]
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    least, have = values, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def super_kmers(text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(first window, minimiser, packed words) for each stretch of windows of one text."""
    words = text.split()
    if len(words) < WINDOW:
        return
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = run_hashes(hashes, RUN) * FACTOR
    least = sliding_minimum(runs ^ runs >> np.uint64(32), WINDOW - RUN + 1)
    chosen = least.view(np.int64).tolist()
    edges = [0, *(np.flatnonzero(least[1:] != least[:-1]) + 1).tolist(), len(least)]
    for start, end in zip(edges, edges[1:]):
        for at in range(start, end, MAX_STRETCH):
            last = min(at + MAX_STRETCH, end) + WINDOW - 1
            yield at, chosen[start], b" ".join(words[at:last])


STRETCHES = pa.schema({"minimiser": pa.int64(), "key": pa.int64(), "start": pa.int64(), "packed": pa.binary()})


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(minimiser, key, start, packed) for each stretch of (key, text) rows."""
    for batch in slices(batches):
        for at in range(0, len(batch), TEXTS):
            part = batch.slice(at, TEXTS)
            found = [(minimiser, key, start, packed)
                     for key, text in zip(part.column(0).to_pylist(), values_of(part.column(1)))
                     for start, minimiser, packed in super_kmers(text)]
            columns = zip(*found) if found else [()] * len(STRETCHES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, STRETCHES.types)], schema=STRETCHES)


def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The minimisers of each text of (key, text) rows, once."""
    for batch in slices(batches):
        found = [m for text in values_of(batch.column(1)) for m in {minimiser for _, minimiser, _ in super_kmers(text)}]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["minimiser"])


PACKED = pa.schema({"text": pa.binary(), "minimiser": pa.int64(), "first": pa.int64(), "last": pa.int64()})
#: A bucket's texts go over the network and to disk, which takes longer than this level does.
CODEC = {"compression": "zstd", "compression_level": 5}


def pack(rows: list[tuple[bytes, int, int, int]]) -> bytes:
    """Packed strings with minimiser, first and last document as a compressed Arrow stream."""
    table = pa.table(dict(zip(PACKED.names, map(list, zip(*rows)))), schema=PACKED)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec(**CODEC))) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def to_buckets(buckets: int):
    """The packed strings of (minimiser, key, start, packed) rows, one compressed row per chunk and bucket.

    A string goes once per chunk, with the first and last document that hold it.
    """
    def send(seen: dict[bytes, list[int]]) -> Iterator[pa.RecordBatch]:
        by_bucket = defaultdict(list)
        for packed, (minimiser, first, last) in seen.items():
            by_bucket[minimiser % buckets].append((packed, minimiser, first, last))
        for bucket, rows in by_bucket.items():
            yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([pack(rows)])],
                                             names=["bucket", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, list[int]] = {}
        size = 0
        for batch in batches:
            for minimiser, key, packed in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                known = seen.get(packed)
                if known is None:
                    seen[packed] = [minimiser, key, key]
                    size += len(packed)
                else:
                    known[1], known[2] = min(known[1], key), max(known[2], key)
                if size >= CHUNK_BYTES:
                    yield from send(seen)
                    seen, size = {}, 0
        yield from send(seen)

    return run


def first_documents(ids: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window of word ``ids`` at ``starts``: the least of ``docs`` among equal windows.

    Windows are sorted by hash; those that share a hash are compared word for word,
    and any that differ from the first of them go round again.
    """
    hashes = run_hashes((ids.astype(np.uint64) + np.uint64(1)) * FACTOR, WINDOW)
    least, rest = np.empty(len(starts), np.int64), np.arange(len(starts))
    while len(rest):
        order = rest[np.argsort(hashes[starts[rest]], kind="stable")]
        sorted_hashes = hashes[starts[order]]
        heads = np.flatnonzero(np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]])
        sizes = np.diff(np.r_[heads, len(order)])
        leads = np.repeat(order[heads], sizes)
        same = np.ones(len(order), bool)
        others = np.flatnonzero(leads != order)
        for at in range(0, len(others), 1 << 15):
            part = others[at:at + (1 << 15)]
            offsets = np.arange(WINDOW)
            same[part] = (ids[starts[order[part]][:, None] + offsets]
                          == ids[starts[leads[part]][:, None] + offsets]).all(axis=1)
        candidates = np.where(same, docs[order], np.iinfo(np.int64).max)
        least[order[same]] = np.repeat(np.minimum.reduceat(candidates, heads), sizes)[same]
        rest = order[~same]
    return least


OWNERS = pa.schema({"digest": pa.binary(), "from_window": pa.int64(), "to_window": pa.int64(), "owner": pa.int64()})


def owners_of(packed: list[bytes]) -> pa.Table:
    """(digest, from_window, to_window, owner): who holds windows first, where it matters.

    One row for each run of windows with one owner in a packed string that some later
    document holds as well, which ``digest`` stands for.
    """
    rows = pa.concat_tables(pa.ipc.open_stream(blob).read_all() for blob in packed)
    # Equal windows have equal minimisers, so a string alone with its own has no partner.
    _, group, sizes = np.unique(rows["minimiser"].to_numpy(), return_inverse=True, return_counts=True)
    shared = (sizes[group] > 1) | (rows["first"].to_numpy() < rows["last"].to_numpy())
    known: dict[bytes, tuple[int, int]] = {}
    for text, first, last in zip(*(c.to_pylist() for c in rows.drop("minimiser").filter(pa.array(shared)).columns)):
        old = known.get(text)
        known[text] = (first, last) if old is None else (min(first, old[0]), max(last, old[1]))
    if not known:
        return OWNERS.empty_table()
    texts = list(known)
    first, last = np.array(list(known.values()), np.int64).T
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    counts = np.fromiter((text.count(b" ") + 1 for text in texts), np.int64, len(texts))
    ids = np.fromiter((number[word] for text in texts for word in text.split()), np.int64, counts.sum())

    windows = counts - WINDOW + 1
    of = np.repeat(np.arange(len(texts)), windows)
    within = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    owner = first_documents(ids, (np.cumsum(counts) - counts)[of] + within, first[of])
    heads = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (of[1:] != of[:-1])])
    ends = within[np.r_[heads[1:], len(of)] - 1]
    use = owner[heads] < last[of[heads]]
    heads, ends = heads[use], ends[use]
    return pa.table([[digest(texts[i]) for i in of[heads].tolist()], within[heads], ends, owner[heads]],
                    schema=OWNERS)


def digest(packed: bytes) -> bytes:
    """As Spark's ``md5`` gives it."""
    return md5(packed, usedforsecurity=False).digest()


def window_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, key, at) for each window of the packed strings in (minimiser, key, start, packed) rows."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            found = []
            for key, start, packed in zip(*(batch.column(i).slice(at, SLICE_ROWS).to_pylist() for i in (1, 2, 3))):
                words = packed.split(b" ")
                found += [(digest(b" ".join(words[i:i + WINDOW])), key, start + i) for i in range(len(words) - WINDOW + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["window", "key", "at"])


def merged(spans: DataFrame) -> DataFrame:
    """(key, spans) from (key, first, end) rows, those that overlap or adjoin made one."""
    order = Window.partitionBy("key").orderBy("first", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)))
            .withColumn("part", F.count_if("apart").over(order))
            .groupBy("key", "part").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans")))


def repeated_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, spans): the word ranges of each document that an earlier one holds too."""
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    repeated = reliable_checkpoint(
        texts.mapInArrow(minimisers, "minimiser long").groupBy("minimiser").agg(F.count("*").alias("texts"))
        .where("texts > 1"), "minimisers")
    hot = repeated.where(F.col("texts") >= HOT_STRINGS)
    cold = repeated.where(F.col("texts") < HOT_STRINGS)
    known, number = cold.agg(F.count("*"), F.sum("texts")).first()
    if known > MAX_BROADCAST:
        number = texts.agg(F.sum(F.octet_length("text"))).first()[0] // STRING_BYTES

    # Stored, as one stage should not keep Python workers for two steps. Where too many minimisers
    # repeat to send them to all tasks, the strings of the others come along and aren't stored.
    found = texts.mapInArrow(stretches, from_arrow_schema(STRETCHES))
    if known > MAX_BROADCAST:
        strings = found.join(F.broadcast(hot), "minimiser", "left_anti")
    else:
        strings = reliable_checkpoint(found.join(F.broadcast(cold), "minimiser", "left_semi"), "strings")
    owners = (strings.mapInArrow(to_buckets(1 + (number or 0) // BUCKET_STRINGS), "bucket long, packed binary")
              .groupBy("bucket")
              .applyInArrow(lambda table: owners_of(table.column("packed").to_pylist()),
                            "digest binary, from_window long, to_window long, owner long"))
    spans = (strings.select("key", "start", F.unhex(F.md5("packed")).alias("digest")).join(owners, "digest").where("owner < key")
             .select("key", (F.col("start") + F.col("from_window")).alias("first"),
                     (F.col("start") + F.col("to_window") + WINDOW).alias("end")))
    if hot.head(1):
        busy = reliable_checkpoint(found.join(F.broadcast(hot), "minimiser", "left_semi"), "busy")
        windows = busy.mapInArrow(window_digests, "window binary, key long, at long")
        windows = reliable_checkpoint(windows, "windows")
        starts = windows.groupBy("window").agg(F.min("key").alias("owner"))
        spans = spans.union(windows.join(starts, "window").where("owner < key")
                            .select("key", F.col("at").alias("first"), (F.col("at") + WINDOW).alias("end")))
    return merged(spans)


def cut(reflow: bool):
    """Put the results in place of the last two columns, text and spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results = []
            for text, spans in zip(values_of(batch.columns[-2]), batch.columns[-1].to_pylist()):
                text = text or b""
                words = text.split()
                mask = bytearray(b"\1") * len(words)
                for span in spans or ():
                    mask[span["first"]:span["end"]] = bytes(span["end"] - span["first"])
                removed = mask.count(0)
                if removed or reflow:
                    text = b" ".join(compress(words, mask))
                results.append((len(words), removed, text.decode()))
            columns = zip(*results) if results else ((), (), ())
            added = [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], names=[
                *batch.schema.names[:-2], "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", reflow: bool = False) -> DataFrame:
    """(row, n_words, n_removed, kept_text) for each row of ``docs``.

    ``row`` holds the columns of ``docs`` but for the text. Every word covered by a
    window that also starts in a document with a smaller key is removed; windows are
    judged on the input, not on what is left. ``kept_text`` has the other words, joined
    by one space; a text that loses nothing stays as it is unless ``reflow`` is set.
    Null texts have no words. Keys are integers that identify texts: equal rows stay,
    with equal results, and a row without a key keeps all its words.
    """
    spans = reliable_checkpoint(repeated_spans(docs, key, text), "spans")
    keys = few_or_stored(spans.select(F.col("key").alias("cut")), "cut")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(text).alias("text"), F.col(key).cast("long").alias("key"))
    # Only texts that lose something are moved to their spans.
    whole = rows.join(keys, rows["key"] == keys["cut"], "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    joined = (rows.join(keys, rows["key"] == keys["cut"], "left_semi").join(spans, "key").select(*whole.columns)
              .union(whole).select("row", "text", "spans"))
    schema = joined.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(cut(reflow), schema)
