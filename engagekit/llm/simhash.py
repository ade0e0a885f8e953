"""Near-duplicates by SimHash: fingerprints that differ in at most two bits are linked.

Candidates meet at anchors. The anchors are the code words of a covering code: two
binary Golay codes and a Hamming code side by side cover 61 of the 64 bits. All three
are perfect, so each part of a fingerprint has exactly one code word within the code's
radius. A fingerprint's home is made of these code words. Another fingerprint two bits away lies at most two bits further from
that home, so every fingerprint is sent to all anchors within the covering radius
plus the threshold, where it meets every partner that lives there.

At an anchor, links are found without comparing all pairs: two fingerprints are
within two bits exactly if one point lies within one bit of both. At most 65
fingerprints surround a point, so no group grows with a crowd of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.rows import few_or_stored, with_results
from engagekit.operators.components import connected_components
from engagekit.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

#: (generator polynomial, length, covering radius) of the code for each part of the bits:
#: Golay with x^11+x^10+x^6+x^5+x^4+x^2+1 twice, Hamming with x^4+x+1.
GOLAY, HAMMING = (0b110001110101, 23, 3), (0b10011, 15, 1)
CODES = (GOLAY, GOLAY, HAMMING)
#: Anchors with more fingerprints than this are searched by midpoints, not pairs.
SMALL_ANCHOR = 32


def fingerprint(text: bytes | None) -> int:
    """Majority of each bit over the XXH64 of the text's shingles, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def syndrome(words: np.ndarray, generator: int, length: int) -> np.ndarray:
    """Remainder of each word modulo the generator polynomial."""
    rest, degree = words.copy(), generator.bit_length() - 1
    for bit in range(length - 1, degree - 1, -1):
        rest ^= np.where(rest >> bit & 1, generator << (bit - degree), 0)
    return rest


@cache
def error_patterns(generator: int, length: int, radius: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 0, 1 and 2 bits beyond the radius: patterns by syndrome, with start and count.

    A word XOR a pattern of its own syndrome is a code word; the pattern's weight is
    the distance.
    """
    by_weight = [np.array([sum(1 << b for b in bits) for bits in combinations(range(length), w)],
                          np.int64) for w in range(radius + MAX_BITS + 1)]
    tables = []
    for patterns in (np.concatenate(by_weight[:radius + 1]), *by_weight[radius + 1:]):
        own = syndrome(patterns, generator, length)
        count = np.bincount(own, minlength=1 << generator.bit_length() - 1)
        tables.append((patterns[np.argsort(own, kind="stable")], np.cumsum(count) - count, count))
    return tables


def ragged(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the runs (start, count) one after another, and the run each belongs to."""
    run = np.repeat(np.arange(len(count)), count)
    return np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + start[run], run


def anchors(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, index of the fingerprint) for all anchors up to ``reach`` bits beyond home."""
    anchor, of, beyond = np.zeros(len(prints), np.int64), np.arange(len(prints)), np.zeros(len(prints), np.int64)
    shift = 0
    for generator, length, radius in CODES:
        part = prints >> shift & (1 << length) - 1
        own = syndrome(part, generator, length)
        grown = []
        for more, (patterns, start, count) in enumerate(error_patterns(generator, length, radius)[:reach + 1]):
            fit = np.flatnonzero(beyond + more <= reach)
            at, run = ragged(start[own[of[fit]]], count[own[of[fit]]])
            base = fit[run]
            grown.append((anchor[base] | (part[of[base]] ^ patterns[at]) << shift, of[base], beyond[base] + more))
        anchor, of, beyond = (np.concatenate(columns) for columns in zip(*grown))
        shift += length
    return anchor, of


def at_anchors(prints: DataFrame, reach: int) -> DataFrame:
    """A row (anchor, print) for each anchor that a ``print`` is sent to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy()
            for at in range(0, len(every), 1024):
                part = every[at:at + 1024]
                anchor, of = anchors(part, reach)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[of])], names=["anchor", "print"])

    # A small table turns into a large one here, so it needs all tasks. By range, as Spark would
    # leave out a partitioning that the table already has.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prints.select("print").repartitionByRange(tasks, "print").mapInArrow(run, "anchor long, print long")


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the distinct ``print`` values within two bits of each other.

    Enough edges to keep every linked group connected, not all pairs.
    """
    homes = few_or_stored(at_anchors(prints, 0).select("anchor").distinct(), "homes")
    met = reliable_checkpoint(at_anchors(prints, MAX_BITS).join(homes, "anchor", "left_semi"), "anchors")
    sizes = met.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    met = met.join(sizes, "anchor")

    def close(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS

    few = (met.where(F.col("size") <= SMALL_ANCHOR).groupBy("anchor")
           .agg(F.collect_list("print").alias("prints"))
           .select("prints", F.explode("prints").alias("a"))
           .select("a", F.explode(F.filter("prints", lambda p: (p < F.col("a")) & close(p, F.col("a"))))
                   .alias("b")))
    near = F.transform(F.sequence(F.lit(0), F.lit(63)),
                       lambda bit: F.col("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    many = (met.where(F.col("size") > SMALL_ANCHOR).select("print").distinct()
            .select("print", F.explode(F.concat(F.array("print"), near)).alias("point"))
            .groupBy("point").agg(F.collect_list("print").alias("prints"))
            .where(F.size("prints") > 1)
            .select(F.explode("prints").alias("a"), F.array_min("prints").alias("b")).where("a > b"))
    return few.union(many).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest key that is
    reachable over links, the row's own included. Texts without words, nulls among
    them, have fingerprint zero and are linked like any other. Equal rows stay, with
    equal results. A row without a key has a component only if a linked row has a key.
    """
    prints = reliable_checkpoint(
        with_results(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                     lambda value: (fingerprint(value),), "print long", ["key"]), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("key").alias("first"))
    groups = connected_components(reliable_checkpoint(links(distinct), "links"))
    rooted = (distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = (rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    found = rooted.join(smallest, "root").select("print", "component_id")
    return (prints.join(found, "print")
            .select(F.col("key").alias(key),
                    F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
