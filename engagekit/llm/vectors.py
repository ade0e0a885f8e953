"""Score chosen vectors against all vectors of a table, a bounded block of both at a time.

Vectors become whole numbers and are packed: one row holds a few thousand of them as a
matrix. Matrices of the searched table are dealt to stripes; those of the queries are sent
to every stripe, where each meets all matrices that are there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from engagekit.session import reliable_checkpoint

#: Vectors of one matrix at most: of those searched for, and of those searched.
QUERY_ROWS, TILE_ROWS = 512, 4096
#: Matrices that a stripe holds about at most; a join keeps them in memory.
STRIPE_TILES = 16


class Matrix(NamedTuple):
    """Whole-number vectors as rows, in ascending order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray


def whole_numbers(vectors: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of every component, and which vectors are finite throughout.

    Short vectors are filled up with zeros. Components are limited so that no inner
    product exceeds a long.
    """
    sizes = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(sizes)), sizes)
    finite = np.bincount(row[~np.isfinite(flat)], minlength=len(sizes)) == 0
    width = int(sizes.max(initial=1))
    limit = isqrt((1 << 62) // width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[row, np.arange(len(flat)) - (np.cumsum(sizes) - sizes)[row]] = np.clip(
        np.floor(np.nan_to_num(flat) * scale), -limit, limit)
    return rows, finite


def pack(vectors: DataFrame, scale: int, size: int, purpose: str) -> DataFrame:
    """(number, longest, ids, labels, rows) from (id, vector, label), ``size`` vectors in each row.

    Rows with a null and vectors with a null, infinite or undefined component are left
    out. ``longest`` is the greatest squared length of a vector.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                rows, finite = whole_numbers(part.column(1), scale)
                ids, labels = (part.column(i).to_numpy() for i in (0, 2))
                order = np.argsort(ids, kind="stable")
                order = order[finite[order]]
                if len(order):
                    longest = int((rows[order] ** 2).sum(axis=1).max())
                    packed = (a[order].astype("<i8").tobytes() for a in (ids, labels, rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([longest]), *(pa.array([b], pa.binary()) for b in packed)],
                        names=["longest", "ids", "labels", "rows"])

    packed = (vectors.select(F.col("id").cast("long"), "vector", F.col("label").cast("long")).dropna()
              .mapInArrow(run, "longest long, ids binary, labels binary, rows binary"))
    return reliable_checkpoint(packed.withColumn("number", F.monotonically_increasing_id()), purpose)


def unpack(ids: bytes, labels: bytes, rows: bytes) -> Matrix:
    numbers = np.frombuffer(ids, "<i8")
    return Matrix(numbers, np.frombuffer(labels, "<i8"), np.frombuffer(rows, "<i8").reshape(len(numbers), -1))


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices, the narrower one with columns of zeros added."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def with_state(queries: DataFrame, state: DataFrame) -> DataFrame:
    """Packed ``queries`` with the rows of ``state`` (number, place, ...) of each matrix in order."""
    fields = [c for c in state.columns if c != "number"]
    listed = state.groupBy("number").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("state"))
    return queries.join(listed, "number")


def search(queries: DataFrame, tiles: DataFrame, function: Callable, schema: str) -> DataFrame:
    """What ``function`` returns for each matrix of ``queries`` and each of ``tiles``.

    It takes the number of the query matrix, both matrices and the ``state`` column of
    ``queries``, and returns arrays for the fields of ``schema``.
    """
    packed = ("ids", "labels", "rows")
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = tiles.count()
    stripes = max(1, min(count, tasks), count // STRIPE_TILES)
    dealt = tiles.select(F.pmod(F.hash("number"), F.lit(stripes)).alias("stripe"), F.struct(*packed).alias("tile"))
    sent = queries.select("number", F.struct(*packed).alias("query"), "state",
                          F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                number, query, state, tile = (column[row].as_py() for column in batch.columns)
                found = function(number, unpack(**query), unpack(**tile), state)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in found], names=names)

    met = sent.hint("merge").join(dealt, "stripe").select("number", "query", "state", "tile")
    names = StructType.fromDDL(schema).names
    return met.mapInArrow(run, schema)


def first_of(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Which rows are among the ``count`` first of their group: high scores first, ties by small id."""
    order = np.lexsort((ids, -score, group))
    start = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - start < count]
