"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Anchors are multiplied with all rows tile by tile, by Strassen's recursion on whole
numbers, so scores are exact. The best rows so far form heaps of fixed size, one of
positives for each anchor and then one for each positive's window of scores. Heaps of two
tiles merge into one of the same size, in any order, within tasks and between them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.vectors import QUERY_ROWS, TILE_ROWS, Matrix, first_of, pack, same_width, search, with_state
from engagekit.session import reliable_checkpoint

#: Matrices with a side of this length or less are multiplied directly.
SMALL = 32
#: A negative scores at least this part of its positive, in percent, and no more than it.
MIN_PERCENT = 80


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product by Strassen's seven products of halves.

    Odd sides are filled up with zeros. Sums that exceed a long wrap around and come back,
    so the result is exact if it fits.
    """
    if min(*a.shape, b.shape[1]) <= SMALL:
        return a @ b
    (n, k), m = a.shape, b.shape[1]
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def scores(anchors: Matrix, tile: Matrix) -> np.ndarray:
    a, b = same_width(anchors.rows, tile.rows)
    return multiply(a, b.T)


def positives_of(count: int):
    """The ``count`` best rows of each anchor's label in a tile."""
    def run(number: int, anchors: Matrix, tile: Matrix, _) -> tuple[np.ndarray, ...]:
        found = scores(anchors, tile)
        place, at = np.nonzero((anchors.labels[:, None] == tile.labels) & (anchors.ids[:, None] != tile.ids))
        best = first_of(place, found[place, at], tile.ids[at], count)
        place, at = place[best], at[best]
        return np.full(len(place), number), place, anchors.ids[place], tile.ids[at], found[place, at]

    return run


def least_score(positive: np.ndarray) -> np.ndarray:
    """The lowest whole score that is at least ``MIN_PERCENT`` of the positive's."""
    whole, rest = np.divmod(positive, 100)
    return MIN_PERCENT * whole + (MIN_PERCENT * rest + 99) // 100


def negatives_of(count: int):
    """The ``count`` best rows of other labels in a tile that score close below each positive."""
    def run(number: int, anchors: Matrix, tile: Matrix, positives: list[dict]) -> tuple[np.ndarray, ...]:
        found = scores(anchors, tile)
        other = anchors.labels[:, None] != tile.labels
        place, order, positive = np.array([(p["place"], p["order"], p["positive_score"]) for p in positives]).T
        heaps = []
        for at in range(0, len(place), QUERY_ROWS):
            part = slice(at, at + QUERY_ROWS)
            own, high = found[place[part]], positive[part, None]
            row, column = np.nonzero(other[place[part]] & (own >= least_score(high)) & (own <= high))
            best = first_of(row, own[row, column], tile.ids[column], count)
            row, column = row[best], column[best]
            heaps.append((place[part][row], order[part][row], tile.ids[column], own[row, column]))
        place, order, ids, score = map(np.concatenate, zip(*heaps))
        return np.full(len(place), number), place, order, ids, score

    return run


def merged(heaps: DataFrame, group: list[str], score: str, key: str, count: int, order: str) -> DataFrame:
    """One heap for each ``group`` from those of all tiles, its rows numbered in ``order``."""
    best = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return heaps.withColumn(order, F.row_number().over(best)).where(F.col(order) <= count)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, scale: int = 256,
         key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows that fit ``anchors``.

    Components x count as floor(scale * x), scores are inner products of these, and ties go
    to the smaller key. An anchor's positives are the first other rows of its label. Each
    has the first rows of other labels that score at least ``MIN_PERCENT`` percent of what it
    scores and no more. Fewer are returned where there are fewer, and none for a negative
    positive score. Rows without a key or label and vectors that are null or hold a null,
    infinite or undefined component take no part. Missing components count as zero.
    Repeated rows rank one after another, but of an anchor's rows only the smallest counts.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    tiles = pack(rows, scale, TILE_ROWS, "tiles")
    chosen = (vectors.where(anchors).select(F.col(key).alias("id"), F.struct(F.col(vector).alias("vector"), F.col(label).alias("label")).alias("row"))
              .dropna().where("row.vector is not null and row.label is not null")
              .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    blocks = pack(chosen, scale, QUERY_ROWS, "anchors")
    heaps = search(blocks.withColumn("state", F.lit(0)), tiles, positives_of(positives),
                   "number long, place long, anchor_id long, positive_id long, positive_score long")
    best = reliable_checkpoint(
        merged(heaps, ["number", "place"], "positive_score", "positive_id", positives, "order"), "positives")
    state = best.select("number", "place", F.col("order").cast("long").alias("order"), "positive_score")
    heaps = search(with_state(blocks, state), tiles, negatives_of(negatives),
                   "number long, place long, order long, negative_id long, negative_score long")
    of = ["number", "place", "order"]
    return (merged(heaps, of, "negative_score", "negative_id", negatives, "rank").join(best, of)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
