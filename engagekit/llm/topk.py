"""Exact search for the vectors with the highest inner product, by histograms of the scores.

No scores are sorted or moved to find the k-th best of a query. All are counted in a
histogram over their whole range; the bin that holds the k-th best becomes the range of
the next, finer one, until it is a single value. A last pass takes the rows above that
value, and of those equal to it the ones with the smallest ids. Scores are computed anew
in each pass, which costs less than to store them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.vectors import QUERY_ROWS, TILE_ROWS, Matrix, first_of, pack, same_width, search, with_state
from engagekit.session import reliable_checkpoint

#: Bins of a histogram, as a power of two.
BIN_BITS = 11


def scores(queries: Matrix, tile: Matrix) -> np.ndarray:
    """Exact inner products of every query with every row of the tile."""
    a, b = same_width(queries.rows, tile.rows)
    if int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def counter(count: int, bits: int, shift: int):
    """Counts the scores within ``1 << bits`` of each query's lower limit, in bins of ``1 << shift``.

    Bins that lie below the ``count`` best rows of a tile can't decide and are left out.
    """
    def run(number: int, queries: Matrix, tile: Matrix, state: list[int]) -> tuple[np.ndarray, ...]:
        found = scores(queries, tile)
        bins = found - np.array([s["low"] for s in state])[:, None] >> shift
        counted = (bins >= 0) & (bins < 1 << bits - shift) & (queries.ids[:, None] != tile.ids)
        bins += np.arange(len(bins))[:, None] << BIN_BITS
        counts = np.bincount(bins[counted], minlength=len(bins) << BIN_BITS).reshape(len(bins), -1)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        place, at = np.nonzero((counts > 0) & (above < count))
        return np.full(len(place), number), place, at, counts[place, at]

    return run


def taker(count: int):
    """The ``count`` first rows of a tile for each query, as far as they reach its lower limit."""
    def run(_: int, queries: Matrix, tile: Matrix, state: list[int]) -> tuple[np.ndarray, ...]:
        found = scores(queries, tile)
        low = np.array([s["low"] for s in state])
        place, at = np.nonzero((found >= low[:, None]) & (queries.ids[:, None] != tile.ids))
        taken = first_of(place, found[place, at], tile.ids[at], count)
        place, at = place[taken], at[taken]
        return queries.ids[place], tile.ids[at], found[place, at]

    return run


def narrowed(limits: DataFrame, counts: DataFrame, shift: int) -> DataFrame:
    """``limits`` (number, place, low, missing) moved up to the bin that holds the k-th best row.

    ``missing`` rows are still to be found at or above ``low`` and below what was counted
    before. A query with fewer rows than asked for keeps its lower limit.
    """
    query = ["number", "place"]
    reached = F.sum("rows").over(Window.partitionBy(*query).orderBy(F.desc("bin")))
    bins = (counts.groupBy(*query, "bin").agg(F.sum("rows").alias("rows"))
            .select(*query, "bin", (reached - F.col("rows")).alias("above"), reached.alias("reached"))
            .join(limits, query, "right"))
    hit = (F.col("above") < F.col("missing")) & (F.col("reached") >= F.col("missing"))
    moved = F.max(F.when(hit, F.struct(
        (F.col("low") + F.call_function("shiftleft", F.col("bin"), F.lit(shift))).alias("low"),
        (F.col("missing") - F.col("above")).alias("missing"))))
    return (bins.groupBy(*query).agg(moved.alias("moved"), F.first("low").alias("low"), F.first("missing").alias("missing"))
            .select(*query, F.coalesce("moved.low", "low").alias("low"), F.coalesce("moved.missing", "missing").alias("missing")))


def top_rows(vectors: DataFrame, queries: DataFrame, count: int = 10, scale: int = 1024, key: str = "vec_id",
             vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``count`` best of ``vectors``.

    Components x count as floor(scale * x), scores are inner products of these. Ties go to
    the smaller key. All rows but those with the query's own key are searched; if they are
    fewer than ``count``, all are returned. Rows without a key and vectors that are null or
    hold a null, infinite or undefined component take no part. Missing components count as
    zero. Repeated rows rank one after another; of a query's rows the one with the smallest
    vector is searched for.
    """
    def packed(rows: DataFrame, size: int, purpose: str) -> DataFrame:
        return pack(rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.lit(0).alias("label")),
                    scale, size, purpose)

    tiles = packed(vectors, TILE_ROWS, "tiles")
    chosen = queries.groupBy(key).agg(F.min(vector).alias(vector))
    blocks = packed(chosen, QUERY_ROWS, "queries")
    longest = max(table.agg(F.max("longest")).first()[0] or 0 for table in (tiles, blocks))
    places = F.explode(F.sequence(F.lit(0).cast("long"), (F.octet_length("ids") / 8).cast("long") - 1))
    limits = blocks.select("number", places.alias("place"), F.lit(-longest).cast("long").alias("low"),
                           F.lit(count).cast("long").alias("missing"))
    bits = (2 * longest).bit_length()
    while bits > 0:
        shift = max(0, bits - BIN_BITS)
        counts = search(with_state(blocks, limits), tiles, counter(count, bits, shift),
                        "number long, place long, bin long, rows long")
        limits = reliable_checkpoint(narrowed(limits, counts, shift), "limits")
        bits = shift
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (search(with_state(blocks, limits), tiles, taker(count), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
