"""Exact search and hard negatives against brute force on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm import negatives, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string, number string"
Row = tuple[int, list[float], int]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Among them nulls, undefined and huge components, short and empty vectors, repeated rows and many ties."""
    rng = random.Random(3)
    found = [(i, [rng.gauss(0, 0.3) for _ in range(5)], rng.randrange(3)) for i in range(260)]
    found += [(i, [0.5, -0.25, 0.125, 0.0, 1.0], i % 3) for i in range(260, 330)]
    found += [(400, [0.1] * 3, 1), (401, [], 0), (402, [3e38] * 5, 2), (403, None, 1), (404, [0.1, None, 0.2], 1),
              (405, [math.nan] * 5, 0), (500, [math.inf, 0.0], 0), (406, [0.2] * 5, None), (None, [0.3] * 5, 1)]
    return [*found, found[7], found[100], found[270]]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(5).cache()


def usable(rows: list[tuple], scale: int, labelled: bool) -> list[tuple[int, list[int], int]]:
    limit = math.isqrt(2**62 // 5)
    return [(i, [max(-limit, min(limit, math.floor(scale * float(np.float32(x))))) for x in v], label)
            for i, v, label in rows
            if None not in (i, v) and (label is not None or not labelled) and all(x is not None and math.isfinite(x) for x in v)]


def ranked(query: tuple, rows: list[tuple]) -> list[tuple[int, int, int]]:
    """(score, id, label) of all other rows, best first."""
    scored = [(sum(a * b for a, b in zip(query[1], v)), i, label) for i, v, label in rows if i != query[0]]
    return sorted(scored, key=lambda s: (-s[0], s[1]))


@pytest.mark.parametrize("bin_bits", [3, 11])
def test_top_rows(table, rows, monkeypatch, bin_bits):
    monkeypatch.setattr(topk, "BIN_BITS", bin_bits)
    monkeypatch.setattr(topk, "TILE_ROWS", 64)
    small = [r for r in rows if r[0] != 402]
    found = topk.top_rows(table.where("vec_id is null or vec_id <> 402"), table.where("vec_id % 20 = 0")).collect()
    good = usable(small, 1024, labelled=False)
    queries = {r[0]: r for r in good if r[0] % 20 == 0}
    expected = [(q, rank, i, score) for q, row in queries.items()
                for rank, (score, i, _) in enumerate(ranked(row, good)[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_top_rows_with_few_and_huge_vectors(table, rows):
    few = [r for r in rows if r[0] in (400, 401, 402)]
    found = topk.top_rows(table.where("vec_id in (400, 401, 402)"), table.where("vec_id = 400")).collect()
    best = ranked(usable(few, 1024, labelled=False)[0], usable(few, 1024, labelled=False))
    assert [tuple(r) for r in found] == [(400, rank, i, score) for rank, (score, i, _) in enumerate(best, 1)]
    assert topk.top_rows(table.limit(0), table.limit(0)).count() == 0
    assert topk.top_rows(table, table.where("vec_id in (403, 405)")).count() == 0


def test_hard_negatives(table, rows, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_ROWS", 64)
    good = usable(rows, 256, labelled=True)
    expected = []
    for anchor in {r[0]: r for r in good if r[0] % 20 == 0}.values():
        others = ranked(anchor, good)
        for positive, i, _ in [s for s in others if s[2] == anchor[2]][:5]:
            close = [s for s in others if s[2] != anchor[2] and 80 * positive <= 100 * s[0] <= 100 * positive]
            expected += [(anchor[0], i, rank, j, positive, score) for rank, (score, j, _) in enumerate(close[:5], 1)]
    found = negatives.mine(table, F.col("vec_id") % 20 == 0).collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)
    assert negatives.mine(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_multiply():
    rng = np.random.default_rng(1)
    for n, k, m in [(1, 1, 1), (33, 65, 47), (70, 129, 101), (40, 5, 200)]:
        a, b = rng.integers(-2**28, 2**28, (n, k)), rng.integers(-2**28, 2**28, (k, m))
        assert (negatives.multiply(a, b) == a @ b).all()


def test_first_of():
    best = vectors.first_of(np.array([1, 0, 1, 1]), np.array([5, 1, 7, 7]), np.array([3, 9, 4, 2]), 2)
    assert best.tolist() == [1, 3, 2]
