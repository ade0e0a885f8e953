"""Level shifts against trying every way to cut a short series made up for the tests."""

from __future__ import annotations

import datetime
import math
import random
from itertools import combinations

import numpy as np

from engagekit.operators.shifts import best_cuts, level_shifts


def brute(series: list[float], shortest: int) -> list[int]:
    n = len(series)
    noise = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (2 * (n - 1)) if n > 1 else 0
    ways = []
    for cuts in range(max(1, n // shortest) if noise else 1):
        for inner in combinations(range(1, n), cuts):
            edges = [0, *inner, n]
            parts = [series[a:b] for a, b in zip(edges, edges[1:])]
            if cuts == 0 or min(map(len, parts)) >= shortest:
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
                ways.append((round(cost + 4 * noise * math.log(n) * cuts, 6), cuts, edges[:-1]))
    return min(ways)[2]


def test_best_cuts():
    rng = random.Random(2)
    series = [[float(rng.choice([0, 10, 40]) + rng.randrange(3)) if i % 4 == 0 else 5.0 * (i // 4) for i in range(n)]
              for n in (1, 2, 5, 6, 7, 12, 13, 15)]
    series += [[0.0] * 6 + [30.0 + i % 2 for i in range(8)], [7.0] * 12, [1.0, 1.0, 1.0, 9.0, 9.0, 9.0, 1.0, 1.0, 1.0]]
    series += [[rng.gauss(20 * (i // 5), 2) for i in range(15)] for _ in range(20)]
    assert best_cuts([np.array(s) for s in series], 3) == [brute(s, 3) for s in series]


def test_level_shifts(spark):
    first = datetime.date(2024, 1, 1)
    rows = [("up", first + datetime.timedelta(7 * i), (10.0 if i < 20 else 50.0) + i % 2) for i in range(40)]
    rows += [("flat", first + datetime.timedelta(7 * i), 5.0 + i % 3) for i in range(40)]
    found = level_shifts(spark.createDataFrame(rows, "HCP_ID string, Week_Start date, sales double").repartition(3)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
        ("flat", first, 40, sum(r[2] for r in rows[40:]) / 40, None),
        ("up", first, 20, 10.5, None), ("up", first + datetime.timedelta(140), 20, 50.5, 40.0)]
