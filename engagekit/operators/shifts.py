"""Lasting rises and falls of weekly sales: the best cut of each HCP's series into stretches."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Totals that differ by less than this part count as equal.
EQUAL = 1e-9
#: HCPs whose series are cut in one go.
TOGETHER = 256


def best_cuts(series: list[np.ndarray], shortest: int) -> list[list[int]]:
    """Where the stretches of each series start, the first one included.

    The sum of squared distances to the stretches' means, plus ``4 v ln(n)`` for each cut, is
    as small as can be; v is half the mean square of the steps between neighbours. Of equal
    ways, the one with the fewest cuts is taken, then the one that cuts earliest.
    """
    sizes = np.array([len(s) for s in series])
    n = int(sizes.max())
    noise = np.array([np.square(np.diff(s)).sum() / (2 * (len(s) - 1)) if len(s) > 1 else 0.0 for s in series])
    # All series end together, so that one pass from the end serves them all.
    level = np.stack([np.r_[np.zeros(n - len(s)), s - s.mean()] for s in series])
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (level, level * level))
    penalty = np.where(noise > 0, 4 * noise * np.log(sizes), np.inf)[:, None]
    equal = EQUAL * np.maximum(squares[:, -1:], np.where(noise > 0, penalty[:, 0], 0)[:, None])
    # The cost of what follows a cut at each week, its number of cuts, and where it is cut next.
    cost, cuts, after = np.full((len(series), n + 1), np.inf), np.zeros((len(series), n + 1), int), np.full((len(series), n + 1), n)
    cuts[:, n] = -1
    rows = np.arange(len(series))
    for start in range(n - shortest, -1, -1):
        ends = np.r_[start + shortest:n - shortest + 1, n]
        own = squares[:, ends] - squares[:, [start]] - (sums[:, ends] - sums[:, [start]]) ** 2 / (ends - start)
        with np.errstate(invalid="ignore"):
            total = np.where(ends < n, own + cost[:, ends] + penalty, own)
        count = np.where(total <= total.min(axis=1, keepdims=True) + equal, cuts[:, ends] + 1, n)
        best = count.argmin(axis=1)
        cost[:, start], cuts[:, start], after[:, start] = total[rows, best], count[rows, best], ends[best]
    found = []
    for row, size in enumerate(sizes.tolist()):
        starts = [n - size]
        while size >= shortest and after[row, starts[-1]] < n:
            starts.append(int(after[row, starts[-1]]))
        found.append([start - n + size for start in starts])
    return found


def level_shifts(weekly: DataFrame, shortest: int = 13) -> DataFrame:
    """(HCP_ID, stretch_start, weeks, avg_sales, shift) from one row per HCP and week with its ``sales``.

    Every week of a series must be there. A series has one value for each calendar week, so
    it is bounded whatever the number of sales rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), TOGETHER):
                hcps, series = batch["HCP_ID"].iloc[at:at + TOGETHER], batch["weeks"].iloc[at:at + TOGETHER]
                sales = [np.array([week["sales"] for week in weeks]) for weeks in series]
                for hcp, weeks, own, starts in zip(hcps, series, sales, best_cuts(sales, shortest)):
                    means = [float(part.mean()) for part in np.split(own, starts[1:])]
                    found += [(hcp, weeks[start]["week"], end - start, mean, mean - before if start else None)
                              for start, end, mean, before in zip(starts, [*starts[1:], len(own)], means, [0.0, *means])]
            yield pd.DataFrame(found, columns=["HCP_ID", "stretch_start", "weeks", "avg_sales", "shift"])

    series = weekly.groupBy("HCP_ID").agg(F.array_sort(F.collect_list(
        F.struct(F.col("Week_Start").alias("week"), "sales"))).alias("weeks"))
    return series.mapInPandas(run, "HCP_ID string, stretch_start date, weeks long, avg_sales double, shift double")
