"""Credit of contacts for sales, on a few HCPs made up for the test and on a table by a plain loop."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest

from engagekit.operators.touchpoints import attribution, touches
from engagekit.sources.schemas import FEED_SCHEMAS
from engagekit.sources.tables import Feeds, load_feeds
from tests.conftest import data_dir

ORDER = ["email_open", "kol_event", "rep_call", "sale"]


def by_hand(touched: list[tuple], sold: dict[tuple, float]) -> dict[str, tuple]:
    """Paths one by one, and the chance of a sale by following the chain for many steps."""
    days = defaultdict(list)
    for kind, hcp, day in touched:
        days[hcp].append((day, ORDER.index(kind), 0.0))
    for (hcp, day), amount in sold.items():
        if hcp is not None and day is not None and amount > 0:
            days[hcp].append((day, 3, amount))
    steps, credited = Counter(), 0.0
    for contacts in days.values():
        path = ["start"]
        for _, kind, amount in sorted(contacts):
            path.append(ORDER[kind])
            if kind == 3:
                if len(path) > 2:
                    steps.update(zip(path, path[1:]))
                    credited += amount
                path = ["start"]
        if len(path) > 1:
            steps.update(zip(path, [*path[1:], "none"]))

    def chance(removed: str | None) -> float:
        states = ["start", *ORDER, "none"]
        out = Counter()
        for (a, _), n in steps.items():
            out[a] += n
        move = np.zeros((6, 6))
        for (a, b), n in steps.items():
            move[states.index(a), states.index("none" if b == removed else b)] += n / out[a]
        move[4, 4] = move[5, 5] = 1
        return np.linalg.matrix_power(move, 1 << 20)[0, 4]

    whole = chance(None)
    effects = {kind: 1 - chance(kind) / whole for kind in ORDER[:3]}
    counts = Counter(kind for kind, _, _ in touched)
    return {kind: (counts[kind], effect, effect / sum(effects.values()), effect / sum(effects.values()) * credited)
            for kind, effect in effects.items()}


def test_small_example(spark):
    def day(n: int) -> datetime.date:
        return datetime.date(2024, 1, n)

    empty = {name: spark.createDataFrame([], schema) for name, schema in FEED_SCHEMAS.items()}
    calls = spark.createDataFrame([("a", day(1), "Actual"), ("b", day(1), "Actual"), ("b", day(9), "Actual")],
                                  "HCP_ID string, Date date, Record_Type string")
    kol = spark.createDataFrame([("a", day(2))], "HCP_ID string, Event_Date date")
    sales = spark.createDataFrame([("a", day(3), 10.0), ("b", day(1), 6.0), ("c", day(1), 5.0)],
                                  "HCP_ID string, Week_Start date, Our_Brand_Sales double")
    feeds = Feeds(empty["hcp_demographics"], sales, empty["email_activity"], calls, kol)
    # Paths: call, event, sale; call, sale; call, none. Without events one of two sales is left.
    found = {r.touch_type: tuple(r)[1:] for r in attribution(feeds).collect()}
    assert found["rep_call"] == pytest.approx((3, 1.0, 2 / 3, 16 * 2 / 3))
    assert found["kol_event"] == pytest.approx((1, 0.5, 1 / 3, 16 / 3))
    assert attribution(Feeds(*empty.values())).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, folder):
    feeds = load_feeds(spark, str(data_dir() / folder))
    sold = defaultdict(float)
    for row in feeds.sales.collect():
        sold[row.HCP_ID, row.Week_Start] += row.Our_Brand_Sales or 0.0
    expected = by_hand([tuple(r) for r in touches(feeds).collect()], sold)
    found = {r.touch_type: tuple(r)[1:] for r in attribution(feeds).collect()}
    assert found.keys() == expected.keys()
    for kind, values in expected.items():
        assert found[kind] == pytest.approx(values, rel=1e-6)
