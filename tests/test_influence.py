"""KOL influence against the direct solution of its equations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from engagekit.operators.influence import influence


def test_influence(spark):
    rng = random.Random(6)
    # A crowded event, a group of its own, and someone who meets nobody.
    pairs = {(f"h{rng.randrange(40)}", f"e{rng.randrange(12)}") for _ in range(150)} | {(f"h{i}", "all") for i in range(40)}
    pairs |= {("x", "only x"), ("y", "apart"), ("z", "apart")}
    own = {h: rng.uniform(0, 500) for h, _ in pairs} | {"h3": -5.0, "y": 0.0, "z": None}
    found = influence(spark.createDataFrame(sorted(pairs), "HCP_ID string, Event_ID string"),
                      spark.createDataFrame([(h, s) for h, s in own.items() if h != "h4"], "HCP_ID string, own_sales double"))
    hcps = sorted(own)
    attends, attended = defaultdict(set), defaultdict(set)
    for hcp, event in pairs:
        attends[hcp].add(event)
        attended[event].add(hcp)
    sales = np.array([max(0.0, own[h] or 0.0) * (h != "h4") for h in hcps])
    passed = np.array([[sum(1 / len(attended[e]) / len(attends[g]) for e in attends[h] & attends[g]) for g in hcps] for h in hcps])
    exact = np.linalg.solve(np.eye(len(hcps)) - 0.85 * passed, 0.15 * sales)
    rows = {r.HCP_ID: r for r in found.collect()}
    assert rows.keys() == own.keys() and abs(sum(r.influence for r in rows.values()) - sales.sum()) < 0.01
    for hcp, value, sold in zip(hcps, exact, sales):
        assert abs(rows[hcp].influence - value) <= 0.001 * value and rows[hcp].own_sales == sold
        assert rows[hcp].events == len(attends[hcp])
