"""Behaviour segments on scores made up for the tests."""

from __future__ import annotations

import math
import random

from engagekit.operators.segments import SCORES, behaviour_segments

SCHEMA = "HCP_ID string, persona string, " + ", ".join(f"{c} double" for c in SCORES)


def test_groups_are_found(spark):
    rng = random.Random(4)
    centres = [(20, 10, 0, 0), (100, 90, 95, 80), (60, 50, 60, 40), (20, 95, 10, 100)]
    rows = [(f"{g}-{i}", "Unknown", *(c + rng.uniform(-4, 4) for c in centre))
            for g, centre in enumerate(centres) for i in range(20 + 30 * g)]
    rows += [rows[0], ("0-null", None, 20.0, 10.0, None, None), ("1-over", None, 100.0, 90.0, 900.0, 80.0)]
    found = behaviour_segments(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert len(found) == len(rows)
    pairs = {(r.HCP_ID[0], r.segment) for r in found}
    assert len(pairs) == 4 and {s for _, s in pairs} == {1, 2, 3, 4}
    points = {r[0]: [min(100.0, max(0.0, v or 0.0)) for v in r[2:]] for r in rows}
    for group in "0123":
        members = [r for r in found if r.HCP_ID[0] == group]
        mean = [sum(points[r.HCP_ID][d] for r in members) / len(members) for d in range(4)]
        assert all(math.isclose(r.distance, math.dist(points[r.HCP_ID], mean), abs_tol=1e-9) for r in members)


def test_fewer_points_than_segments(spark):
    rows = [("a", "Unknown", 1.0, 1.0, 1.0, 1.0), ("b", "Unknown", 1.0, 1.0, 1.0, 1.0), (None, None, None, None, None, None)]
    found = {r.HCP_ID: (r.segment, r.distance) for r in behaviour_segments(spark.createDataFrame(rows, SCHEMA), 5).collect()}
    assert found["a"] == found["b"] and {s for s, _ in found.values()} == {1, 2}
    one = behaviour_segments(spark.createDataFrame(rows[:2], SCHEMA), 5).collect()
    assert [(r.segment, r.distance) for r in one] == [(1, 0.0)] * 2
    assert behaviour_segments(spark.createDataFrame([], SCHEMA), 5).count() == 0
