"""Sales around contacts: what a task has to hold."""

from __future__ import annotations

import datetime

import pytest

from engagekit.operators.touchpoints import path_steps, sales_response
from engagekit.sources.tables import load_feeds
from tests.conftest import data_dir


@pytest.mark.parametrize("build", [
    lambda feeds: sales_response(feeds, datetime.date(2021, 1, 4), datetime.date(2024, 12, 30)),
    path_steps,
], ids=["sales_response", "path_steps"])
def test_feeds_meet_in_one_aggregate(spark, build):
    """Three shuffles: one for the days of all feeds, one for the order of an HCP's days, one for the result."""
    plan = build(load_feeds(spark, str(data_dir() / "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 3
