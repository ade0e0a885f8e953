"""Plan properties: no Python in any task, filters reach the scans, transforms stay lazy."""

from __future__ import annotations

import pytest

from engagekit.config import PersonaConfig
from engagekit.operators import emails, roster, sales
from engagekit.operators.asof import resolve_windows
from engagekit.plans import jobs, statements
from engagekit.plans.features import feature_table
from engagekit.sources import landing
from engagekit.sources.copartition import copartition
from engagekit.sources.tables import load_feeds
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = ["persona_table", "feature_table", "email_transaction_audit", "sales_gap_filled",
        "calls_quarterly_attainment", "kol_event_attendance", "fact_orphans_audit",
        "landing_validation_quarantine", "sales_gap_weeks_per_hcp", "label_value_profile"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_window_filters_reach_the_scan(spark):
    df = jobs.email_status_counts_24m(spark, str(data_dir() / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_date" in text


def test_transaction_audit_aggregates_before_each_shuffle(spark):
    feeds = load_feeds(spark, str(data_dir() / "sf0.001"))
    plan = emails.transaction_audit(feeds.emails)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    # Directly below every exchange sits a partial aggregate (map-side combine).
    for i in exchanges:
        assert "Aggregate" in lines[i + 1]


def test_landing_routing_does_not_shuffle(spark):
    from engagekit.sources.tables import read_table
    _, typed, _ = landing.route(read_table(spark, str(data_dir() / "sf0.001"), "landing_lines"))
    for df in typed.values():
        assert "Exchange" not in plan_text(df)


def test_building_transforms_starts_no_job(spark):
    feeds = load_feeds(spark, str(data_dir() / "sf0.001"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lazy-check", "lazy-check")
    roster.canonical_roster(feeds.roster)
    emails.transaction_audit(feeds.emails)
    emails.engagement(feeds.emails, None)
    sales.duplicate_weeks(feeds.sales)
    assert tracker.getJobIdsForGroup("lazy-check") == []


ALL_JOBS = statements.names() + [
    "landing_roster_parse", "landing_sales_parse", "landing_email_parse", "landing_calls_parse",
    "landing_kol_parse", "landing_validation_quarantine", "sales_cut_points_approx", "persona_table",
    "persona_transitions_monthly"]


@pytest.mark.parametrize("name", sorted(set(ALL_JOBS)))
def test_no_cross_joins(spark, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_copartitioned_sales_are_moved_once(spark):
    """Gap filling, its set of weeks and the features all read one copy without an exchange of sales."""
    feeds = load_feeds(spark, str(data_dir() / "sf0.001"))
    active = roster.active_entities(roster.canonical_roster(feeds.roster)).persist()

    def moves(table) -> int:
        """Reads of ``table`` whose rows are exchanged before they meet another table."""
        days = sales.week_bounds(feeds.sales)
        lines = plan_text(sales.unusual_weeks(active, table, *days, days[0], 3.0)).splitlines()
        depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
        moved = 0
        for at in (i for i, line in enumerate(lines) if "FileScan" in line and "Week_Start" in line):
            inner = depth[at]
            for above in range(at - 1, -1, -1):
                if depth[above] < inner:
                    inner = depth[above]
                    if "Join" in lines[above] or "Exchange" in lines[above]:
                        moved += "Exchange" in lines[above]
                        break
        return moved

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert (moves(copartition(feeds.sales)), moves(feeds.sales)) == (0, 3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        active.unpersist()


def test_roster_size_chooses_the_joins(spark):
    feeds = load_feeds(spark, str(data_dir() / "sf0.001"))
    config = PersonaConfig()
    windows = resolve_windows(feeds.sales, feeds.kol, config)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        size = feeds.roster.count()
        small, large = (feature_table(feeds, windows, config, broadcast_rows=rows) for rows in (size, size - 1))
        assert "SortMergeJoin" not in plan_text(small) and "BroadcastHashJoin" in plan_text(small)
        assert "BroadcastHashJoin" not in plan_text(large) and "SortMergeJoin" in plan_text(large)
        assert_same(spark_rows(small), spark_rows(large))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
