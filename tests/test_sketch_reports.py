"""Reports that use the quantile sketch: cut points within 1% rank, scores follow the cuts used."""

from __future__ import annotations

import pytest

from engagekit.config import PersonaConfig
from engagekit.plans import jobs
from engagekit.plans.persona import run_personas
from engagekit.sources.tables import load_feeds
from tests.conftest import data_dir


def _totals(spark, folder):
    return sorted(r.Total_Our_Sales_24m for r in jobs.sales_score(spark, folder).collect())


def _within_rank(cut, p, totals):
    n = len(totals)
    positions = [i + 1 for i, t in enumerate(totals) if t == cut]
    return bool(positions) and min(abs(k - p * n) for k in positions) <= 0.01 * n


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approx_cut_points_within_one_percent(spark, name):
    folder = str(data_dir() / name)
    totals = _totals(spark, folder)
    rows = sorted(jobs.sales_cut_points_approx(spark, folder).collect())
    assert [r.percentile for r in rows] == [0.2, 0.4, 0.6, 0.8]
    assert all(_within_rank(r.cut_point, r.percentile, totals) for r in rows)
    assert [r.cut_point for r in rows] == sorted(r.cut_point for r in rows)


def test_sketch_persona_table_differs_only_through_its_cuts(spark):
    folder = str(data_dir() / "sf0.01")
    cfg = PersonaConfig()
    run = run_personas(load_feeds(spark, folder), cfg)
    totals = _totals(spark, folder)
    assert all(_within_rank(c, p, totals) for c, p in zip(run.cuts, cfg.cut_probabilities))
    exact = {r.HCP_ID: r for r in jobs.persona_table_exact_cuts(spark, folder).collect()}
    fixed = ["Name", "Specialty", "Status", "Join_Date", "Total_Our_Sales_24m", "Email_Engagement_Score",
             "Call_Attainment_Score", "KOL_Count_24m", "KOL_Score", "tenure_days"]
    rows = run.table.collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[r.HCP_ID]
        assert all(r[c] == e[c] for c in fixed)
        want = next((s for c, s in zip(run.cuts, cfg.bucket_scores) if r.Total_Our_Sales_24m < c), cfg.top_score)
        assert r.Sales_Score == want
