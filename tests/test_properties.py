"""Properties of the main outputs on the odd tables (nulls, repeats, hot keys)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from engagekit.config import PersonaConfig
from engagekit.operators import roster, sales
from engagekit.plans.persona import persona_table
from engagekit.sources.tables import load_feeds
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir


def test_one_persona_row_per_roster_key(spark):
    feeds = load_feeds(spark, str(data_dir() / "odd"))
    table = persona_table(feeds, PersonaConfig())
    keys = feeds.roster.select("HCP_ID").distinct().count()
    assert table.count() == keys == table.select("HCP_ID").distinct().count()


def test_exact_mode_does_not_depend_on_input_partitioning(spark):
    feeds = load_feeds(spark, str(data_dir() / "odd"))
    cfg = PersonaConfig(exact_cuts=True)
    base = spark_rows(persona_table(feeds, cfg))
    for parts in (3, 11):
        shuffled = feeds.replace(sales=feeds.sales.repartition(parts), emails=feeds.emails.repartition(parts),
                                 calls=feeds.calls.repartition(parts), kol=feeds.kol.repartition(parts),
                                 roster=feeds.roster.repartition(parts))
        assert_same(spark_rows(persona_table(shuffled, cfg)), base)


def test_gap_fill_preserves_active_on_grid_totals(spark):
    feeds = load_feeds(spark, str(data_dir() / "odd"))
    active = roster.active_entities(roster.canonical_roster(feeds.roster))
    lo, hi = sales.week_bounds(feeds.sales)
    filled = sales.gap_filled(active, feeds.sales, lo, hi)
    got = filled.agg(F.sum("Our_Brand_Sales"), F.sum("Competitor_Brand_Sales")).first()
    facts = (feeds.sales.where(F.col("Week_Start").isNotNull() & sales.on_grid(lo))
             .join(active.select("HCP_ID"), "HCP_ID"))
    want = facts.agg(F.sum(F.coalesce("Our_Brand_Sales", F.lit(0.0))),
                     F.sum(F.coalesce("Competitor_Brand_Sales", F.lit(0.0)))).first()
    assert math.isclose(got[0], want[0], rel_tol=1e-9) and math.isclose(got[1], want[1], rel_tol=1e-9)
    weeks = (hi - lo).days // 7 + 1
    pairs = facts.select("HCP_ID", "Week_Start").distinct().count()
    assert filled.count() == active.count() * weeks - pairs + facts.count()
