"""The forecast of personas at risk: its back-test, and that it looks at nothing later than it may."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from engagekit.operators.asof import months_before
from engagekit.plans import jobs
from engagekit.plans.forecast import at_risk_forecast
from engagekit.sources.tables import load_feeds
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_back_test_beats_the_plain_share(spark, folder):
    path = str(data_dir() / folder)
    rows = jobs.hcp_at_risk_forecast(spark, path).collect()
    today = jobs.as_of_windows(spark, path).first().as_of_date
    now, before = ({r.HCP_ID: r.persona == "At Risk" for r in jobs.persona_as_of_date(spark, path, day).collect()}
                   for day in (today, months_before(today, 3)))
    assert {(r.forecast_date, r.HCP_ID) for r in rows} == {(d, h) for d in (today, months_before(today, -3)) for h in now}
    assert len(rows) == 2 * len(now) and all(0 <= r.at_risk_probability <= 1 for r in rows)
    assert all(r.was_at_risk == (now[r.HCP_ID] if r.forecast_date == today else None) for r in rows)

    def loss(chance: float, happened: bool) -> float:
        chance = min(0.999, max(0.001, chance))
        return -math.log(chance if happened else 1 - chance)

    share = sum(before.values()) / len(before)
    tested = [r for r in rows if r.forecast_date == today]
    assert (sum(loss(r.at_risk_probability, r.was_at_risk) for r in tested)
            <= 0.8 * sum(loss(share, r.was_at_risk) for r in tested))


def test_back_test_ignores_later_activity(spark):
    """Dropping the last quarter's activity, but for what sets the date, leaves the back-test as it was."""
    feeds = load_feeds(spark, str(data_dir() / "sf0.001"))
    today = jobs.as_of_windows(spark, str(data_dir() / "sf0.001")).first().as_of_date
    known = months_before(today, 3)
    marker = feeds.sales.limit(1).withColumn("HCP_ID", F.lit(None).cast("string")).withColumn("Week_Start", F.lit(today))
    cut = feeds.replace(
        sales=feeds.sales.where(F.col("Week_Start") <= known).union(marker), kol=feeds.kol.where(F.col("Event_Date") <= known),
        calls=feeds.calls.where(F.col("Date") <= known),
        emails=feeds.emails.where(F.col("event_date") < known + datetime.timedelta(1)))
    all_rows, cut_rows = ({r.HCP_ID: r.at_risk_probability for r in at_risk_forecast(f).where(
        F.col("forecast_date") == today).collect()} for f in (feeds, cut))
    assert all_rows.keys() == cut_rows.keys()
    assert all(math.isclose(all_rows[h], cut_rows[h], abs_tol=1e-6) for h in all_rows)


def test_no_table_of_hcps_is_sent_to_every_task(spark):
    found = at_risk_forecast(load_feeds(spark, str(data_dir() / "sf0.001")))
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
