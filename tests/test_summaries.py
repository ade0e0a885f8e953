"""Answers from stored summaries against the rows that they stand for."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from engagekit.operators.asof import months_before
from engagekit.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_quantiles(spark, folder):
    path = str(data_dir() / folder)
    by_month = defaultdict(list)
    for row in spark.read.parquet(f"{path}/sales_weekly.parquet").collect():
        if row.Week_Start and row.Our_Brand_Sales is not None:
            by_month[row.Week_Start.replace(day=1)].append(row.Our_Brand_Sales)
    found = jobs.sales_rolling_quantiles(spark, path).collect()
    first, last = min(by_month), max(by_month)
    span = (last.year - first.year) * 12 + last.month - first.month + 1
    assert len(found) == len({r[:2] for r in found}) == sum(max(0, span - n + 1) for n in (1, 3, 12, 24))
    for end, months, rows, *cuts in found:
        values = sorted(v for i in range(months) for v in by_month.get(months_before(end, i), []))
        assert rows == len(values) and cuts == sorted(cuts)
        for p, cut in zip((0.2, 0.4, 0.6, 0.8), cuts):
            low, high = bisect.bisect_left(values, cut) + 1, bisect.bisect_right(values, cut)
            assert low <= high and low - max(1, 0.01 * rows) <= p * rows <= high + max(1, 0.01 * rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_overlap(spark, folder):
    path = str(data_dir() / folder)
    audiences, events = defaultdict(set), defaultdict(int)
    for row in spark.read.parquet(f"{path}/email_activity.parquet").select("campaign_id", "HCP_ID").collect():
        if row.campaign_id is not None:
            events[row.campaign_id] += 1
            audiences[row.campaign_id] |= {row.HCP_ID} - {None}
    chosen = min(events, key=lambda c: (-events[c], c))
    found = {r.campaign_id: (r.audience, r.shared_hcps) for r in jobs.campaign_audience_overlap(spark, path).collect()}
    assert found == {c: (len(audiences[c]), len(audiences[c] & audiences[chosen])) for c in events if c != chosen}


def test_large_audiences(spark):
    """Sets beyond the exact size, made up for the test."""
    from pyspark.sql import functions as F

    from engagekit.operators.summaries import audience_overlap, campaign_audiences

    people = spark.range(300_000)
    emails = (people.select(F.lit("a").alias("campaign_id"), F.col("id").cast("string").alias("HCP_ID"))
              .union(people.where("id >= 200000").select(F.lit("b"), F.col("id").cast("string")))
              .union(spark.range(1).select(F.lit("c"), F.lit(None).cast("string"))))
    found = {r.campaign_id: r for r in audience_overlap(campaign_audiences(emails), "a").collect()}
    assert abs(found["b"].audience - 100_000) <= 3_000 and abs(found["b"].shared_hcps - 100_000) <= 9_000
    assert (found["c"].audience, found["c"].shared_hcps) == (0, 0)
    assert audience_overlap(campaign_audiences(emails), "unknown").where("shared_hcps > 0").count() == 0
