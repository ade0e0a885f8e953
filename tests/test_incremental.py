"""Stored-table maintenance on small made-up batches: merges are idempotent."""

from __future__ import annotations

import datetime as dt

from engagekit.plans import incremental
from engagekit.plans.backfill import month_ends
from engagekit.sources.schemas import EMAIL_SCHEMA, ROSTER_SCHEMA

D = dt.date
UTC = dt.timezone.utc


def test_roster_merge_accumulates_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "roster")
    b1 = spark.createDataFrame([("1", "b", None, None, None, "temporary", "active", D(2021, 5, 1))], ROSTER_SCHEMA)
    b2 = spark.createDataFrame([("1", "a", None, None, None, "PERMANENT", "terminated", D(2020, 1, 1)),
                                ("2", "z", None, None, None, None, None, None)], ROSTER_SCHEMA)
    for batch in (b1, b2, b2):
        incremental.merge_roster_batch(spark, path, batch)
    got = {r.HCP_ID: r for r in incremental.read_current(spark, path).collect()}
    assert (got["1"].Employment_Type, got["1"].Status, got["1"].Join_Date, got["1"].Name) == (
        "Permanent", "Active", D(2020, 1, 1), "a")
    assert (got["2"].Employment_Type, got["2"].Status) == ("Temporary", "Terminated")


def test_event_append_skips_stored_duplicates(spark, tmp_path):
    path = str(tmp_path / "events")
    e1 = ("1", "T", dt.datetime(2024, 1, 1, tzinfo=UTC), "Sent", "C")
    e2 = ("1", "T", None, None, None)
    e3 = ("1", "T", dt.datetime(2024, 1, 2, tzinfo=UTC), "Opened", "C")
    b0 = spark.createDataFrame([e1, e1, e2], EMAIL_SCHEMA)
    b1 = spark.createDataFrame([e1, e2, e3], EMAIL_SCHEMA)
    incremental.append_new_events(spark, path, b0, 0)
    incremental.append_new_events(spark, path, b1, 1)
    incremental.append_new_events(spark, path, b1, 1)
    rows = sorted(incremental.read_events(spark, path).collect(), key=lambda r: str(r.event_date))
    assert len(rows) == 3


def test_events_are_moved_once_to_find_the_new_ones(spark, tmp_path):
    """One shuffle finds copies in the batch and in the stored table, after an aggregate on either side."""
    path = str(tmp_path / "events")
    batch = spark.createDataFrame([("1", "T", dt.datetime(2024, 1, 1, tzinfo=UTC), "Sent", "C")], EMAIL_SCHEMA)
    incremental.append_new_events(spark, path, batch, 0)
    lines = incremental.new_events(spark, path, batch, 1)._jdf.queryExecution().executedPlan().toString().splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 1 and "Aggregate" in lines[exchanges[0] + 1]


def test_month_ends():
    assert month_ends(D(2023, 11, 15), D(2024, 2, 1)) == [D(2023, 11, 30), D(2023, 12, 31), D(2024, 1, 31),
                                                          D(2024, 2, 29)]
