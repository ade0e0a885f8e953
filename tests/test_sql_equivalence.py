"""Each batch job against an SQL statement of the same result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from engagekit.plans import jobs
from engagekit.plans.statements import names, statement
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_sql_statement(spark, name, folder):
    path = data_dir() / folder
    con = duck_for(path)
    want = duck_rows(con, statement(name))
    got = spark_rows(getattr(jobs, name)(spark, str(path)))
    assert_same(got, want)


@pytest.mark.parametrize("name", ["email_status_counts_24m", "persona_as_of_date", "persona_backfill_monthly"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    path = data_dir() / "sf0.01"
    want = duck_rows(duck_for(path), statement(name))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(getattr(jobs, name)(spark, str(path)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same(got, want)
