"""The command line: input locations, an as-of date and both outputs from one run."""

from __future__ import annotations

import datetime as dt

import pytest

from engagekit.__main__ import main
from engagekit.config import PersonaConfig
from engagekit.plans.persona import persona_table
from engagekit.sources import files
from engagekit.sources.schemas import PERSONA_SCHEMA
from engagekit.sources.tables import load_feeds
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir


def test_persona_command_writes_matching_outputs(spark, tmp_path):
    tables = str(data_dir() / "sf0.001")
    pq, csv = str(tmp_path / "p"), str(tmp_path / "c")
    main(["persona", "--tables", tables, "--parquet-out", pq, "--csv-out", csv,
          "--as-of", "2024-06-30", "--cap-at-as-of", "--exact-cuts"])
    want = spark_rows(persona_table(load_feeds(spark, tables),
                                    PersonaConfig(as_of=dt.date(2024, 6, 30), cap_at_as_of=True, exact_cuts=True)))
    assert_same(spark_rows(spark.read.parquet(pq)), want)
    assert_same(spark_rows(files.read_csv(spark, csv, PERSONA_SCHEMA)), want)


def test_report_command(spark, tmp_path):
    out = str(tmp_path / "r")
    main(["report", "kol_event_attendance", "--tables", str(data_dir() / "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_shuffle_sizing_follows_input_size(spark):
    from engagekit.session import input_bytes, suggested_shuffle_partitions
    size = input_bytes(spark, [str(data_dir() / "sf0.1")])
    assert size > 0
    assert suggested_shuffle_partitions(size) == max(8, -(-size // (128 * 1024 * 1024)))
    assert suggested_shuffle_partitions(10 * 1024 ** 4) == 81920


def test_missing_inputs_are_a_usage_error(tmp_path):
    with pytest.raises(SystemExit):
        main(["persona", "--roster", "r.csv", "--parquet-out", str(tmp_path / "p"), "--csv-out", str(tmp_path / "c")])
