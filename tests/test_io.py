"""CSV readers bind by position with declared types; sinks replace their target whole."""

from __future__ import annotations

import datetime as dt
import glob

from engagekit.sources import files
from engagekit.sources.schemas import PERSONA_SCHEMA
from tests.compare import assert_same, spark_rows


def test_roster_csv_binds_by_position(spark, tmp_path):
    # Made-up roster drop: renamed header, an empty key, an unparseable date, a quoted comma.
    (tmp_path / "r.csv").write_text(
        "id,full_name,town,region,field,emp,state,joined\n"
        ',Dr. A,"Springs, North",ST,Oncology, PERMANENT ,active,2023/01/02\n'
        "42,Dr. B,X,Y,Z,Temporary,Active,2021-05-01\n")
    rows = sorted(files.read_roster(spark, str(tmp_path / "r.csv")).collect(), key=lambda r: str(r.HCP_ID))
    assert rows[0].HCP_ID == "42" and rows[0].Join_Date == dt.date(2021, 5, 1)
    assert rows[1].HCP_ID is None and rows[1].Join_Date is None
    assert rows[1].City == "Springs, North" and rows[1].Employment_Type == " PERMANENT "


def test_calls_csv_empty_numbers_are_null(spark, tmp_path):
    (tmp_path / "c.csv").write_text(
        "HCP_ID,Date,Record_Type,Planned_Calls,Actual_Calls,Call_Purpose,Quarter\n"
        "1,2024-01-01,Planned,12.0,,Detailing,2024-Q1\n1,2024-01-02,Actual,,-1.0,,2024-Q1\n")
    rows = files.read_calls(spark, str(tmp_path / "c.csv")).orderBy("Date").collect()
    assert (rows[0].Planned_Calls, rows[0].Actual_Calls) == (12.0, None)
    assert (rows[1].Planned_Calls, rows[1].Actual_Calls, rows[1].Call_Purpose) == (None, -1.0, None)


def test_email_timestamps_round_trip_to_the_microsecond(spark, tmp_path):
    utc = dt.timezone.utc
    df = spark.createDataFrame(
        [("1", "T", dt.datetime(2024, 3, 10, 1, 2, 3, 456789, tzinfo=utc), "Opened ", "C"),
         ("1", "T", None, None, None)],
        "HCP_ID string, transaction_id string, event_date timestamp, activity_status string, campaign_id string")
    files.write_csv_direct(df, str(tmp_path / "e"))
    assert_same(spark_rows(files.read_emails(spark, str(tmp_path / "e"))), spark_rows(df))


def _persona_rows(spark, tag):
    row = ("A,1", f'Dr. "{tag}"', " Onc ", "Active", dt.date(2020, 1, 1), 0.1 + 0.2, 100, 1 / 3, None, 2, 60, 5,
           "Unknown")
    return spark.createDataFrame([row, ("B", None, None, "Terminated", None, 0.0, 20, 0.0, 0.0, 0, 0, None,
                                        "At Risk")], PERSONA_SCHEMA)


def test_parquet_sink_replaces_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "out")
    files.write_parquet(_persona_rows(spark, "old").union(_persona_rows(spark, "older")), target)
    new = _persona_rows(spark, "new")
    files.write_parquet(new, target)
    files.write_parquet(new, target)
    assert_same(spark_rows(spark.read.parquet(target)), spark_rows(new))


def test_csv_sink_replaces_with_headers_in_every_file(spark, tmp_path):
    target = str(tmp_path / "csv")
    files.write_csv(_persona_rows(spark, "old").repartition(3), target)
    new = _persona_rows(spark, "new").repartition(2)
    files.write_csv(new, target)
    parts = glob.glob(f"{target}/*.csv")
    assert parts and all(open(p).readline().startswith("HCP_ID,Name,") for p in parts if open(p).read())
    assert_same(spark_rows(files.read_csv(spark, target, PERSONA_SCHEMA)), spark_rows(new))
