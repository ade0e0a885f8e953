"""Roster cleaning: case normalisation, survivorship and the active population.

The roster may hold several rows per HCP that disagree on spelling, status,
employment type or join date. Survivorship merges them into one canonical row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions import title_case

ROSTER_COLUMNS = ["HCP_ID", "Name", "City", "State", "Specialty",
                  "Employment_Type", "Status", "Join_Date"]
CARRIED = ["Name", "City", "State", "Specialty"]


def normalize_case(roster: DataFrame, cols=("Employment_Type", "Status")) -> DataFrame:
    """Title-case the label columns the flags are derived from; blanks are kept."""
    return roster.withColumns({c: title_case(c) for c in cols})


def canonical_roster(roster: DataFrame) -> DataFrame:
    """One row per distinct HCP_ID.

    Employment_Type is Permanent if any row title-cases to exactly 'Permanent',
    Status is Active if any row title-cases to exactly 'Active' (the two may
    come from different rows), Join_Date is the earliest non-null date. Name,
    City, State and Specialty come together from one row: the one with the
    earliest join date (nulls last), ties broken by the attributes themselves,
    so the pick is the same under any partitioning.
    """
    r = normalize_case(roster)
    pick_order = F.struct(F.col("Join_Date").isNull(), F.col("Join_Date"),
                          *[F.col(c) for c in CARRIED])
    agg = r.groupBy("HCP_ID").agg(
        F.bool_or(F.coalesce(F.col("Employment_Type") == "Permanent", F.lit(False))).alias("_perm"),
        F.bool_or(F.coalesce(F.col("Status") == "Active", F.lit(False))).alias("_active"),
        F.min("Join_Date").alias("Join_Date"),
        F.min_by(F.struct(*[F.col(c) for c in CARRIED]), pick_order).alias("_pick"),
    )
    return agg.select(
        "HCP_ID",
        *[F.col("_pick")[c].alias(c) for c in CARRIED],
        F.when(F.col("_perm"), F.lit("Permanent")).otherwise(F.lit("Temporary")).alias("Employment_Type"),
        F.when(F.col("_active"), F.lit("Active")).otherwise(F.lit("Terminated")).alias("Status"),
        "Join_Date",
    )


def active_entities(canonical: DataFrame) -> DataFrame:
    """HCP_ID and Join_Date of canonical rows whose Status is Active."""
    return canonical.filter(F.col("Status") == "Active").select("HCP_ID", "Join_Date")


def roster_keys(roster: DataFrame) -> DataFrame:
    """Distinct roster HCP_IDs, for membership tests against activity feeds."""
    return roster.select("HCP_ID").where(F.col("HCP_ID").isNotNull()).distinct()


def _disagree(col: Column) -> Column:
    """Values of a group are not all equal, null counted as a value.

    Computed from min, max and null counts, so memory per group is constant.
    """
    non_null = F.count(col)
    return (F.min(col) != F.max(col)) | ((non_null > 0) & (non_null < F.count(F.lit(1))))


def roster_conflict_audit(roster: DataFrame) -> DataFrame:
    """HCPs with two or more roster rows and which attributes disagree among them."""
    return (roster.groupBy("HCP_ID").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*[F.col(c) for c in ROSTER_COLUMNS])).alias("distinct_rows"),
        F.coalesce(_disagree(title_case("Status")), F.lit(False)).alias("status_conflict"),
        F.coalesce(_disagree(title_case("Employment_Type")), F.lit(False)).alias("employment_conflict"),
        F.coalesce(_disagree(F.col("Join_Date")), F.lit(False)).alias("join_date_conflict"),
        F.coalesce(_disagree(F.col("Name")), F.lit(False)).alias("name_conflict"),
    ).where(F.col("row_count") >= 2))
