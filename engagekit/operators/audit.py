"""Data-quality audits: row counts, orphaned activity, label values and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions import title_case


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per named frame: ``table_name``, ``row_count``.

    Each count is a global aggregate over its own input; the results are
    unioned, so all counts run in one job.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


def orphans(facts: dict[str, DataFrame], roster_keys: DataFrame) -> DataFrame:
    """Per activity feed: total rows, null-key rows, rows and distinct keys missing from the roster.

    Each feed is first reduced to one row per key with its row count (partial
    aggregation absorbs hot keys), so only distinct keys meet the roster.
    """
    known = roster_keys.select("HCP_ID", F.lit(True).alias("_known"))
    parts = []
    for name, df in facts.items():
        per_key = df.groupBy("HCP_ID").agg(F.count(F.lit(1)).alias("_n"))
        flagged = per_key.join(known, "HCP_ID", "left")
        orphan = F.col("HCP_ID").isNotNull() & F.col("_known").isNull()
        parts.append(flagged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("HCP_ID").isNull(), F.col("_n"))), F.lit(0)).alias("null_key_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
        ).select(F.lit(name).alias("table_name"), *[F.col(c).cast("bigint") for c in
                 ("total_rows", "null_key_rows", "orphan_rows", "orphan_keys")]))
    return reduce(DataFrame.unionByName, parts)


# (table, column, recognised-value test) for the free-text labels the jobs branch on.
LABEL_COLUMNS = (
    ("hcp_demographics", "Employment_Type", lambda c: title_case(c) == "Permanent"),
    ("hcp_demographics", "Status", lambda c: title_case(c) == "Active"),
    ("email_activity", "activity_status", lambda c: c.isin("Sent", "Delivered", "Opened")),
    ("calls", "Record_Type", lambda c: c.isin("Planned", "Actual")),
)


def label_profile(feeds) -> DataFrame:
    """Per (table, column, stored value): rows holding it and whether the jobs recognise it."""
    tables = feeds.named()
    parts = []
    for table, column, test in LABEL_COLUMNS:
        counted = tables[table].groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count",
            F.coalesce(test(F.col("value")), F.lit(False)).alias("recognized")))
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """The first ``n`` rows by a key: a top-k per task merged on the driver, never a full sort."""
    return df.orderBy(F.col(order_by).asc_nulls_first()).limit(n)
