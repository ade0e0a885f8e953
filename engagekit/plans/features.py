"""The per-HCP feature table behind the persona scores.

Each feed is reduced to one row per HCP by its own aggregate (partial
aggregation runs before every shuffle, so a hot HCP costs one row per task),
then the blocks are left-joined onto the canonical roster. How they are joined depends on
the number of roster rows. Up to a limit, the blocks are cut down to roster HCPs and sent to
every task, so the joins move no rows. Beyond it, the joins use the partitioning by HCP_ID
that the aggregates leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import PersonaConfig
from engagekit.operators.asof import Windows
from engagekit.operators.calls import call_coverage
from engagekit.operators.emails import email_feature_block
from engagekit.operators.kol import kol_features
from engagekit.operators.roster import canonical_roster
from engagekit.operators.sales import sales_features
from engagekit.sources.tables import Feeds

FEATURE_COLUMNS = [
    "HCP_ID", "Name", "Specialty", "Join_Date", "Status",
    "Total_Our_Sales_24m", "Total_Competitor_Sales_24m", "Avg_Weekly_Our_Sales_24m",
    "Sales_Volatility_24m", "Last_Sale_Date", "Email_Engagement_Score", "Last_Email_Open",
    "KOL_Count_24m", "Last_KOL_Event_Date", "Actual_Calls_12m", "Planned_Calls_12m",
    "Call_Coverage_12m",
]

# Missing or null numeric features become 0; last-seen dates stay null.
FEATURE_DEFAULTS = {
    "Total_Our_Sales_24m": 0.0, "Total_Competitor_Sales_24m": 0.0,
    "Avg_Weekly_Our_Sales_24m": 0.0, "Sales_Volatility_24m": 0.0,
    "Email_Engagement_Score": 0.0, "KOL_Count_24m": 0,
    "Actual_Calls_12m": 0.0, "Planned_Calls_12m": 0.0, "Call_Coverage_12m": 0.0,
}


#: Roster rows up to which the feature blocks, then no longer than the roster, are broadcast.
BROADCAST_ROWS = 100_000


def join_blocks(base: DataFrame, blocks: list[DataFrame], broadcast: bool) -> DataFrame:
    """``base`` with the columns of each block (one row per HCP_ID), null where it has no row.

    With ``broadcast``, which needs a ``base`` of bounded size, no block sends more rows
    than ``base`` has, whatever unknown keys it holds.
    """
    for block in blocks:
        if broadcast:
            known = F.broadcast(base.select("HCP_ID"))
            block = F.broadcast(block.join(known, "HCP_ID", "left_semi"))
        base = base.join(block, "HCP_ID", "left")
    return base


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls in the named columns with their defaults, keeping column types."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def feature_table(feeds: Feeds, windows: Windows, config: PersonaConfig,
                  canonical: DataFrame | None = None, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per distinct roster HCP with its sales, email, KOL and call features.

    The roster's rows are counted to choose the joins, which reads no columns.
    """
    canonical = canonical if canonical is not None else canonical_roster(feeds.roster)
    base = canonical.select("HCP_ID", "Name", "Specialty", "Join_Date", "Status")
    sales = sales_features(feeds.sales, windows.start_sales, windows.end)
    email = email_feature_block(feeds.emails, windows.start_email, windows.end, config.dedup_emails)
    kol = kol_features(feeds.kol, windows.start_kol, windows.end)
    calls = call_coverage(feeds.calls, windows.start_calls, windows.end).select(
        "HCP_ID", "Actual_Calls_12m", "Planned_Calls_12m", "Call_Coverage_12m")
    joined = join_blocks(base, [sales, email, kol, calls], feeds.roster.count() <= broadcast_rows)
    return fill_defaults(joined.select(*FEATURE_COLUMNS), FEATURE_DEFAULTS)
