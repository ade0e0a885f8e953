"""Scores, low-engagement signals and persona assignment over per-HCP features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.config import PersonaConfig
from engagekit.functions import bucket_score, count_true, first_match, guarded_ratio, lookup_score
from engagekit.operators.quantiles import approx_cut_points, cut_values, exact_cut_points


def sales_cut_points(features: DataFrame, config: PersonaConfig,
                     value_col: str = "Total_Our_Sales_24m") -> DataFrame:
    """Quintile cut points of the per-HCP totals: exact or within 1% rank error."""
    if config.exact_cuts:
        return exact_cut_points(features, value_col, config.cut_probabilities)
    return approx_cut_points(features, value_col, config.cut_probabilities, config.quantile_accuracy)


def resolve_cuts(features: DataFrame, config: PersonaConfig) -> list[float]:
    """The four cut points as literals (four numbers reach the driver); 0.0 when empty."""
    return cut_values(sales_cut_points(features, config), config.cut_probabilities)


def _as_col(v):
    return v if isinstance(v, Column) else F.lit(v)


def sales_score_col(cuts: Sequence, config: PersonaConfig, total: str = "Total_Our_Sales_24m"):
    """20/40/60/80 for the first cut the total is strictly below, else 100.

    Cuts are numbers (one run) or columns (one set per as-of date).
    """
    cut_cols = [c if isinstance(c, Column) else F.lit(float(c)) for c in cuts]
    return bucket_score(total, cut_cols, config.bucket_scores, config.top_score).cast("int")


def kol_score_col(config: PersonaConfig, count: str = "KOL_Count_24m"):
    """0, 40, 60, 80 for 0-3 attendances, 100 for more."""
    return lookup_score(count, config.kol_score_map, config.kol_default_score).cast("int")


def call_score_col(actual: str = "Actual_Calls_12m", planned: str = "Planned_Calls_12m"):
    """(100 * actual) / planned; 100 or 0 when nothing was planned, null for negative actuals."""
    return guarded_ratio(actual, planned, 100.0, negative_on_zero="null")


def tenure_col(as_of, join: str = "Join_Date"):
    """Days from the join date to the as-of date (a date or a date column); negative for
    future joins, null without a date."""
    return F.datediff(_as_col(as_of), F.col(join)).cast("int")


def low_flags_col(config: PersonaConfig):
    """How many of the four low-engagement signals hold (null counts as not holding)."""
    return count_true(
        F.col("Sales_Score") <= config.low_sales_score,
        F.col("Email_Engagement_Score") <= config.low_email_score,
        F.col("Call_Attainment_Score") <= config.low_call_score,
        F.col("KOL_Score") == config.low_kol_score,
    )


def persona_col(config: PersonaConfig):
    """First rule of ``config.rules`` that holds, else the default persona."""
    return first_match(config.rules, config.default_persona)


def score_features(features: DataFrame, cuts: Sequence, as_of, config: PersonaConfig) -> DataFrame:
    """Add Sales_Score, KOL_Score, Call_Attainment_Score, tenure_days, low_flags_sum and persona.

    Pure projections over the feature table: no shuffle.
    """
    scored = features.withColumns({
        "Sales_Score": sales_score_col(cuts, config),
        "KOL_Score": kol_score_col(config),
        "Call_Attainment_Score": call_score_col(),
        "tenure_days": tenure_col(as_of),
    })
    scored = scored.withColumn("low_flags_sum", low_flags_col(config))
    return scored.withColumn("persona", persona_col(config))
