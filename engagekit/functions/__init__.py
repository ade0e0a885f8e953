"""Reusable Column expressions; all are Spark built-ins, so they stay in codegen."""

from engagekit.functions.columns import (
    below_target,
    bucket_score,
    count_true,
    first_match,
    guarded_ratio,
    in_tenure,
    lookup_score,
    missing_step,
    rule_condition,
    title_case,
    trailing,
    utc_midnight,
)

__all__ = [
    "below_target", "bucket_score", "count_true", "first_match", "guarded_ratio", "in_tenure",
    "lookup_score", "missing_step", "rule_condition", "title_case", "trailing", "utc_midnight",
]
