"""Run settings of the persona job: windows, thresholds, score maps and rules.

Everything that shapes a score is data here, so a variant of the job (another
rule order, exact cut points, deduplicated emails, a historical as-of date) is
a different ``PersonaConfig`` rather than different code.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Cond:
    """One comparison of a persona rule, e.g. ``Cond("KOL_Score", ">=", 60)``."""

    column: str
    op: str  # one of <, <=, >, >=, ==
    value: float


def between(column: str, lo: float, hi: float) -> tuple[Cond, Cond]:
    """Inclusive range, as SQL BETWEEN."""
    return (Cond(column, ">=", lo), Cond(column, "<=", hi))


@dataclass(frozen=True)
class PersonaRule:
    """A persona assigned when every condition holds (a comparison with null fails)."""

    persona: str
    conditions: tuple[Cond, ...]


# Default rule order. The first rule that holds wins; "Unknown" is also the
# fallback. Low Engagement Stable comes after At Risk, and its conditions imply
# two or more low flags, so with this order it is never assigned.
DEFAULT_RULES: tuple[PersonaRule, ...] = (
    PersonaRule("Unknown", (Cond("tenure_days", "<", 180),)),
    PersonaRule("High Performer", (
        Cond("Sales_Score", ">=", 80), Cond("Email_Engagement_Score", ">=", 60),
        Cond("Call_Attainment_Score", ">=", 80), Cond("KOL_Score", ">=", 60))),
    PersonaRule("Growth Potential", (
        *between("Sales_Score", 50, 79), *between("Email_Engagement_Score", 40, 79),
        *between("Call_Attainment_Score", 50, 79), *between("KOL_Score", 20, 79))),
    PersonaRule("At Risk", (Cond("low_flags_sum", ">=", 2),)),
    PersonaRule("Low Engagement Stable", (
        Cond("Sales_Score", "<=", 40), Cond("Email_Engagement_Score", "<=", 20),
        Cond("Call_Attainment_Score", "<=", 30), Cond("KOL_Score", "<=", 20))),
)

# The same rules with Low Engagement Stable tested before At Risk, so that it
# can actually be assigned.
SWAPPED_RULES: tuple[PersonaRule, ...] = (
    DEFAULT_RULES[0], DEFAULT_RULES[1], DEFAULT_RULES[2], DEFAULT_RULES[4], DEFAULT_RULES[3],
)


@dataclass(frozen=True)
class PersonaConfig:
    """Parameters of one persona run.

    sales_months, email_months, kol_months, call_months: trailing window lengths
      in calendar months, counted back from the as-of date.
    as_of: pin the as-of date instead of deriving it from the data.
    cap_at_as_of: also drop activity dated after the as-of date (for
      historical runs; the default windows have no upper bound).
    exact_cuts: exact quintile cut points instead of a 1% rank-error sketch.
    dedup_emails: count each distinct email event once in engagement scores.
    """

    sales_months: int = 24
    email_months: int = 24
    kol_months: int = 24
    call_months: int = 12
    as_of: datetime.date | None = None
    cap_at_as_of: bool = False
    exact_cuts: bool = False
    quantile_accuracy: int = 100
    dedup_emails: bool = False
    cut_probabilities: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)
    # Score for a total below the i-th cut; at or above every cut gives top_score.
    bucket_scores: tuple[int, ...] = (20, 40, 60, 80)
    top_score: int = 100
    # KOL attendance count -> score; larger counts get kol_default_score.
    kol_score_map: tuple[tuple[int, int], ...] = ((0, 0), (1, 40), (2, 60), (3, 80))
    kol_default_score: int = 100
    # Low-signal thresholds: sales <= 40, email <= 30, call <= 40, KOL score == 0.
    low_sales_score: int = 40
    low_email_score: float = 30.0
    low_call_score: float = 40.0
    low_kol_score: int = 0
    rules: tuple[PersonaRule, ...] = field(default=DEFAULT_RULES)
    default_persona: str = "Unknown"

    def with_(self, **changes) -> "PersonaConfig":
        return replace(self, **changes)
