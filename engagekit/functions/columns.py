"""Column expressions shared by the operators.

Each helper returns a ``Column`` built from Spark built-ins only, so whole-stage
codegen covers it and no row leaves the JVM.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagekit.config import Cond, PersonaRule


def title_case(col: str | Column) -> Column:
    """Upper-case each letter that starts the value or follows white space; lower-case the rest.

    White space is kept (" active" becomes " Active") and null stays null.
    """
    parts = F.split(col, r"(?<=[\t\n\x0B\f\r])")  # initcap itself knows blanks only
    return (F.when(F.regexp_like(col, F.lit(r"[\t\n\x0B\f\r]")), F.array_join(F.transform(parts, F.initcap), ""))
            .otherwise(F.initcap(col)))


def guarded_ratio(num: str | Column, den: str | Column, scale: float = 100.0,
                  negative_on_zero: str = "zero") -> Column:
    """``(scale * num) / den`` with a zero-denominator rule.

    When ``den`` is 0 the result is ``scale`` if ``num`` is positive, else 0.0.
    ``negative_on_zero="null"`` instead gives null for a negative ``num`` over a
    zero ``den`` (the call attainment score). The ratio is never capped, and it
    is computed as ``(scale * num) / den`` so thresholds see the same value in
    every engine.
    """
    num, den = _c(num), _c(den)
    scaled = F.lit(float(scale)) * num
    if negative_on_zero == "null":
        return (F.when((den == 0) & (num == 0), F.lit(0.0))
                .when((den == 0) & (num > 0), F.lit(float(scale)))
                .otherwise(F.try_divide(scaled, den)))
    return (F.when(den == 0, F.when(num > 0, F.lit(float(scale))).otherwise(F.lit(0.0)))
            .otherwise(scaled / den))


def bucket_score(value: str | Column, cuts: Sequence[Column], scores: Sequence[int],
                 top: int) -> Column:
    """Score of the first cut the value is strictly below, else ``top``.

    A value equal to a cut goes up to the next bucket.
    """
    value = _c(value)
    expr = None
    for cut, score in zip(cuts, scores):
        cond = value < cut
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.lit(top) if expr is None else expr.otherwise(F.lit(top))


def lookup_score(value: str | Column, mapping: Iterable[tuple[int, int]], default: int) -> Column:
    """Map exact values to scores; anything else gets ``default``."""
    value = _c(value)
    expr = None
    for key, score in mapping:
        cond = value == key
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def count_true(*predicates: Column) -> Column:
    """Number of predicates that hold; a null predicate counts as false."""
    total = F.lit(0)
    for p in predicates:
        total = total + F.when(p, F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")


_OPS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "==": lambda c, v: c == v,
}


def rule_condition(conditions: Iterable[Cond]) -> Column:
    """AND of a rule's comparisons."""
    expr = F.lit(True)
    for cond in conditions:
        expr = expr & _OPS[cond.op](F.col(cond.column), F.lit(cond.value))
    return expr


def first_match(rules: Sequence[PersonaRule], default: str) -> Column:
    """Label of the first rule whose conditions all hold, else ``default``.

    A comparison with null is not true, so a rule touching a null value fails.
    """
    expr = None
    for rule in rules:
        cond = F.coalesce(rule_condition(rule.conditions), F.lit(False))
        expr = (F.when(cond, F.lit(rule.persona)) if expr is None
                else expr.when(cond, F.lit(rule.persona)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def in_tenure(period: str | Column, start: str | Column) -> Column:
    """True when the period is on or after the start date; false for a null start."""
    return F.coalesce(_c(period) >= _c(start), F.lit(False))


def missing_step(statuses: str | Column, seen: str, required: str) -> Column:
    """True when the status set holds ``seen`` but not ``required``; order is ignored."""
    statuses = _c(statuses)
    return F.array_contains(statuses, seen) & ~F.array_contains(statuses, required)


def utc_midnight(day: datetime.date) -> Column:
    """Timestamp literal for midnight UTC of ``day``, independent of the session zone."""
    return F.lit(datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc))


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def below_target(actual: str | Column, planned: str | Column, share: float = 0.7) -> Column:
    """True when actual falls strictly short of ``share`` of the plan."""
    return _c(actual) < F.lit(float(share)) * _c(planned)


def trailing(time_col: str | Column, start: datetime.date | None,
             end: datetime.date | None = None) -> Column:
    """Rows dated on or after ``start`` (no upper bound unless ``end``); null dates drop out.

    Dates compare as dates; for a timestamp column use the UTC-midnight bounds
    of ``operators.emails.event_window``.
    """
    col = _c(time_col)
    cond = col.isNotNull()
    if start is not None:
        cond = cond & (col >= F.lit(start))
    if end is not None:
        cond = cond & (col <= F.lit(end))
    return cond
