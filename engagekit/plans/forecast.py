"""The chance that an HCP's persona will be At Risk one horizon later.

A persona rests on trailing windows, most of which are known ahead: the scores of a future
day are worked out from the activity so far, as if none followed. How often such a projection
comes true is learnt from the latest day whose outcome is known, by logistic regression.
Nothing dated after the day of the forecast is used, neither to project nor to learn.
"""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.config import PersonaConfig
from engagekit.operators.asof import months_before, resolve_windows
from engagekit.plans.persona import persona_as_of, run_personas
from engagekit.session import reliable_checkpoint
from engagekit.sources.tables import Feeds

RISK = "At Risk"
EXACT = PersonaConfig(exact_cuts=True)
#: Strength of the penalty on large weights, which keeps a small roster from being learnt by heart.
PENALTY = 0.001


def signals(config: PersonaConfig) -> dict[str, Column]:
    """What the forecast rests on: the projected persona, its flags and how near they are to turning."""
    def share(column: str, most: float = 100.0) -> Column:
        return F.least(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(most)) / most

    def yes(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    low = {"Sales_Score": config.low_sales_score, "Email_Engagement_Score": config.low_email_score,
           "Call_Attainment_Score": config.low_call_score, "KOL_Score": config.low_kol_score}
    return ({"at_risk": yes(F.col("persona") == RISK), "new": yes(F.col("persona") == config.default_persona)}
            | {f"low_{c}": yes(F.col(c) <= limit) for c, limit in low.items()}
            | {f"flags_{n}": yes(F.col("low_flags_sum") >= n) for n in range(1, len(low) + 1)}
            | {f"share_{c}": share(c) for c in low} | {"events": share("KOL_Count_24m", 4.0)})


def projected(feeds: Feeds, day: datetime.date, known: datetime.date) -> DataFrame:
    """(HCP_ID, signals) as of ``day``, from activity up to ``known``."""
    config = EXACT.with_(as_of=day, cap_at_as_of=True)
    run = run_personas(feeds, config, replace(resolve_windows(feeds.sales, feeds.kol, config), end=known))
    features = signals(config)
    rows = reliable_checkpoint(run.scored.select("HCP_ID", *[c.alias(name) for name, c in features.items()]), "signals")
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("HCP_ID", "features")


def at_risk_forecast(feeds: Feeds, months: int = 3) -> DataFrame:
    """(forecast_date, HCP_ID, at_risk_probability, was_at_risk) for the as-of date and ``months`` later.

    The first forecast is a back-test, made as if ``months`` earlier; ``was_at_risk`` tells
    how it turned out and is null for the second.
    """
    today = resolve_windows(feeds.sales, feeds.kol, EXACT).as_of
    before, earlier, later = (months_before(today, n) for n in (months, 2 * months, -months))
    if not feeds.roster.head(1):
        return feeds.roster.select(F.lit(today).alias("forecast_date"), "HCP_ID", F.lit(0.0).alias("at_risk_probability"),
                                   F.lit(None).cast("boolean").alias("was_at_risk"))
    # Outcomes have a row per HCP: few bytes as files, yet too many rows to send to every task.
    outcome = {day: reliable_checkpoint(persona_as_of(feeds, day).select(
        "HCP_ID", (F.col("persona") == RISK).alias("was_at_risk")), "outcomes").hint("merge") for day in (before, today)}
    seen = {day: projected(feeds, day, known) for day, known in ((before, earlier), (today, before), (later, today))}
    learner = LogisticRegression(labelCol="label", regParam=PENALTY, standardization=False)
    forecasts = []
    for day, learnt in ((today, before), (later, today)):
        examples = seen[learnt].join(outcome[learnt], "HCP_ID").withColumn("label", F.col("was_at_risk").cast("double"))
        model = learner.fit(examples)
        chance = vector_to_array("probability")[1] if model.numClasses > 1 else F.lit(0.0)
        known = outcome[day] if day == today else outcome[today].withColumn("was_at_risk", F.lit(None).cast("boolean"))
        forecasts.append(model.transform(seen[day]).join(known, "HCP_ID").select(
            F.lit(day).alias("forecast_date"), "HCP_ID", chance.alias("at_risk_probability"), "was_at_risk"))
    return forecasts[0].union(forecasts[1])
