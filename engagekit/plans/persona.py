"""The persona job: features, quintile cut points, scores and one persona per HCP.

Run shape (every step distributed; only scalars reach the driver):
  1. resolve the as-of date and window starts (one global max per feed) so
     the window filters are literals that reach the Parquet scans;
  2. build the feature table and materialise it in the shared checkpoint
     folder: the cut points and the scores then read the same bits, so a
     total equal to a cut point always scores up;
  3. compute four cut points (sketch or exact rank selection) on that table;
  4. score and classify with plain projections.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from engagekit.config import PersonaConfig
from engagekit.operators.asof import Windows, resolve_windows
from engagekit.operators.scoring import resolve_cuts, score_features
from engagekit.plans.features import feature_table
from engagekit.session import reliable_checkpoint
from engagekit.sources.schemas import PERSONA_COLUMNS
from engagekit.sources.tables import Feeds


@dataclass(frozen=True)
class PersonaRun:
    """A scored run: the full scored table plus the dates and cut points it used."""

    scored: DataFrame
    windows: Windows
    cuts: list[float]

    @property
    def table(self) -> DataFrame:
        """The 13 output columns, in order."""
        return select_output(self.scored)


def select_output(df: DataFrame, cols=PERSONA_COLUMNS) -> DataFrame:
    """The persona table columns in order, skipping any that are absent."""
    return df.select(*[c for c in cols if c in df.columns])


def run_personas(feeds: Feeds, config: PersonaConfig = PersonaConfig(), windows: Windows | None = None) -> PersonaRun:
    """Score every roster HCP and assign a persona (see module docstring).

    ``windows`` replaces the run dates that follow from the data and ``config``.
    """
    windows = windows or resolve_windows(feeds.sales, feeds.kol, config)
    features = reliable_checkpoint(feature_table(feeds, windows, config))
    cuts = resolve_cuts(features, config)
    return PersonaRun(score_features(features, cuts, windows.as_of, config), windows, cuts)


def persona_table(feeds: Feeds, config: PersonaConfig = PersonaConfig()) -> DataFrame:
    """The 13-column persona table."""
    return run_personas(feeds, config).table


def persona_as_of(feeds: Feeds, day: datetime.date, config: PersonaConfig = PersonaConfig()) -> DataFrame:
    """Persona table as of a past date: windows end at ``day``, exact cut points."""
    return persona_table(feeds, config.with_(as_of=day, cap_at_as_of=True, exact_cuts=True))
