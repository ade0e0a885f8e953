"""The five input feeds as one bundle, loaded from Parquet tables or typed CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.schemas import FEED_SCHEMAS


@dataclass(frozen=True)
class Feeds:
    """Roster plus the four activity feeds, with their declared column names."""

    roster: DataFrame
    sales: DataFrame
    emails: DataFrame
    calls: DataFrame
    kol: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {"hcp_demographics": self.roster, "sales_weekly": self.sales,
                "email_activity": self.emails, "calls": self.calls, "kol_events": self.kol}

    def replace(self, **frames: DataFrame) -> "Feeds":
        current = {"roster": self.roster, "sales": self.sales, "emails": self.emails,
                   "calls": self.calls, "kol": self.kol}
        current.update(frames)
        return Feeds(**current)


def conform(df: DataFrame, feed: str) -> DataFrame:
    """The feed's declared columns, bound by position and cast to the declared types."""
    return df.select(*[F.col(f"`{stored}`").cast(f.dataType).alias(f.name)
                       for stored, f in zip(df.columns, FEED_SCHEMAS[feed].fields, strict=False)])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """The five feeds from Parquet tables named after them in ``folder``."""
    t = {name: conform(read_table(spark, folder, name), name) for name in FEED_SCHEMAS}
    return Feeds(t["hcp_demographics"], t["sales_weekly"], t["email_activity"],
                 t["calls"], t["kol_events"])
