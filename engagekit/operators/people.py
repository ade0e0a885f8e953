"""People who are registered under several HCP_IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.operators.components import connected_components
from engagekit.session import reliable_checkpoint

PLACE = ["state", "specialty"]


def name_key(name: str) -> Column:
    """The name in lower case with single blanks, without a leading title."""
    words = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.regexp_replace(words, r"^(dr|prof)\.? ", "")


def duplicate_people(roster: DataFrame) -> DataFrame:
    """(HCP_ID, person_id, id_count) of every HCP_ID that shares its person with another.

    Two HCP_IDs match if they have the same state and specialty, in any letter case, and
    names that are equal or differ by one inserted, deleted or replaced character. Matches
    chain. Rows with a null in any of the three match nothing.

    Names that differ by a replaced character are equal without it, and a name that lacks
    a character equals the other without it. So each name is looked up under the texts
    that remain when one character is left out, and no two names are ever compared. Each
    match links to the smallest HCP_ID under a text, never all pairs.
    """
    rows = reliable_checkpoint(
        roster.select("HCP_ID", F.lower("State").alias("state"), F.lower("Specialty").alias("specialty"),
                      name_key("Name").alias("name"))
        .dropna().where("name <> ''").distinct(), "names")
    names = rows.groupBy(*PLACE, "name").agg(F.min("HCP_ID").alias("first"))
    same_name = rows.join(names, [*PLACE, "name"]).select(F.col("HCP_ID").alias("a"), F.col("first").alias("b"))

    at = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")
    shorter = names.select(*PLACE, "name", "first", at).select(
        *PLACE, "first", "at",
        F.concat(F.expr("left(name, at - 1)"), F.expr("substring(name, at + 1)")).alias("rest"))
    least = shorter.groupBy(*PLACE, "rest", "at").agg(F.min("first").alias("least"), F.count("*").alias("n"))
    replaced = (shorter.join(least.where("n > 1"), [*PLACE, "rest", "at"])
                .select(F.col("first").alias("a"), F.col("least").alias("b")))
    whole = names.select(*PLACE, F.col("name").alias("rest"), F.col("first").alias("b"))
    inserted = shorter.join(whole, [*PLACE, "rest"]).select(F.col("first").alias("a"), "b")

    edges = same_name.union(replaced).union(inserted).where("a <> b").distinct()
    people = connected_components(reliable_checkpoint(edges, "same-people"))
    sizes = people.groupBy("root").agg(F.count("*").alias("id_count"))
    return people.join(sizes, "root").select(F.col("node").alias("HCP_ID"), F.col("root").alias("person_id"), "id_count")
