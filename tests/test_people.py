"""People under several HCP_IDs, and re-sent emails, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from engagekit.operators.emails import dedup_events, merge_resends
from engagekit.operators.people import duplicate_people
from engagekit.sources.schemas import EMAIL_SCHEMA, ROSTER_SCHEMA


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_people_match_all_pairs_comparison(spark):
    pick = random.Random(3)
    people = [(f"{i:03}", "".join(pick.choices("abé", k=pick.randint(1, 6))), pick.choice(["X", "y"])) for i in range(120)]
    group = {key: key for key, *_ in people}
    for key, name, state in people:
        for other, other_name, other_state in people:
            if state == other_state and one_edit(name, other_name) and group[key] != group[other]:
                low, high = sorted((group[key], group[other]))
                group = {k: low if g == high else g for k, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    rows = [(key, pick.choice(["Dr. ", " PROF  ", ""]) + name, None, pick.choice([state, state.swapcase()]), "Z", None, None, None)
            for key, name, state in people]
    rows += [("900", None, None, "X", "Z", None, None, None), ("901", "ab", None, None, "Z", None, None, None), rows[0]]
    got = duplicate_people(spark.createDataFrame(rows, ROSTER_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((k, g, sizes[g]) for k, g in group.items() if sizes[g] > 1)


def test_no_people_without_roster(spark):
    assert duplicate_people(spark.createDataFrame([], ROSTER_SCHEMA)).count() == 0


def test_merged_resends_are_whole_rows_and_stay_the_same(spark):
    noon = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    first = ("1", "T", noon, "Opened", None)
    undated, other_case = ("2", "T", None, "Opened", "C"), ("1", "T", noon, "opened", "C")
    again = ("1", "T", noon + dt.timedelta(seconds=3), "Opened", "A")
    rows = spark.createDataFrame([again, first, first, ("1", "T", None, "Opened", "A"), undated, undated, other_case], EMAIL_SCHEMA)
    key = ["HCP_ID", "transaction_id", "activity_status"]
    merged = merge_resends(rows, key)
    want = spark.createDataFrame([first, undated, other_case], EMAIL_SCHEMA)
    assert sorted(map(str, merged.collect())) == sorted(map(str, want.collect()))
    assert sorted(map(str, merge_resends(merged, key).collect())) == sorted(map(str, want.collect()))
    assert merge_resends(rows, EMAIL_SCHEMA.names).exceptAll(dedup_events(rows)).count() == 0
