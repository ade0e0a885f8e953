"""The prefix trie against brute force on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from engagekit.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words string"


def brute(turns: list[tuple], ids: set[int]) -> set[tuple]:
    said = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [t[2:] for t in sorted(own)] for conv, own in said.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node)).encode())
             .hexdigest()) for node, convs in members.items()}


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Shared beginnings, a crowd of copies, long conversations, nulls and repeated turns."""
    rng = random.Random(8)
    found = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 7)):
            found.append((conv, turn, ("user", "assistant")[turn % 2], " ".join(["word"] * rng.randrange(3))))
    for conv in range(200, 260):
        found += [(conv, 0, "user", "hello there"), (conv, 1, "assistant", "good day to you")]
    for conv in (300, 301, 302):
        found += [(conv, turn, "user", f"turn {turn % 7}" if turn != 50 else f"own {conv}") for turn in range(70)]
    found += [(310, None, "user", "before"), (310, None, "user", None), (310, 1, None, "x"), (None, 1, "user", "lost"),
              (311, 2, "user", "x" * 100_000), (311, 1, None, None), (312, -5, "user", "x"), found[0]]
    return found


@pytest.mark.parametrize(("shard", "piece"), [(8192, 256), (40, 16)])
def test_trie(spark, turns, monkeypatch, shard, piece):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefixes, "PIECE_TURNS", piece)
    table = spark.createDataFrame([(*t, "a", "b") for t in turns], SCHEMA)
    ids = spark.createDataFrame([(999,), (0,), (None,)], "conv_id long")
    found = prefixes.prefix_trie(table, ids).collect()
    expected = brute(turns, {999, 0})
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_empty(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
