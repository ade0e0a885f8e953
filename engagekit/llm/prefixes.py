"""The prefix trie of a set of conversations: what they share from their first turn on.

Conversations are dealt to shards of bounded size. A shard holds a bitmap of conversations
for each turn at each position. Starting from all conversations, the members of a node are
intersected with the bitmap of a next turn, which yields a child with its number of members
and those that end there. Nodes of several shards meet by a key made of their turns.

Sums over subtrees need no walk from the bottom up. Each node belongs to its smallest
member, so every conversation owns the lower end of its path, and what it owns is counted
once at each node above. That is a second intersection with weighted members.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from engagekit.session import reliable_checkpoint

#: Turns of a shard, about, and of one conversation in a shard at most; longer conversations
#: go on in another one, so neither many nor long ones fill a task.
SHARD_TURNS, PIECE_TURNS = 8192, 256
#: Neighbouring conversations that stay in one shard; they often share turns.
NEIGHBOURS = 64
#: Characters by which turns with the same number and role are ordered; beyond them, digests decide.
ORDER_CHARS = 32

KEY = ["key_a", "key_b"]
NODES = pa.schema({name: pa.int64() for name in (
    *KEY, "parent_a", "parent_b", "depth", "members", "first_member", "words", "leaves", "saved")}
    | {"ends": pa.list_(pa.int64())})


def turn_codes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every turn as (conv, depth, code_a, code_b, before_a, before_b, words, is_last), the root included.

    Codes are 128 bits that stand for a turn at its position. The exclusive or of all codes
    down to a node is the node's key; ``before`` is that of the node above.
    """
    said = turns.select(
        "conv", "turn", "role", F.left("text", F.lit(ORDER_CHARS)).alias("start"), F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    # The root comes first: it has no number, and its role is null.
    root = ids.select("conv", *[F.lit(None).cast(said.schema[c].dataType).alias(c) for c in said.columns[1:]])
    path = Window.partitionBy("conv").orderBy(F.col("a").isNotNull(), "turn", "role", "start", "a", "b")
    placed = said.union(root).select("*", (F.row_number().over(path) - 1).cast("long").alias("depth"),
                                     F.lead(F.lit(False), 1, True).over(path).alias("is_last"))
    above = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)

    def code(*columns: str) -> Column:
        return F.when(F.col("depth") > 0, F.xxhash64(*columns)).otherwise(0)

    coded = placed.select("conv", "depth", code("depth", "a", "b").alias("code_a"), code("b", "a", "depth").alias("code_b"),
                          F.coalesce("words", F.lit(0)).alias("words"), "is_last")
    return coded.select("*", *[F.coalesce(F.bit_xor(f"code_{x}").over(above), F.lit(0)).alias(f"before_{x}") for x in "ab"])


def bits(places: np.ndarray, size: int) -> int:
    """A bitmap with ones at ``places``."""
    mask = np.zeros(size, np.uint8)
    mask[places] = 1
    return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")


def ones(bitmap: int) -> np.ndarray:
    """The places of a bitmap's ones."""
    packed = np.frombuffer(bitmap.to_bytes((bitmap.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def groups_of(*columns: np.ndarray) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Each distinct row of ``columns`` and where it stands."""
    order = np.lexsort(columns)
    if not len(order):
        return
    change = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    for rows in np.split(order, np.flatnonzero(change) + 1):
        yield tuple(int(c[rows[0]]) for c in columns), rows


def walk(table: pa.Table) -> pa.Table:
    """The nodes of one shard's conversations, by depth-first intersection."""
    table = table.sort_by([("conv", "ascending"), ("depth", "ascending")])
    column = {name: table[name].to_numpy() for name in table.column_names}
    conv, depth = column["conv"], column["depth"]
    begins = np.r_[True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1] + 1)]
    start, piece = np.flatnonzero(begins), np.cumsum(begins) - 1
    size = len(start)
    code = list(zip(column["code_a"].tolist(), column["code_b"].tolist()))

    index = {turn: bits(piece[rows], size)
             for turn, rows in groups_of(depth, column["code_a"], column["code_b"])}
    present = {at: bits(piece[rows], size) for (at,), rows in groups_of(depth)}
    last = np.flatnonzero(column["is_last"])
    ending = {at: bits(piece[last[rows]], size) for (at,), rows in groups_of(depth[last])}

    nodes = []
    rest = [(bits(rows, size), *above) for above, rows in
            groups_of(depth[start], column["before_a"][start], column["before_b"][start])]
    while rest:
        members, at, parent_a, parent_b = rest.pop()
        members &= present.get(at, 0)
        while members:
            first = (members & -members).bit_length() - 1
            row = start[first] + at - depth[start[first]]
            child = members & index[at, *code[row]]
            members ^= child
            held, ended = start[ones(child)], start[ones(child & ending.get(at, 0))]
            key = parent_a ^ code[row][0], parent_b ^ code[row][1]
            nodes.append((*key, parent_a, parent_b, at, len(held), conv[held[0]], column["words"][row],
                          column["leaves"][held].sum(), column["saved"][held].sum(), conv[ended]))
            rest.append((child, at + 1, *key))
    return pa.table([pa.array(values, kind) for values, kind in zip(zip(*nodes), NODES.types)], schema=NODES)


def intersect(turns: DataFrame, shards: int) -> DataFrame:
    """The nodes of every shard of ``turns``, which have the weights ``leaves`` and ``saved``."""
    place = F.xxhash64(F.floor(F.col("conv") / NEIGHBOURS), F.floor(F.col("depth") / PIECE_TURNS))
    return turns.groupBy(F.pmod(place, F.lit(shards)).alias("shard")).applyInArrow(walk, from_arrow_schema(NODES))


def end_digests(nodes: DataFrame) -> DataFrame:
    """(key_a, key_b, ends_sha256) for the nodes where conversations end.

    The ids are hashed one after another as they come in order, so a list may have any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, found = None, None, []
        for batch in batches:
            for *own, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if own == key:
                    digest.update(f",{conv}".encode())
                    continue
                if key:
                    found.append((*key, digest.hexdigest()))
                key, digest = own, sha256(str(conv).encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)
                found = []
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, digest.hexdigest())], names=names)

    names = [*KEY, "ends_sha256"]
    return (nodes.select(*KEY, F.explode("ends").alias("conv")).repartition(*KEY).sortWithinPartitions(*KEY, "conv")
            .mapInArrow(run, "key_a long, key_b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (key, turn, role, text).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns
    and ``parent_conv_id`` that of the beginning one turn shorter. ``n_convs`` counts the
    conversations, ``n_children`` the beginnings one turn longer, ``n_leaves`` those below
    that nothing continues. ``saved_tokens`` adds up, here and below, the words that need not
    be computed again for all but the first conversation. ``ends_sha256`` is the digest of
    the sorted, comma-joined ids of the conversations that end here.

    Turns are ordered by number, nulls first; equal numbers by role, then by text.
    A null role or text counts as empty, repeated rows as turns of their own. Rows without a
    key are left out. ``ids`` may name conversations without turns, which end at the root.
    """
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    known = rows.select("conv")
    if ids is not None:
        known = known.union(ids.where(F.col(key).isNotNull()).select(F.col(key).cast("long")))
    coded = reliable_checkpoint(turn_codes(rows, known.distinct()), "turns")
    shards = 1 + coded.count() // SHARD_TURNS
    found = reliable_checkpoint(
        intersect(coded.select("*", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")), shards), "shards")

    nodes = found.groupBy(*KEY).agg(
        F.sum("members").alias("n_convs"), F.min("first_member").alias("conv_id"),
        *[F.first(c).alias(c) for c in ("parent_a", "parent_b", "depth", "words")])
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")).agg(
        F.count("*").alias("n_children"))
    nodes = reliable_checkpoint(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "nodes")

    # What each conversation owns from a node downwards, and in all.
    lower, whole = Window.partitionBy("conv_id").orderBy(F.desc("depth")), Window.partitionBy("conv_id")
    weights = {"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}
    owned = nodes.select("*", *[F.sum(w).over(lower).alias(f"{name}_down") for name, w in weights.items()],
                         *[F.sum(w).over(whole).alias(f"{name}_all") for name, w in weights.items()])
    totals = nodes.groupBy(F.col("conv_id").alias("conv")).agg(*[F.sum(w).alias(name) for name, w in weights.items()])
    above = (intersect(coded.join(totals.where("leaves + saved > 0"), "conv"), shards)
             .groupBy(*KEY).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))

    def below(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) - F.col(f"{name}_all") + F.col(f"{name}_down")

    return (owned.join(above, KEY, "left").join(end_digests(found), KEY, "left")
            .join(parents, ["parent_a", "parent_b"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", below("leaves").alias("n_leaves"), below("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
