"""The prefix trie of a set of conversations, with totals over every subtree.

A node is a distinct sequence of opening turns, and its members are the conversations that start
with it. Turns are numbered, and prefixes told apart, by running sums over sorted stretches of a
conversation, so a conversation may be longer than one task should hold.

Neighbouring nodes with the same members form a chain, and a chain with two or more members either
forks or has members that end in it. So the forest of chains has at most twice as many nodes as
conversations, and the number of members tells how much hangs below each. Totals are taken on this
forest by centroid decomposition: every component is split at the node that leaves at most half of
the members on each side, the totals of the parts below it are added up, and the sum is handed to
all nodes on the path from the centroid to the component's top. After about log2(members) rounds
each node has its total.

Subtrees of fewer than ``SUBTREE`` conversations are worked out side by side in groups. The few
chains above them follow in one task, with those subtrees' totals as leaves. There are at most
as many branches of such chains as there are times ``SUBTREE`` conversations.

Turns are sorted by turn (null first), role and text; a null role or text counts as empty.
Repeated rows count as turns of their own. Conversations without turns are members of the root
only. An empty table has no nodes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.store import stored

# Conversations below which a whole subtree is one unit of work.
SUBTREE = 50_000
# 32-bit parts of a turn's digest that are summed to tell prefixes apart.
LANES = 6
WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes``: one row per node; ``ends``: the conversations (``conv_id``) that end at each ``node``."""

    nodes: DataFrame
    ends: DataFrame


def subtree_totals(parent: np.ndarray, depth: np.ndarray, members: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one row per node) over every node's subtree, by centroid decomposition.

    ``parent`` is -1 at tops, and ``members`` counts what hangs below a node, itself included.
    """
    n, nodes = len(parent), np.arange(len(parent))
    totals, left = values.copy(), members.astype(np.int64)
    up = np.where(parent < 0, nodes, parent)  # within a component; tops and finished nodes point to themselves
    done = np.zeros(n, bool)
    while not done.all():
        top = up.copy()
        while True:
            further = top[top]
            if (further == top).all():
                break
            top = further
        # The centroid: of the nodes that hold half of the component's members, the one holding fewest.
        half = np.flatnonzero(~done & (2 * left >= left[top]))
        half = half[np.lexsort((-depth[half], left[half], top[half]))]
        centre = half[np.unique(top[half], return_index=True)[1]]
        # ``totals`` of a centroid already holds itself and all earlier cuts below it; add the open parts.
        component = np.zeros((n, values.shape[1]), values.dtype)
        is_centre = np.zeros(n, bool)
        is_centre[centre] = True
        below = is_centre[up] & ~is_centre & ~done
        part = np.where(below | is_centre, nodes, up)
        while True:
            further = part[part]
            if (further == part).all():
                break
            part = further
        np.add.at(component, part[~done], values[~done])
        heads = np.flatnonzero(below)
        fresh = values[centre].copy()
        place = np.zeros(n, np.int64)
        place[centre] = np.arange(len(centre))
        np.add.at(fresh, place[up[heads]], component[heads])
        # Hand the sums, and take the members, along the way from each centroid to its top.
        totals[centre] += fresh - values[centre]
        walk, carried, gone = up[centre], fresh, left[centre].copy()
        moving = centre != top[centre]
        while moving.any():
            walk, carried, gone = walk[moving], carried[moving], gone[moving]
            totals[walk] += carried
            left[walk] -= gone
            moving = up[walk] != walk
            walk = np.where(moving, up[walk], walk)
        up[heads] = heads
        up[centre] = centre
        done[centre] = True
    return totals


def _running(df: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add running sums over each conversation's rows in order, one sorted stretch at a time."""
    order = Window.partitionBy("conv_id", "stretch").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    parts = df.groupBy("conv_id", "stretch").agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    parts = parts.select("conv_id", "stretch", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"{n}_before") for n in sums], *[F.sum(f"_{n}").over(whole).alias(f"{n}_all") for n in sums])
    return df.join(parts, ["conv_id", "stretch"]).withColumns({n: F.col(f"{n}_before") + F.sum(c).over(order) for n, c in sums.items()}).drop(*[f"{n}_before" for n in sums])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0, in order), ``role`` and ``text`` of every turn, nulls as empty."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return _numbered(filled).select("conv_id", (F.col("number") - 1).alias("place"), "role", "text")


def _numbered(filled: DataFrame) -> DataFrame:
    """Add ``seq`` (place in the sorted table), ``stretch`` (its sorted part), and the ``number`` of each turn."""
    keys = ["conv_id", "turn", "role", "text"]
    ordered = filled.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("seq", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("stretch", F.shiftright("seq", 33)), "ordered-turns")
    # Places within a stretch are known from the first one, so numbering needs no window over rows.
    spans = ordered.groupBy("conv_id", "stretch").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("conv_id").orderBy("stretch")
    spans = spans.select("conv_id", "stretch", "first", (F.sum("n").over(order) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("conv_id")).alias("length"))
    return ordered.join(spans, ["conv_id", "stretch"]).withColumn("number", F.col("seq") - F.col("first") + F.col("before") + 1).drop("first", "before")


def _prefix(sums: list[Column], depth: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(",", depth.cast("string"), *[s.cast("string") for s in sums]), 256))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree: int = SUBTREE) -> Trie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists more ``conv_id`` values that count although they may have no turns.
    Nodes have ``node`` (a digest), ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the words that need not be read
    again when the members of a node share its last turn, summed over the subtree.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    filled = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    item = F.sha2(F.concat_ws(":", F.col("number").cast("string"), F.length("role").cast("string"), "role", "text"), 256)
    digests = _numbered(filled).select("conv_id", "stretch", "seq", "number", "length", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), item.alias("item"))
    lanes = {f"s{i}": F.conv(F.substring("item", 8 * i + 1, 8), 16, 10).cast("long") for i in range(LANES)}
    rows = _running(digests.withColumns({f"x{i}": c for i, c in enumerate(lanes.values())}), {**{f"s{i}": F.col(f"x{i}") for i in range(LANES)}, "read": F.col("words")})
    none = [F.lit(0).cast("long")] * LANES
    steps = rows.select(
        "conv_id", F.col("number").alias("depth"), "words", "read", (F.col("number") == F.col("length")).alias("last"),
        _prefix([F.col(s) for s in lanes], F.col("number")).alias("node"),
        _prefix([F.col(f"s{i}") - F.col(f"x{i}") for i in range(LANES)], F.col("number") - 1).alias("parent"),
    )
    ids = turns.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id")).distinct()
    busy = turns.select("conv_id").distinct().withColumn("has", F.lit(True))
    zero = F.lit(0).cast("long")
    roots = ids.join(busy, "conv_id", "left").select("conv_id", zero.alias("depth"), zero.alias("words"), zero.alias("read"), F.col("has").isNull().alias("last"), _prefix(none, zero).alias("node"), F.lit(None).cast("binary").alias("parent"))
    steps = stored(steps.unionByName(roots), "conversation-steps")

    nodes = stored(steps.groupBy("node", "depth", "parent", "words", "read").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("above"))
    forks = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    full = stored(nodes.join(above, "parent", "left").join(forks, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-edges")

    # A chain is named by its smallest member and its number of members.
    chain = ["conv_id", "n_convs"]
    saved = F.sum((F.col("n_convs") - 1) * F.col("words"))
    chains = full.groupBy(*chain).agg(
        F.min("depth").alias("depth"), F.min(F.col("read") - F.col("words")).alias("read_before"), saved.alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"),
        F.min_by("node", "depth").alias("node"), F.min_by("parent_conv_id", "depth").alias("up_conv_id"), F.min_by("above", "depth").alias("up_n_convs"),
    )
    totals = _totals(stored(chains, "trie-chains"), steps, subtree)
    out = full.join(totals, chain).select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("total_leaves").alias("n_leaves"),
        (F.col("total_saved") - (F.col("n_convs") - 1) * (F.col("read") - F.col("words") - F.col("read_before"))).alias("saved_tokens"),
    )
    return Trie(out, steps.filter("last").select("node", "conv_id"))


def _totals(chains: DataFrame, steps: DataFrame, subtree: int) -> DataFrame:
    """``total_saved`` and ``total_leaves`` below each chain, with ``read_before``."""
    schema = "conv_id long, n_convs long, total_saved long, total_leaves long"

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        own = pd.MultiIndex.from_frame(part[["conv_id", "n_convs"]])
        parent = own.get_indexer(pd.MultiIndex.from_frame(part[["up_conv_id", "up_n_convs"]].fillna(-1).astype("int64"))) if len(part) else np.zeros(0, np.int64)
        sums = subtree_totals(parent, part["depth"].to_numpy(), part["n_convs"].to_numpy(), part[["saved", "leaves"]].to_numpy(np.int64))
        return pd.DataFrame({"conv_id": part["conv_id"], "n_convs": part["n_convs"], "total_saved": sums[:, 0], "total_leaves": sums[:, 1]})

    # A chain of one member ends without a fork: nothing is saved there, and it holds one leaf.
    single = chains.filter("n_convs = 1").select("conv_id", "n_convs", F.lit(0).cast("long").alias("total_saved"), F.lit(1).cast("long").alias("total_leaves"))
    lone = chains.filter("n_convs = 1").groupBy(F.col("up_conv_id").alias("conv_id"), F.col("up_n_convs").alias("n_convs")).agg(F.count(F.lit(1)).alias("more"))
    shared = chains.filter("n_convs > 1").join(lone, ["conv_id", "n_convs"], "left").withColumn("leaves", F.col("leaves") + F.coalesce("more", F.lit(0))).drop("more")
    shared = stored(shared, "trie-shared")

    small = F.col("n_convs") < subtree
    tops = shared.filter(small & (F.col("up_n_convs").isNull() | (F.col("up_n_convs") >= subtree)))
    # Each conversation passes through at most one top, so this tells the subtree of every chain.
    inside = steps.select("node", "conv_id").join(tops.select("node", F.xxhash64("node").alias("top")), "node").select("conv_id", "top")
    groups = max(1, -(-shared.count() // subtree))
    low = shared.filter(small).join(inside, "conv_id").withColumn("part", F.pmod("top", F.lit(groups)))
    low = stored(low.groupBy("part").applyInPandas(solve, schema), "trie-low")

    hung = tops.select("conv_id", "n_convs", "up_conv_id", "up_n_convs").join(low, ["conv_id", "n_convs"]).groupBy(F.col("up_conv_id").alias("conv_id"), F.col("up_n_convs").alias("n_convs")).agg(F.sum("total_saved").alias("s"), F.sum("total_leaves").alias("l"))
    high = shared.filter(~small).join(hung, ["conv_id", "n_convs"], "left").withColumns({"saved": F.col("saved") + F.coalesce("s", F.lit(0)), "leaves": F.col("leaves") + F.coalesce("l", F.lit(0))}).drop("s", "l")
    high = high.withColumn("part", F.lit(0)).groupBy("part").applyInPandas(solve, schema)
    return single.unionByName(low).unionByName(high).join(chains.select("conv_id", "n_convs", "read_before"), ["conv_id", "n_convs"])
