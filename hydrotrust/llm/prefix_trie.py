"""The trie of shared conversation beginnings, with totals of every subtree.

A node is a distinct sequence of first turns.  Its key is the sum of the hashes
of its turns, each hashed with its place, so that all keys of a conversation are
running sums and a node's parent is its key less its last turn's hash.

Totals come from parallel tree contraction.  Each round rakes the leaves, whose
totals are final, into their parents, and compresses chains by taking out nodes
between their only child and their parent.  A tree of any depth is so used up in
a number of rounds that grows with the logarithm of its size.  The nodes taken
out get their totals afterwards, last ones first, from the child that stood in
for them.  Rounds are joins and sums on node keys with map-side combining; every
round is written, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotrust.session import discard, materialise

KEY = "decimal(38,0)"

#: Turns of a conversation that are summed by one task; longer ones are spread over several.
TURNS_PER_TASK = 4096


def _turn_hash(*columns: str | Column) -> Column:
    """96 bits: keys differ between the nodes of any real corpus, and a billion turns sum up without overflow."""
    high = F.xxhash64(*columns).cast(KEY) * F.lit(2**32).cast(KEY)
    return (high + F.pmod(F.xxhash64(F.lit("low"), *columns), F.lit(2**32)).cast(KEY)).cast(KEY)


def turn_nodes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``chars`` of the last text for every beginning of every conversation.

    ``turns`` has ``conv_id``, ``place`` (1, 2, ... in each conversation), ``role``
    and ``text``; missing roles and texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = turns.select(
        "conv_id", F.col("place").cast("long").alias("depth"), _turn_hash("place", F.coalesce("role", F.lit("")), text).alias("hash"),
        F.length(text).cast("long").alias("chars"), F.floor(F.col("place") / TURNS_PER_TASK).alias("part"),
    )
    parts = hashed.groupBy("conv_id", "part").agg(F.sum("hash").cast(KEY).alias("sum"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).cast(KEY).alias("before"))
    up_to = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    node = (F.col("before") + F.sum("hash").over(up_to)).cast(KEY)
    rows = hashed.join(before, ["conv_id", "part"]).withColumn("node", node)
    return rows.select("conv_id", "depth", "node", (F.col("node") - F.col("hash")).cast(KEY).alias("parent"), "chars")


def subtree_totals(tree: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``node`` and the sum of each measure over its subtree, itself included.

    ``tree`` has ``node``, ``parent`` (NULL for roots) and the ``measures`` (long).
    """
    edges = {m: f"{m}_of_taken_out" for m in measures}
    kids = tree.where("parent is not null").select(F.col("parent").alias("node"), F.lit(False).alias("leaf")).distinct()
    alive = tree.select("node", "parent", *measures, *[F.lit(0).cast("long").alias(e) for e in edges.values()])
    alive = materialise(alive.join(kids, "node", "left").fillna({"leaf": True}), "tree")
    rounds, finished, stand_ins = [alive], [], []
    while True:
        finished.append(alive.where("leaf").select("node", *measures))
        if alive.where("not leaf").isEmpty():
            break
        alive = materialise(_contracted(alive, edges, len(rounds)), "tree")
        rounds.append(alive)
        added = [F.col(f"add_{m}").alias(m) for m in measures]
        stand_ins.append(alive.where("taken_out is not null").select(F.col("taken_out").alias("node"), F.col("node").alias("child"), *added))

    totals = reduce(DataFrame.union, finished)
    expanded = []
    for taken_out in reversed(stand_ins):
        known = totals.select(F.col("node").alias("child"), *[F.col(m).alias(f"below_{m}") for m in measures])
        sums = [(F.col(m) + F.col(f"below_{m}")).alias(m) for m in measures]
        expanded.append(materialise(taken_out.join(known, "child").select("node", *sums), "expanded"))
        totals = totals.union(expanded[-1])
    result = materialise(totals, "totals")
    discard(*rounds, *expanded)
    return result


def _contracted(alive: DataFrame, edges: dict[str, str], turn: int) -> DataFrame:
    """One round: leaves go into their parents, and nodes of chains into their only child."""
    leaf = F.col("leaf")
    below = alive.groupBy(F.col("parent").alias("node")).agg(
        *[F.sum(F.when(leaf, F.col(m) + F.col(e)).otherwise(0)).alias(f"raked_{m}") for m, e in edges.items()],
        F.count_if(~leaf).alias("inner"),
        F.max(F.when(~leaf, F.col("node"))).alias("child"),
    )
    raked = alive.where(~leaf).join(below, "node").withColumns(
        {m: F.col(m) + F.col(f"raked_{m}") for m in edges} | {"leaf": F.col("inner") == 0}
    )
    # Of neighbours in a chain at most one goes: the one with the greatest hash, which differs by round.
    order = {c: F.xxhash64(F.lit(turn), c) for c in ("node", "parent", "child")}
    goes = (F.col("inner") == 1) & F.col("parent").isNotNull() & (order["node"] > F.greatest(order["parent"], order["child"]))
    raked = raked.withColumn("goes", F.coalesce(goes, F.lit(False)))
    gone = raked.where("goes").select(
        F.col("child").alias("node"), F.col("node").alias("taken_out"), F.col("parent").alias("above"),
        *[F.col(m).alias(f"own_{m}") for m in edges], *[F.col(e).alias(f"own_{e}") for e in edges.values()],
    )
    left = raked.where("not goes").select("node", "parent", "leaf", *edges, *edges.values())
    moved = {"parent": F.coalesce("above", "parent")}
    for m, e in edges.items():
        moved[f"add_{m}"] = F.col(f"own_{m}") + F.col(e)
        moved[e] = F.col(e) + F.coalesce(F.col(f"own_{m}") + F.col(f"own_{e}"), F.lit(0))
    kept = ["node", "parent", "leaf", "taken_out", *edges, *edges.values(), *[f"add_{m}" for m in edges]]
    return left.join(gone, "node", "left").withColumns(moved).select(*kept)


def prefix_trie(conversations: DataFrame, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``conversations`` names every conversation by ``conv_id``, also those without
    turns; ``turns`` is as :func:`turn_nodes` takes it.  A node is called by its
    smallest conversation, ``conv_id``, and its ``depth``; the root has depth 0
    and no parent.  ``n_convs`` counts the conversations that begin with it,
    ``n_children`` the nodes below it, ``n_leaves`` the childless nodes of its
    subtree.  ``saved_chars`` sums over the subtree the characters that are stored
    once instead of once per conversation.  Without conversations there is no node.
    """
    ids = conversations.select("conv_id").distinct()
    root = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast(KEY).alias("node"),
                      F.lit(None).cast(KEY).alias("parent"), F.lit(0).cast("long").alias("chars"))
    begun = materialise(root.union(turn_nodes(turns)), "beginnings")
    nodes = begun.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "parent", "chars")],
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialise(nodes.join(children, "node", "left").fillna({"n_children": 0}), "nodes")
    measured = nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"),
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(subtree_totals(measured, ["n_leaves", "saved_chars"]), "node").join(parents, "parent", "left")
    last = begun.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = begun.join(last, ["conv_id", "depth"]).select("conv_id", "node")
    return trie.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends
