"""Hierarchies given as parent pointers: depth and top of each node's chain, and sums over all below it.

Pointer jumping: every unresolved node keeps a pointer to an ancestor and the
distance to it. Each round replaces the pointer by the pointer's own pointer, so
distances double and a chain of length L resolves in about log2(L) rounds. Each
round is one equi-join of the unresolved nodes with the node table, and its
result is checkpointed to the shared checkpoint folder so the plan does not grow
with the number of rounds and a lost executor only costs the current round.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root


def chain_depth(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Per node: ``depth`` (levels above it) and ``top_id`` (the root of its chain).

    A node whose parent is NULL or names no node is a root (depth 0, its own top).
    Nodes on or below a cycle never reach a root and get NULL for both.
    ``nodes`` must hold each id once.
    """
    shared_root(nodes.sparkSession)  # checkpoints go to the shared folder
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = base.select(F.col("id").alias("pid"))
    # Parents that name no node count as missing.
    with_parent = (base.join(known, base["parent"] == known["pid"], "left")
                   .select("id", F.when(F.col("pid").isNotNull(), F.col("parent")).alias("parent")))

    state = with_parent.select(
        "id",
        F.coalesce(F.col("parent"), F.col("id")).alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()

    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 2
    for _ in range(rounds):
        pending = state.where(~F.col("done"))
        if pending.isEmpty():
            break
        hop = state.select(F.col("id").alias("hop_id"), F.col("ptr").alias("hop_ptr"),
                           F.col("dist").alias("hop_dist"), F.col("done").alias("hop_done"))
        advanced = (pending.join(hop, pending["ptr"] == hop["hop_id"], "inner")
                    .select("id",
                            F.col("hop_ptr").alias("ptr"),
                            (F.col("dist") + F.col("hop_dist")).alias("dist"),
                            F.col("hop_done").alias("done")))
        state = advanced.unionByName(state.where(F.col("done"))).checkpoint()
    final = state.select(
        "id",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
    )
    return final.withColumnRenamed("id", id_col)


def cycle_members(pointers: DataFrame) -> DataFrame:
    """The nodes that lie on cycles, with the least id of their cycle: ``(id, cycle)``.

    ``pointers`` holds ``(id, ptr)`` for nodes of which each leads to a cycle; those that merely lead there
    are left out. A jump of ever doubled length leaves the nodes below a cycle behind: when the
    doubling ends no more nodes, those still jumped to are the cycles' own.
    """
    jump, reached = pointers.select("id", "ptr"), None
    while True:
        ends = jump.select(F.col("ptr").alias("id")).distinct().checkpoint()
        size = ends.count()
        if size == reached:
            break
        reached = size
        hop = jump.select(F.col("id").alias("ptr"), F.col("ptr").alias("next"))
        jump = jump.join(hop, "ptr").select("id", F.col("next").alias("ptr")).checkpoint()
    least = (pointers.join(ends, "id", "left_semi")
             .select("id", "ptr", F.least("id", "ptr").alias("cycle")).checkpoint())
    while True:
        hop = least.select(F.col("id").alias("ptr"), F.col("ptr").alias("next"), F.col("cycle").alias("other"))
        step = least.join(hop, "ptr").select("id", F.col("next").alias("ptr"), F.least("cycle", "other").alias("cycle"),
                                             (F.col("other") < F.col("cycle")).alias("changed")).checkpoint()
        least = step.drop("changed")
        if step.where("changed").isEmpty():
            return least.select("id", "cycle")


def subtree_sums(nodes: DataFrame, id_col: str, parent_col: str, values: list[str]) -> DataFrame:
    """Per node: the sums of ``values`` over the node itself and all nodes below it, over all levels.

    A parent that is NULL or names no node ends the way up. Nodes on a cycle are all below each other, so
    they share one sum. ``nodes`` must hold each id once; NULL values count as 0.

    In each round, every node sends the sum of what lies less than 2**k levels below it to its ancestor
    2**k levels up. So a tree of depth L takes about log2(L) rounds, no pair of node and ancestor is ever
    listed, and what an ancestor receives is summed per task first.
    """
    shared_root(nodes.sparkSession)  # checkpoints go to the shared folder
    own = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                       *[F.coalesce(F.col(v), F.lit(0)).alias(v) for v in values]).checkpoint()
    sums = [F.sum(v).alias(v) for v in values]
    known = own.select(F.col("id").alias("parent"))
    linked = own.join(known, "parent", "left_semi").select("id", F.col("parent").alias("ptr"), *values).checkpoint()

    def totals(own: DataFrame, linked: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Sums per node, and the pointers left over where cycles keep the rounds from ending."""
        received, size = [own.select("id", *values)], linked.count()
        while size:
            sent = linked.groupBy("ptr").agg(*sums).withColumnRenamed("ptr", "id").checkpoint()
            received.append(sent)
            hop = linked.select(F.col("id").alias("ptr"), F.col("ptr").alias("next"))
            more = sent.select("id", *[F.col(v).alias(f"more_{v}") for v in values])
            linked = (linked.join(hop, "ptr").join(more, "id", "left")
                      .select("id", F.col("next").alias("ptr"),
                              *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]).checkpoint())
            before, size = size, linked.count()
            if size == before:
                # A round in which no way up ended leaves only ways that never do.
                return own, linked
        return reduce(DataFrame.union, received).groupBy("id").agg(*sums), None

    result, endless = totals(own, linked)
    if endless is None:
        return result.withColumnRenamed("id", id_col)
    # Each cycle becomes one node without a parent, so that a forest is left.
    stuck = own.join(endless, "id", "left_semi").select("id", F.col("parent").alias("ptr"))
    member = cycle_members(stuck).checkpoint()
    folded = own.join(member, "id", "left").select(F.coalesce("cycle", "id").alias("id"),
                                                   F.when(F.col("cycle").isNull(), F.col("parent")).alias("parent"), *values)
    folded = folded.groupBy("id").agg(F.max("parent").alias("parent"), *sums)
    up = member.select(F.col("id").alias("parent"), "cycle")
    folded = folded.join(up, "parent", "left").select("id", F.coalesce("cycle", "parent").alias("parent"), *values).checkpoint()
    linked = folded.join(known, "parent", "left_semi").select("id", F.col("parent").alias("ptr"), *values).checkpoint()
    result, _ = totals(folded, linked)
    shared = member.withColumnRenamed("id", "node").join(result.withColumnRenamed("id", "cycle"), "cycle")
    outside = result.join(member.select("id"), "id", "left_anti")
    return outside.union(shared.select(F.col("node").alias("id"), *values)).withColumnRenamed("id", id_col)
