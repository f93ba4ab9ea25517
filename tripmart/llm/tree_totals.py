"""Totals over every subtree of a forest, by parallel tree contraction.

Each round removes all leaves, adding their totals to their parents ("rake"), and cuts out nodes with a single child,
joining the child to its grandparent ("compress"). Both shrink the forest whatever its shape: a bushy tree loses its
leaves and a long chain halves, so the number of rounds grows with the logarithm of the number of nodes. Going back through
the rounds, every removed node then gets its own total from the node that took its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import stored


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: each value summed over the node itself and everything below it.

    ``nodes`` has a unique ``node``, its ``parent`` (null for a root), its ``depth`` from 0 and numeric ``values`` without
    nulls. Every round is written to the work folder, so a lost executor repeats one round at most. All joins are on
    unique nodes and the children of a node are added up before they are shuffled, so a node may have any number of them.
    """
    rounds = [stored(_start(nodes, values), "tree")]
    while not rounds[-1].isEmpty():
        rounds.append(stored(_contract(rounds[-1], values), "tree"))
    totals = None
    for state in reversed(rounds[:-1]):
        leaves = state.filter("n_children = 0").select("node", *values)
        totals = leaves if totals is None else leaves.unionByName(totals)
        if state is not rounds[0]:
            totals = _expand(state, totals, values)
    return nodes.select("node", *values) if totals is None else totals


def _start(nodes: DataFrame, values: list[str]) -> DataFrame:
    """The state before the first round: no node stands for another one.

    ``on_top_*`` is what a node brings its parent beside its own total: the sums of the nodes cut out between them.
    ``cut`` is the node cut out above this one in the last round; its total is this node's total and ``gap_*``.
    """
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    zeros = [F.lit(0).cast("bigint").alias(f"{kind}_{v}") for kind in ("on_top", "gap") for v in values]
    return nodes.join(children, "node", "left").select(
        "node", "parent", "depth", (F.col("depth") - 1).alias("parent_depth"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"), *[F.col(v).cast("bigint").alias(v) for v in values],
        F.lit(None).cast(nodes.schema["node"].dataType).alias("cut"), *zeros)


def _step(depth: str) -> Column:
    """The largest power of two that divides a depth. Neighbours on a chain never have the same."""
    return F.col(depth).bitwiseAND(-F.col(depth))


def _contract(state: DataFrame, values: list[str]) -> DataFrame:
    """One round: leaves go, then single-child nodes whose step is smaller than those of both neighbours."""
    leaf = F.col("n_children") == 0
    below = state.groupBy(F.col("parent").alias("node")).agg(
        F.count_if(~leaf).alias("n_left"),
        F.max(F.when(~leaf, F.col("node"))).alias("child"),
        F.max(F.when(~leaf, F.col("depth"))).alias("child_depth"),
        *[F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(f"on_top_{v}"))), F.lit(0)).alias(f"raked_{v}") for v in values])
    raked = state.filter(~leaf).join(below, "node").select(
        "node", "parent", "depth", "parent_depth", F.col("n_left").alias("n_children"), "child", "child_depth",
        *[(F.col(v) + F.col(f"raked_{v}")).alias(v) for v in values], *[f"on_top_{v}" for v in values])
    single = (F.col("n_children") == 1) & F.col("parent").isNotNull() & (_step("depth") < _step("child_depth")) & (
        (F.col("parent_depth") == 0) | (_step("depth") < _step("parent_depth")))
    cut = raked.filter(single).select(
        F.col("child").alias("node"), F.col("node").alias("cut"), F.col("parent").alias("new_parent"),
        F.col("parent_depth").alias("new_depth"), *[F.col(v).alias(f"cut_{v}") for v in values],
        *[F.col(f"on_top_{v}").alias(f"cut_on_top_{v}") for v in values])
    known = F.col("cut").isNotNull()
    return raked.filter(~single).join(cut, "node", "left").select(
        "node", F.when(known, F.col("new_parent")).otherwise(F.col("parent")).alias("parent"), "depth",
        F.when(known, F.col("new_depth")).otherwise(F.col("parent_depth")).alias("parent_depth"), "n_children", *values, "cut",
        *[(F.col(f"on_top_{v}") + F.when(known, F.col(f"cut_{v}") + F.col(f"cut_on_top_{v}")).otherwise(0)).alias(f"on_top_{v}")
          for v in values],
        *[F.when(known, F.col(f"cut_{v}") + F.col(f"on_top_{v}")).otherwise(0).alias(f"gap_{v}") for v in values])


def _expand(state: DataFrame, totals: DataFrame, values: list[str]) -> DataFrame:
    """``totals`` of all nodes of a round, and of those cut out just before it."""
    gaps = state.select("node", "cut", *[f"gap_{v}" for v in values])
    own = F.struct("node", *values)
    replaced = F.struct(F.col("cut").alias("node"), *[(F.col(v) + F.col(f"gap_{v}")).alias(v) for v in values])
    both = F.when(F.col("cut").isNull(), F.array(own)).otherwise(F.array(own, replaced))
    return totals.join(gaps, "node").select(F.explode(both).alias("found")).select("found.*")
