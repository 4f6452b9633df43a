"""Graph algorithms as iterative joins. Each pass is materialized to shared storage to truncate lineage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.sources.scratch import IterationStore, materialize

# Run several relaxations per pass to amortize the write and the convergence check.
HOPS_PER_PASS = 4

# Pointer jumping over broadcast edges needs no shuffle, so each pass makes several jumps.
BROADCAST_JUMPS_PER_PASS = 5


def find_roots(edges: DataFrame) -> Lookup:
    """Find each node's `root` and `depth`, given the (node, parent) edges of a forest.

    Each pointer-jumping pass at least doubles the distance covered, so a path of n edges takes at most about log2(n)
    passes. Nodes whose root is resolved are not written again.
    """
    initial = Lookup.of(
        edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS is_settled")
    )
    pending_df, settled_dfs = initial.table, []
    while True:
        all_nodes = initial.no_larger(
            reduce(DataFrame.unionByName, settled_dfs, pending_df)
        )
        ancestors = all_nodes.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "is_settled").alias("onward"),
        )
        for _ in range(BROADCAST_JUMPS_PER_PASS if ancestors.is_small else 1):
            pending_df = _jump_pointers(pending_df, ancestors)
        updated_df = materialize(pending_df)
        settled_dfs.append(updated_df.where("is_settled"))
        pending_df = updated_df.where("NOT is_settled")
        if pending_df.isEmpty():
            return initial.no_larger(
                reduce(DataFrame.unionByName, settled_dfs).drop("is_settled")
            )


def _jump_pointers(nodes: DataFrame, ancestors: Lookup) -> DataFrame:
    """Replace each node's pointer with that of its farthest known ancestor. An ancestor with no pointer is the root."""
    return ancestors.join_to(nodes, ["root"], "left").selectExpr(
        "node",
        "coalesce(onward.root, root) AS root",
        "depth + coalesce(onward.depth, 0) AS depth",
        "coalesce(onward.is_settled, true) AS is_settled",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting that smallest node itself.

    `edges` holds undirected edges (one, other). Each node is linked to its smallest neighbour and the resulting trees
    are contracted. The node count at least halves every two contractions, regardless of component diameter or shape.
    """
    labels = edges.selectExpr("one AS node", "other AS component").where(F.lit(False))
    while True:
        normalized = edges.where("one != other").selectExpr(
            "greatest(one, other) AS one", "least(one, other) AS other"
        )
        edges = materialize(normalized.distinct())
        if edges.isEmpty():
            return labels
        roots = find_roots(
            edges.groupBy(F.col("one").alias("node")).agg(
                F.min("other").alias("parent")
            )
        )
        labels = _replace_with_root(labels, "component", roots).unionByName(
            roots.table.selectExpr("node", "root AS component")
        )
        edges = _replace_with_root(
            _replace_with_root(edges, "one", roots), "other", roots
        )


def _replace_with_root(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    joined_df = roots.select(F.col("node").alias(column), "root").join_to(
        df, [column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("root", column)).select(*df.columns)


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the minimum `cost`, and the fewest hops (`legs`) at that cost, from each `source` to each reachable `node`.

    `edges` has directed edges (node, next_node, leg_cost) with positive costs. Paths are extended until none improves.
    """
    edges = materialize(edges)
    paths = sources.selectExpr("source", "source AS node", "0L AS cost", "0 AS legs")
    frontier_hops, store = 0, IterationStore()
    while True:
        for _ in range(HOPS_PER_PASS):
            paths = _extend_paths(paths, edges, frontier_hops)
            frontier_hops += 1
        paths = store.materialize(paths)
        if paths.where(F.col("legs") == frontier_hops).isEmpty():
            return paths


def _extend_paths(paths: DataFrame, edges: DataFrame, frontier_hops: int) -> DataFrame:
    """Relax the outgoing edges of the paths improved by the previous step, which are those with the most hops."""
    next_edges = edges.withColumn("legs", F.lit(frontier_hops))
    current_and_extended = "stack(2, node, cost, legs, next_node, cost + leg_cost, legs + 1) AS (node, cost, legs)"
    return (
        paths.join(next_edges, ["node", "legs"], "left")
        .selectExpr("source", current_and_extended)
        .where("node IS NOT NULL")
        .groupBy("source", "node")
        .agg(F.min(F.struct("cost", "legs")).alias("best"))
        .select("source", "node", "best.*")
    )
