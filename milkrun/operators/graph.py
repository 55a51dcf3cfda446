"""Connected components and hop counts over edge tables of any size and diameter."""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import skew_join, union_by_name
from milkrun.sources.scratch import (
    alternating_folders,
    materialize,
    materialize_with_metrics,
)

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_TASK = 1_000_000


def _rebatch(
    batches: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    """Regroup a task's batches into DataFrames of at most `batch_size` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            chunk = batch.iloc[start : start + batch_size]
            if row_count + len(chunk) > batch_size:
                yield pd.concat(buffer)
                buffer, row_count = [], 0
            buffer.append(chunk)
            row_count += len(chunk)
    if buffer:
        yield pd.concat(buffer)


def _find_local_representatives(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node in its component, using only this batch of edges."""
    nodes = np.concatenate([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    nodes, first_idx, inverse_idx = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_idx])
    nodes = nodes[rank_order]
    ranks = ranks[first_idx][rank_order]
    a, b = np.split(np.argsort(rank_order)[inverse_idx], 2)

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "leader": nodes[root], "rank": ranks[root]})


def _select_representatives(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    candidates = ranked_edges.mapInPandas(
        lambda batches: map(
            _find_local_representatives, _rebatch(batches, edges_per_task)
        ),
        "node bigint, leader bigint, rank bigint",
    )
    return candidates.groupBy("node").agg(F.expr("min_by(leader, rank) AS leader"))


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    mapping = representatives.selectExpr(f"node AS {column}", "leader AS _next")
    joined_df = skew_join(df, mapping, column, "left")
    return joined_df.withColumn(column, F.coalesce("_next", column)).drop("_next")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected bigint edges `a`, `b` with its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the lowest-ranked node that any task finds connected to it, leaving a graph of those
    representatives. The graph shrinks by a constant factor, so the number of iterations is
    logarithmic even for a long chain. A component's label is an arbitrary one of its nodes.
    """
    mappings = []
    for seed, folder in enumerate(alternating_folders(edges.sparkSession)):
        representatives = materialize(
            _select_representatives(edges, seed, edges_per_task)
        )
        mappings.append(representatives)
        contracted_edges = (
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            )
            .where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = folder.hold_measuring(contracted_edges, edges=F.count("*"))
        if not metrics["edges"]:
            break

    labels = mappings.pop()
    for representatives in reversed(mappings):
        labels = _relabel_nodes(representatives, "leader", labels)
    return labels.withColumnRenamed("leader", "component")


def hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum `hops` from a source hub to each reachable `member`, per `scope`.

    `edges` has `scope`, `member` and `hub`, and `sources` has `scope` and `hub`. Members at a
    source are 1 hop away, and each shared hub adds one. A breadth-first search runs on all scopes
    at once, alternating between hubs and members. A frontier's neighbours lie in the previous or
    next frontier, so only frontiers are materialized and only the previous one must be excluded.
    """
    edges = materialize(edges)
    prev_frontier = edges.select("scope", "member").limit(0)
    frontier = sources.select("scope", "hub").distinct()
    results = [prev_frontier.withColumn("hops", F.lit(0))]
    for step in itertools.count():
        frontier_edges = skew_join(edges, frontier, frontier.columns, "left_semi")
        unvisited = (
            union_by_name(
                [frontier_edges, prev_frontier.withColumn("seen", F.lit(True))]
            )
            .groupBy(prev_frontier.columns)
            .agg(F.expr("max(seen) AS seen"))
            .where("seen IS NULL")
            .drop("seen")
        )
        next_frontier, metrics = materialize_with_metrics(unvisited, nodes=F.count("*"))
        if not metrics["nodes"]:
            return union_by_name(results)
        if "member" in next_frontier.columns:
            results.append(next_frontier.withColumn("hops", F.lit(step // 2 + 1)))
        prev_frontier, frontier = frontier, next_frontier
