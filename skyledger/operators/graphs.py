"""Graph algorithms on edge lists with the columns ``source`` and ``target``.

Each iteration is a join and an aggregation with a map-side combine, so the edges of a high-degree
node are never collected in one task. Several iterations run as one job, after which the state is
written to shared storage. All loops run to convergence.
"""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.broadcast import broadcast_if_small
from skyledger.storage.workspace import IterationStore, materialize

HOPS_PER_CONTRACTION = 3
RELAXATIONS_PER_JOB = 5
RANK_STEPS_PER_JOB = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(forward, backward))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member.

    ``edges`` must contain each edge in both directions and is read several times. In each round, a
    node is labeled with the lowest-hash node within a few hops, and nodes with the same label are
    merged. The hash is reseeded every round, so even a long chain shrinks geometrically
    (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    label_history, store = [], IterationStore()
    while not label_history or not edges.isEmpty():
        labels = _propagate_min_labels(edges, seed=len(label_history))
        label_history.append(labels)
        for endpoint_col in ("source", "target"):
            labeled_edges = edges.join(
                labels.withColumnRenamed("node", endpoint_col), endpoint_col
            )
            edges = labeled_edges.drop(endpoint_col).withColumnRenamed(
                "component", endpoint_col
            )
        edges = store.materialize(
            edges.filter(F.col("source") != F.col("target")).distinct()
        )

    components = label_history.pop()
    for labels in reversed(label_history):
        merged_labels = components.toDF("component", "merged_into")
        components = labels.join(merged_labels, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return materialize(components) if label_history else components


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    neighbors = edges.select(
        "source", F.explode(F.array("source", "target")).alias("node")
    )
    source_label = F.struct(
        F.xxhash64("source", F.lit(seed)).alias("hash"), F.col("source").alias("name")
    )
    min_labels = neighbors.groupBy("node").agg(F.min(source_label).alias("lowest"))
    store = IterationStore()
    for _ in range(HOPS_PER_CONTRACTION - 1):
        # AQE splits a high-degree node's skewed partition only if the other join side is not an aggregate.
        messages = neighbors.join(
            store.materialize(min_labels).withColumnRenamed("node", "source"), "source"
        )
        min_labels = messages.groupBy("node").agg(F.min("lowest").alias("lowest"))
    labels = materialize(
        min_labels.select("node", F.col("lowest.name").alias("component"))
    )
    store.clear()
    return labels


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum ``length`` and ``hops`` from each ``origin`` to each reachable ``node``.

    Edges are directed and have a non-negative ``length``. The two minima are relaxed independently
    (Bellman-Ford), so they may come from different paths. Each origin is reachable from itself.
    """
    nodes = edges.select("target").union(origins.select("origin")).distinct()
    transitions = materialize(
        edges.selectExpr(
            "source AS node", "target", "length AS step_length", "1 AS step_hops"
        ).union(nodes.selectExpr("target", "target", "0D", "0"))
    )
    distances = origins.selectExpr(
        "origin", "origin AS node", "0D AS length", "0 AS hops"
    )
    is_self_loop = F.col("step_hops") == 0
    length = F.col("length") + F.col("step_length")
    hops = F.col("hops") + F.col("step_hops")
    has_converged = F.min(length).eqNullSafe(F.min(F.when(is_self_loop, length)))
    agg_exprs = (
        F.min(length).alias("length"),
        F.min(hops).alias("hops"),
        has_converged.alias("settled"),
    )
    store = IterationStore()
    while True:
        for _ in range(RELAXATIONS_PER_JOB):
            candidate_paths = distances.join(transitions, "node").groupBy(
                "origin", F.col("target").alias("node")
            )
            distances = candidate_paths.agg(*agg_exprs)
        distances = store.materialize(distances)
        if distances.filter("NOT settled").isEmpty():
            return distances.drop("settled")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, following edges in proportion to their ``weight``.

    Teleportation, including from dangling nodes, is uniform. It only scales the result, so the loop
    solves ``visits = 1 + damping * inflow`` and normalizes. It stops when an iteration's relative
    change is within ``tolerance``. Each job starts from an extrapolation of the previous job's
    iterates, as long as this beats the convergence rate guaranteed by plain iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    normalized_edges = edges.join(materialize(out_weights), "source").selectExpr(
        "source", "target", "weight / outflow"
    )
    transitions = normalized_edges.union(nodes.selectExpr("node", "node", "0D")).toDF(
        "node", "target", "share"
    )
    transitions = broadcast_if_small(materialize(transitions))

    score_cols = [f"visits{step}" for step in range(RANK_STEPS_PER_JOB + 1)]
    state = nodes
    initial_score = F.lit(1 / (1 - damping))
    residual = math.inf
    use_extrapolation = True
    store = IterationStore()
    while True:
        state = state.select("node", initial_score.alias(score_cols[0]))
        for step in range(1, len(score_cols)):
            # Zero-weight self-loops carry a node's earlier iterates forward without adding to its score.
            history_exprs = (
                f"max({name}) FILTER (WHERE share = 0) AS {name}"
                for name in score_cols[:step]
            )
            score_expr = f"1 + {damping}D * sum({score_cols[step - 1]} * share) AS {score_cols[step]}"
            contributions = state.join(transitions, "node").groupBy(
                F.col("target").alias("node")
            )
            state = contributions.agg(*map(F.expr, history_exprs), F.expr(score_expr))
        state = store.materialize(state)

        last_score = F.col(score_cols[-1])
        prev_residual = residual
        total, residual = state.agg(
            F.sum(last_score), F.sum(F.abs(last_score - F.col(score_cols[-2])))
        ).first()
        if total is None or residual <= tolerance * total:
            return state.select("node", (last_score / total).alias("score"))
        use_extrapolation &= residual <= prev_residual * damping**RANK_STEPS_PER_JOB
        initial_score = (
            _extrapolate_scores(state, score_cols) if use_extrapolation else last_score
        )


def _extrapolate_scores(state: DataFrame, score_cols: list[str]) -> Column:
    """Return the weighted mean of the iterates that minimizes the residual (reduced rank extrapolation)."""
    deltas = [
        f"({after} - {before})" for before, after in itertools.pairwise(score_cols)
    ]
    dot_products = state.selectExpr(
        *(f"sum({a} * {b})" for a in deltas for b in deltas)
    ).first()
    gram_matrix = np.reshape(dot_products, (len(deltas), len(deltas)))
    weights = np.linalg.solve(
        gram_matrix + 1e-13 * np.diag(np.diag(gram_matrix)), np.ones(len(deltas))
    )
    return sum(
        weight * F.col(name)
        for weight, name in zip((weights / weights.sum()).tolist(), score_cols[1:])
    )
