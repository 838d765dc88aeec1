"""Weighted PageRank: the stationary distribution of a random walk over a weighted graph.

Up to a constant factor, the scores solve ``score = 1 + contributions from other nodes``. Power
iteration converges, but slowly if the graph has nearly closed subgraphs. To accelerate it, after
each batch of iterations the scores are replaced with the linear combination of that batch's
iterates that minimizes the residual (reduced rank extrapolation).
"""

from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, monotonically_increasing_id

from shelfprice.workspace import materialize

STEPS_PER_SERIES = 9

# Extrapolation could stall in theory. After this many batches, fall back to plain power iteration,
# which always converges.
EXTRAPOLATED_SERIES = 8


def _build_transitions(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability of each edge, keyed by numeric node IDs.

    A zero-weight self-loop on each node carries its previous scores through an iteration. A node
    has at most one edge to each other node, which bounds the number of rows per join key.
    """
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    return (
        edges_df.join(out_weights_df, "source")
        .join(nodes_df.toDF("source", "origin"), "source")
        .join(nodes_df.toDF("target", "id"), "target")
        .select("origin", "id", (damping * col("weight") / col("total")).alias("share"))
        .union(nodes_df.select("id", "id", lit(0.0)))
    )


def _run_power_iterations(links: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return the initial scores as ``step_0`` and the scores after iteration n as ``step_<n>``."""
    iterates_df = scores_df.toDF("id", "step_0")
    for step in range(STEPS_PER_SERIES):
        history_exprs = [
            f"sum(if(origin = id, step_{n}, 0)) AS step_{n}" for n in range(step + 1)
        ]
        iterates_df = (
            links.join(iterates_df.withColumnRenamed("id", "origin"), "origin")
            .groupBy("id")
            .agg(
                *map(
                    expr,
                    [
                        *history_exprs,
                        f"1 + sum(share * step_{step}) AS step_{step + 1}",
                    ],
                )
            )
        )
    return materialize(iterates_df, "walk")


def _fit_extrapolation_weights(
    iterates_df: DataFrame, steps: list[str]
) -> tuple[dict[str, float], float]:
    """Return extrapolation weights by step column, and the resulting relative residual."""
    deltas = [
        f"(({next_col} - {prev_col}) / {steps[-1]})"
        for prev_col, next_col in pairwise(steps)
    ]
    index_pairs = list(combinations_with_replacement(range(len(deltas)), 2))
    dot_products = iterates_df.selectExpr(
        *[f"sum({deltas[i]} * {deltas[j]})" for i, j in index_pairs]
    ).first()
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    for (i, j), value in zip(index_pairs, dot_products, strict=True):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    if not gram_matrix.diagonal().all():
        return {steps[-1]: 1.0}, 0.0
    # The deltas are nearly collinear, so regularize the diagonal to keep the system solvable.
    gram_matrix += np.diag(gram_matrix.diagonal()) * 1e-13
    weights = np.linalg.solve(gram_matrix, np.ones(len(deltas)))
    weights /= weights.sum()
    residual = abs(weights @ gram_matrix @ weights) ** 0.5
    return dict(zip(steps[1:], weights.tolist(), strict=True)), residual


def compute_pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute a PageRank ``score`` for each ``node`` from distinct (source, target, weight) edges.

    With probability ``damping``, the walk follows an edge chosen in proportion to its weight.
    Otherwise, and from dangling nodes, it teleports to a random node. Self-loops are not allowed.
    """
    nodes_df = materialize(
        nodes_df.select("node", monotonically_increasing_id().alias("id")), "nodes"
    )
    transitions_df = materialize(
        _build_transitions(nodes_df, edges_df, damping), "links"
    )
    scores_df = nodes_df.select("id", lit(1.0).alias("score"))
    for batch_index in count():
        iterates_df = _run_power_iterations(transitions_df, scores_df)
        step_cols = (
            iterates_df.columns[1:]
            if batch_index < EXTRAPOLATED_SERIES
            else iterates_df.columns[-2:]
        )
        weights, residual = _fit_extrapolation_weights(iterates_df, step_cols)
        extrapolated_score = sum(
            weight * col(step_col) for step_col, weight in weights.items()
        )
        scores_df = iterates_df.select(
            "id", greatest(extrapolated_score, lit(1.0)).alias("score")
        )
        if residual <= tolerance:
            break
    total_score = scores_df.agg(F.sum("score")).scalar()
    return nodes_df.join(scores_df, "id").select(
        "node", (col("score") / total_score).alias("score")
    )
