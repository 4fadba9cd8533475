"""PageRank over the flown routes.

A dangling node (an airport with no departures) distributes its score uniformly, like teleportation.
The scores therefore follow the simpler update `score = 1 + damping * inflow`, normalized to sum to 1.

Power iteration converges slowly on hub-and-spoke networks, where scores oscillate between hubs and
spokes. Several iterates are therefore kept as columns and combined into a much better estimate
(reduced rank extrapolation; Sidi, 2008), which needs about a third as many iterations.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.network.links import filter_network_flights
from flightlake.sources.scratch import Stored, store

_STEPS_PER_CYCLE = 8
_MAX_CYCLES = 100


def compute_hub_rank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each airport's `departures` and `hub_score`, with L1 error within `tolerance`."""
    edges = store(_build_transition_edges(flights, damping), "links")
    scores = edges.rows.filter("stays").selectExpr(
        "source", f"{1 / (1 - damping)!r}D AS score_0"
    )
    for _ in range(_MAX_CYCLES):
        scores, total_score, residual = _run_iteration_cycle(scores, edges)
        if residual <= tolerance * total_score * (1 - damping):
            break
    else:
        raise RuntimeError(f"hub scores did not settle in {_MAX_CYCLES} cycles")
    return (
        edges.rows.filter("stays")
        .join(scores, "source")
        .selectExpr(
            "source AS airport_code",
            "departures",
            f"score_0 / {total_score!r}D AS hub_score",
        )
    )


def _build_transition_edges(flights: DataFrame, damping: float) -> DataFrame:
    """Build edges with the damped `share` of its score that `source` contributes to `target`.

    Each airport also gets a zero-weight self-loop, flagged by `stays`, which carries the airport
    and its previous scores through each iteration without a second join.
    """
    routes = (
        filter_network_flights(flights)
        .groupBy("origin_airport", "destination_airport")
        .count()
    )
    weighted_edges = (
        routes.selectExpr(
            """stack(3, origin_airport, destination_airport, count,
                        origin_airport, origin_airport, 0L,
                        destination_airport, destination_airport, 0L) AS (source, target, flown)"""
        )
        .repartition("source")
        .distinct()
        .selectExpr("*", "sum(flown) OVER (PARTITION BY source) AS departures")
    )
    return weighted_edges.selectExpr(
        "source",
        "target",
        "departures",
        "source = target AS stays",
        f"{damping!r}D * flown / greatest(departures, 1) AS share",
    )


def _run_iteration_cycle(
    scores: DataFrame, edges: Stored
) -> tuple[DataFrame, float, float]:
    """Run one cycle and return the extrapolated scores, their sum and an L1 residual bound."""
    edge_lookup = edges.lookup
    group_key = expr("target AS source")
    previous_score_cols = []
    for step in range(_STEPS_PER_CYCLE):
        previous_score_cols.append(
            expr(f"max(if(stays, score_{step}, NULL)) AS score_{step}")
        )
        next_score = expr(f"1 + sum(share * score_{step}) AS score_{step + 1}")
        scores = (
            scores.join(edge_lookup, "source")
            .groupBy(group_key)
            .agg(*previous_score_cols, next_score)
        )

    steps = range(_STEPS_PER_CYCLE)
    step_pairs = list(combinations_with_replacement(steps, 2))
    deltas = [f"(score_{step + 1} - score_{step})" for step in steps]
    history = store(
        scores,
        "hub-scores",
        products=f"array({', '.join(f'sum({deltas[i]} * {deltas[j]})' for i, j in step_pairs)})",
        totals=f"array({', '.join(f'sum(score_{step + 1})' for step in steps)})",
    )
    if history.row_count == 0:
        return history.rows, 1.0, 0.0

    gram_matrix = np.zeros((len(steps), len(steps)))
    for (i, j), dot_product in zip(step_pairs, history.metrics["products"]):
        gram_matrix[i, j] = gram_matrix[j, i] = dot_product
    weights, residual = _solve_extrapolation_weights(gram_matrix)
    weighted_sum = " + ".join(
        f"{weight!r}D * score_{step + 1}" for step, weight in enumerate(weights)
    )
    return (
        history.rows.selectExpr("source", f"{weighted_sum} AS score_0"),
        float(np.dot(weights, history.metrics["totals"])),
        residual * math.sqrt(history.row_count),
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> tuple[list[float], float]:
    """Return the weights, summing to 1, that minimize the combined delta's L2 norm, and that norm.

    `gram_matrix` holds the pairwise dot products of the per-step score deltas.
    """
    norms = np.sqrt(np.diag(gram_matrix))
    if not norms.all():
        return np.eye(len(norms))[norms.argmin()].tolist(), 0.0
    # The deltas are nearly collinear; a small ridge term keeps the solution numerically stable.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist(), 1 / math.sqrt(abs(weights.sum()))
