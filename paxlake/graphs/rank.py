"""PageRank of airports in the passenger flow network."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.operators.aggregates import share_of_group
from paxlake.schema import ROUTE
from paxlake.sources.scratch import materialize

STEPS_PER_PASS = 18


def compute_airport_pagerank(
    routes: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each airport's passenger-weighted PageRank ``score`` and its number of arriving passengers.

    Dangling nodes (airports without departures) distribute their score uniformly, like random jumps. That only
    scales all scores by a constant, so it is omitted from the iteration and restored by the final normalisation.
    ``tolerance`` bounds the mean change that one more iteration would make to scores initialised to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    transitions = routes.select(
        *ROUTE, damping * share_of_group("num_passengers", "origin_airport")
    )
    # Zero-weight self-loops retain airports without arrivals and carry each airport's score history forward.
    nodes = routes.select(F.explode(F.array(*ROUTE)).alias("airport")).distinct()
    self_loops = nodes.select("airport", "airport", F.lit(0.0))
    edges = materialize(
        transitions.union(self_loops).toDF("airport", "target", "share"), "links"
    )
    scores = edges.filter(F.col("airport") == F.col("target")).select(
        "airport", F.lit(1.0).alias("score")
    )

    residual = math.inf
    while residual > tolerance:
        scores, residual = _extrapolate_scores(
            materialize(_run_power_iterations(scores, edges, damping), "scores")
        )

    arrival_counts = (
        routes.groupBy("destination_airport")
        .agg(F.sum("num_passengers"))
        .toDF("airport", "num_arriving")
    )
    normalized = scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )
    return normalized.join(arrival_counts, "airport", "left").fillna(
        {"num_arriving": 0}
    )


def _run_power_iterations(
    scores: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Run several power iterations in one job, recording each airport's score history in ``trail``."""
    previous_history = F.first(
        F.when(F.col("airport") == F.col("target"), F.col("trail")), ignorenulls=True
    )
    next_score = 1 - damping + F.sum(F.element_at("trail", -1) * F.col("share"))
    updated_history = F.array_append(previous_history, next_score).alias("trail")

    histories = scores.select("airport", F.array("score").alias("trail"))
    for _ in range(STEPS_PER_PASS):
        histories = (
            histories.join(edges, "airport")
            .groupBy(F.col("target").alias("airport"))
            .agg(updated_history)
        )
    return histories


def _extrapolate_scores(histories: DataFrame) -> tuple[DataFrame, float]:
    """Extrapolate scores from their histories, and return them with the estimated mean residual.

    Power iteration reduces the error only by a factor of ``damping`` per step. Reduced rank extrapolation
    combines the iterates so that their deltas cancel, which needs about half as many steps. The combination
    is used only if its residual is provably smaller than the last iterate's, so convergence is preserved.
    """
    old_scores, new_scores = (
        F.slice("trail", start, STEPS_PER_PASS) for start in (1, 2)
    )
    deltas = histories.select(
        F.zip_with(old_scores, new_scores, lambda old, new: new - old).alias("changes")
    )
    by_step = deltas.select(
        "changes", F.posexplode("changes").alias("step", "change")
    ).groupBy("step")
    inner_products = [
        F.avg(F.col("change") * F.col("changes")[step])
        for step in range(STEPS_PER_PASS)
    ]
    moments = np.array(
        sorted(by_step.agg(F.avg(F.abs("change")), *inner_products).collect())
    )

    weights = np.eye(STEPS_PER_PASS)[-1]
    residual = moments[-1, 1] if moments.size else 0.0
    if residual > 0:
        # The ridge term models rounding error: it keeps the system non-singular and avoids underestimating the residual.
        gram = moments[:, 2:] + 1e-14 * np.diag(np.diag(moments[:, 2:]))
        coefficients = np.linalg.solve(gram, np.ones(STEPS_PER_PASS))
        coefficients /= coefficients.sum()
        if (
            extrapolated_residual := math.sqrt(abs(coefficients @ gram @ coefficients))
        ) < residual:
            weights = coefficients
            residual = extrapolated_residual
    weighted_scores = F.zip_with(
        new_scores, F.lit(weights), lambda score, weight: score * weight
    )
    return (
        histories.select(
            "airport",
            F.aggregate(weighted_scores, F.lit(0.0), lambda acc, x: acc + x).alias(
                "score"
            ),
        ),
        residual,
    )
