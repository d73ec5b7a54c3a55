"""Bradley-Terry hero ratings, fitted on pairwise kill counts.

A hero rated ``a`` beats one rated ``b`` with probability ``a / (a + b)``. As a prior, every hero
gets one virtual win and one virtual loss against an opponent rated 1. This anchors the scale and
keeps the rating of an unbeaten hero finite.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from lanewatch.plans.graphs import max_edges_per_task, index_nodes
from lanewatch.plans.reuse import IterationMaterializer, materialize

_SCHEMA = "hero_key string, wins bigint, losses bigint, rating double"
_TOLERANCE = 1e-9


def fit_duel_ratings(kills: DataFrame, max_iterations: int = 10_000) -> DataFrame:
    """Return each hero's ``wins``, ``losses`` and fitted ``rating``, treating each kill as a duel.

    Duels are first counted per pair of heroes. If the full pairwise matrix fits in a single task,
    Newton's method runs in that task. Otherwise, the ratings are computed with iterative
    distributed joins. Fails if the ratings do not converge within ``max_iterations``.
    """
    pair_counts = materialize(
        kills.filter("killer_key IS NOT NULL")
        .groupBy(col("killer_key").alias("source"), col("victim_key").alias("target"))
        .agg(count("*").alias("duels"))
    )
    num_heroes = (
        pair_counts.select(explode(array("source", "target"))).distinct().count()
    )
    if num_heroes**2 <= max_edges_per_task(pair_counts):
        return pair_counts.groupBy(lit(True).alias("all")).applyInArrow(
            lambda table: _rate_by_newton(table, max_iterations), _SCHEMA
        )
    return _rate_by_joins(pair_counts, max_iterations)


def _rate_by_newton(pair_counts: pa.Table, max_iterations: int) -> pa.Table:
    heroes, winner_idx, loser_idx = index_nodes(pair_counts)
    win_matrix = np.zeros((len(heroes), len(heroes)), np.int64)
    win_matrix[winner_idx, loser_idx] = pair_counts["duels"].to_numpy()
    duel_matrix = win_matrix + win_matrix.T
    wins = win_matrix.sum(axis=1)
    rating = np.ones(len(heroes))
    for _ in range(max_iterations):
        win_prob = rating[:, None] / np.add.outer(rating, rating)
        virtual_win_prob = rating / (rating + 1)
        gradient = (
            wins + 1 - (duel_matrix * win_prob).sum(axis=1) - 2 * virtual_win_prob
        )
        variance = duel_matrix * win_prob * win_prob.T
        neg_hessian = (
            np.diag(variance.sum(axis=1) + 2 * virtual_win_prob / (rating + 1))
            - variance
        )
        step = np.linalg.solve(neg_hessian, gradient)
        step_norm = np.abs(step).max()
        rating *= np.exp(step / max(step_norm, 1))
        if step_norm < _TOLERANCE:
            losses = win_matrix.sum(axis=0)
            return pa.table(
                {"hero_key": heroes, "wins": wins, "losses": losses, "rating": rating}
            )
    raise RuntimeError(
        f"the ratings have not settled after {max_iterations} iterations"
    )


def _rate_by_joins(pair_counts: DataFrame, max_iterations: int) -> DataFrame:
    """Fit ratings as in Newman, "Efficient Computation of Rankings from Pairwise Comparisons".

    All ratings are updated simultaneously, so each update is damped by half. Only the prior
    constrains the global scale, and only weakly, so the scale gets a separate Newton step in every
    iteration.
    """
    matchups = pair_counts.selectExpr(
        "stack(2, source, target, duels, 0L, target, source, 0L, duels)"
        " AS (hero_key, opponent, won, lost)"
    )
    ratings = matchups.select("hero_key", lit(1.0).alias("rating")).distinct()
    materializer = IterationMaterializer()
    for _ in range(max_iterations):
        updated = materializer.store(
            matchups.join(
                ratings.selectExpr("hero_key AS opponent", "rating AS other"),
                "opponent",
            )
            .join(ratings.selectExpr("hero_key", "rating AS own"), "hero_key")
            .groupBy("hero_key", "own")
            .agg(
                F.sum("won").alias("wins"),
                F.sum("lost").alias("losses"),
                expr("sum(won * other / (own + other)) + 1 / (own + 1) AS merit"),
                expr("sum(lost / (own + other)) + 1 / (own + 1) AS fault"),
            )
            .selectExpr(
                "hero_key",
                "wins",
                "losses",
                "own",
                "sqrt(own * merit / fault) AS rating",
            )
        )
        max_delta, scale_step = updated.selectExpr(
            "max(abs(ln(rating / own)))",
            "sum((1 - rating) / (1 + rating)) / sum(2 * rating / pow(1 + rating, 2))",
        ).first()
        scale_factor = math.exp(scale_step / max(abs(scale_step), 1))
        ratings = updated.drop("own").withColumn("rating", col("rating") * scale_factor)
        if max(max_delta, abs(scale_step)) < _TOLERANCE:
            return ratings
    raise RuntimeError(
        f"the ratings have not settled after {max_iterations} iterations"
    )
