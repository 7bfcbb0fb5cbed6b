"""Bradley-Terry model that fits one strength per player to all match results.

The cost function is the sum over matches of ln(1 + exp(loser - winner)), plus an L2 penalty of
half the sum of squared strengths. MLlib could fit this as a logistic regression, but it keeps the
coefficients on one machine, and there is one per player. The strengths therefore stay in a
DataFrame, and only a few aggregates are collected to the driver in each iteration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import stacked, summed
from courtstar.operators.lookup import RepeatedLookup
from courtstar.operators.reshape import union_all
from courtstar.ratings.results import count_results, alias_for_both_sides, records
from courtstar.sources.scratch import IterationCheckpointer, stage

TOLERANCE = 0.001
MAX_STEPS = 200


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge to within its tolerance."""


def fit_strengths(
    matches: DataFrame, tolerance: float = TOLERANCE, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return each player's wins, losses and ``strength``, fitted to a relative cost ``tolerance``.

    Uses memoryless BFGS, preconditioned with the Hessian diagonal, and halves the step whenever
    the cost increases. The L2 penalty bounds the optimality gap by half the squared gradient
    norm, so the stopping criterion guarantees the tolerance.
    """
    results = stage(count_results(matches)).rows
    checkpointer = IterationCheckpointer(matches.sparkSession)
    aggregates = _build_solver_aggregates()
    initial_values = {
        "strength": F.lit(0.0),
        "step": F.lit(0.0),
        "last_gradient": F.lit(0.0),
    }
    candidate = stage(records(results)).rows.withColumns(initial_values)
    lowest_cost = float("inf")

    with RepeatedLookup(results, "winner_fk", "loser_fk") as edges:
        for _ in range(max_steps):
            state = checkpointer.advance(
                _evaluate_objective(candidate, edges), **aggregates
            )
            cost, gap_bound = state.figures["cost"], state.figures["excess"]
            if gap_bound <= tolerance * (cost - gap_bound):
                return state.rows.select("player_id", "wins", "losses", "strength")
            if cost > lowest_cost:
                half_step = F.col("step") / 2
                candidate = state.rows.withColumns(
                    {"strength": F.col("strength") - half_step, "step": half_step}
                )
            else:
                lowest_cost, candidate = cost, _apply_lbfgs_step(
                    state.rows, state.figures
                )
    raise ConvergenceError(
        f"strengths are not within {tolerance} after {max_steps} steps"
    )


def _evaluate_objective(players: DataFrame, edges: RepeatedLookup) -> DataFrame:
    """Compute each player's ``cost`` term, ``gradient`` and ``curvature`` (Hessian diagonal)."""
    match_count = F.col("times")
    strength = F.col("strength")
    loss_logit = F.col("loser") - F.col("winner")
    loss_prob = 1 / (1 + F.exp(-loss_logit))
    match_cost = F.greatest(loss_logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(loss_logit)))
    grad = match_count * loss_prob
    hess = match_count * loss_prob * (1 - loss_prob)
    sides = [
        ("winner_fk", match_count * match_cost, -grad, hess),
        ("loser_fk", F.lit(0.0), grad, hess),
    ]
    match_terms = edges.join(*alias_for_both_sides(players, "strength")).select(
        stacked(["player_id", "cost", "gradient", "curvature"], sides)
    )
    penalty_terms = players.withColumns(
        {"cost": strength * strength / 2, "gradient": strength, "curvature": F.lit(1.0)}
    )
    terms = union_all([penalty_terms, match_terms])
    return terms.groupBy("player_id").agg(*summed(*terms.drop("player_id").columns))


def _build_solver_aggregates() -> dict[str, Column]:
    """Build sums for the cost, optimality gap bound and ``_apply_lbfgs_step`` inner products."""
    gradient = F.col("gradient")
    curvature = F.col("curvature")
    step = F.col("step")
    gradient_diff = gradient - F.col("last_gradient")
    terms = {
        "cost": F.col("cost"),
        "excess": gradient * gradient / 2,
        "step_gradient": step * gradient,
        "step_change": step * gradient_diff,
        "change_gradient": gradient_diff * gradient / curvature,
        "change_change": gradient_diff * gradient_diff / curvature,
    }
    return {name: F.zeroifnull(F.sum(term)) for name, term in terms.items()}


def _apply_lbfgs_step(players: DataFrame, metrics: Mapping[str, float]) -> DataFrame:
    """Update strengths using the L-BFGS two-loop recursion with history size 1 (Nocedal, 1980)."""
    alpha = beta = 0.0
    if (scale := metrics["step_change"]) > 0:
        alpha = metrics["step_gradient"] / scale
        beta = (metrics["change_gradient"] - alpha * metrics["change_change"]) / scale
    gradient = F.col("gradient")
    corrected_gradient = gradient - alpha * (gradient - F.col("last_gradient"))
    step = (beta - alpha) * F.col("step") - corrected_gradient / F.col("curvature")
    return players.withColumns(
        {"strength": F.col("strength") + step, "step": step, "last_gradient": gradient}
    )
