"""Test player ratings against reference values computed from individual matches."""

import math
from collections import Counter

import numpy as np
import pytest

from courtstar.ratings import queries
from courtstar.ratings.strengths import ConvergenceError, fit_strengths
from courtstar.specs import build_spec_sql
from tests.compare import to_sorted_rows, run_sql
from tests.tables import create_df


@pytest.fixture
def results(case):
    """Return the winner, loser and year of every match that counts toward ratings."""
    matches = run_sql(
        build_spec_sql("all_matches") + " WHERE winner_fk <> loser_fk", case.data_dir
    )
    return to_sorted_rows(matches.select(["winner_fk", "loser_fk", "year"]))


def count_wins_and_losses(results):
    wins, losses = (Counter(match[side] for match in results) for side in (0, 1))
    return {player: (wins[player], losses[player]) for player in sorted(wins | losses)}


def assert_nearly_optimal(fitted_rows, results):
    """Assert the fitted cost is within 0.1% of the minimum found by full-Hessian Newton steps."""
    win_loss_counts = count_wins_and_losses(results)
    assert [row[:3] for row in fitted_rows] == [
        (player, *counts) for player, counts in win_loss_counts.items()
    ]
    design_matrix = np.zeros((len(results), len(win_loss_counts)))
    for side, sign in [(0, 1), (1, -1)]:
        player_indices = np.searchsorted(
            list(win_loss_counts), [match[side] for match in results]
        )
        design_matrix[np.arange(len(results)), player_indices] = sign

    def compute_cost(strengths):
        return (
            np.logaddexp(0, -design_matrix @ strengths).sum()
            + strengths @ strengths / 2
        )

    optimal_strengths = np.zeros(len(win_loss_counts))
    for _ in range(15):
        residuals = 1 / (1 + np.exp(design_matrix @ optimal_strengths))
        hessian = (
            design_matrix.T * (residuals * (1 - residuals))
        ) @ design_matrix + np.eye(len(win_loss_counts))
        optimal_strengths -= np.linalg.solve(
            hessian, optimal_strengths - design_matrix.T @ residuals
        )
    assert all(math.isfinite(row[3]) for row in fitted_rows)
    assert compute_cost(
        np.array([row[3] for row in fitted_rows])
    ) <= 1.001 * compute_cost(optimal_strengths)


@pytest.mark.parametrize(
    "results",
    [[(1, 2)] * 3_000, [(1, 2), (2, 1)], [(n, n + 1) for n in range(12)] * 40],
    ids=["one_sided", "even", "pecking_order"],
)
def test_fit_strengths_converges_on_imbalanced_results(spark, results):
    matches_df = create_df(spark, "winner_fk bigint, loser_fk bigint", *results)
    assert_nearly_optimal(to_sorted_rows(fit_strengths(matches_df)), results)


def test_fit_strengths_raises_if_not_converged(spark):
    with pytest.raises(ConvergenceError):
        fit_strengths(
            create_df(spark, "winner_fk bigint, loser_fk bigint", (1, 2)), max_steps=1
        )
