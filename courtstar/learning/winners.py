"""Predict win probabilities from pre-match features."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named, nan_to_null, positive
from courtstar.learning.features import (
    TRAIN_BEFORE,
    as_vector,
    weighted_sum,
    with_features,
    with_train_flag,
)
from courtstar.sources.scratch import stage

# Heights outside this range are data errors or were recorded in metres.
PLAUSIBLE_HEIGHT_CM = (140, 230)


def _build_player_features(side: str) -> dict[str, Column]:
    """Build the pre-match feature expressions for one player."""
    rank, seed = (positive(nan_to_null(f"{side}_{name}")) for name in ("rank", "seed"))
    height = F.col(f"{side}_ht")
    return {
        "log_rank": F.log(rank),
        "log_points": F.log1p(f"{side}_rank_points"),
        "unranked": rank.isNull().cast("int"),
        "unseeded": seed.isNull().cast("int"),
        "top_seeded": F.zeroifnull(1 / seed),
        "height": F.when(height.between(*PLAUSIBLE_HEIGHT_CM), height),
    }


def predict_win_probabilities(
    raw_df: DataFrame, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Fit a logistic regression on matches before the cutoff and score the rest.

    Each match is modelled as ``player_a`` (the lower id) against ``player_b``, with a's values
    minus b's as features. Ordering players by id avoids the target leakage that the winner and
    loser columns would cause. With no training data, every probability is 0.5.
    """
    winner_id = F.col("winner_id")
    loser_id = F.col("loser_id")
    matchup_columns = {
        "player_a": F.least(winner_id, loser_id),
        "player_b": F.greatest(winner_id, loser_id),
        "a_won": winner_id < loser_id,
    }
    winner_features = _build_player_features("winner")
    loser_features = _build_player_features("loser")
    sign = F.when(matchup_columns["a_won"], 1).otherwise(-1)
    feature_diffs = {
        name: sign * (winner_features[name] - loser_features[name])
        for name in winner_features
    }
    features_df = with_features(
        with_train_flag(raw_df.filter(winner_id != loser_id), train_before),
        feature_diffs,
    )
    matches = stage(
        features_df.select(
            "line_no", "is_early", *named(**matchup_columns), *feature_diffs
        ),
        earlier=F.count_if("is_early"),
    )

    probability = F.lit(0.5)
    if matches.figures["earlier"]:
        label = F.col("a_won").cast("double").alias("label")
        train_df = matches.rows.filter("is_early").select(
            as_vector(feature_diffs), label
        )
        # Having the lower id is no advantage, so there is no intercept.
        model = LogisticRegression(fitIntercept=False, regParam=1e-3, tol=1e-4).fit(
            train_df
        )
        probability = 1 / (
            1 + F.exp(-weighted_sum(feature_diffs, model.coefficients.toArray()))
        )
    test_df = matches.rows.filter("NOT is_early")
    return test_df.select(
        "line_no", *matchup_columns, probability.alias("a_probability")
    )
