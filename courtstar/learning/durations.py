"""Predict match duration from the points played, to impute missing ``minutes``."""

from __future__ import annotations

import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import fold, named
from courtstar.learning.features import (
    TRAIN_BEFORE,
    as_vector,
    weighted_sum,
    with_features,
    with_train_flag,
)
from courtstar.sources.scratch import stage

PLAUSIBLE_MINUTES = (1, 400)
PLAUSIBLE_SERVICE_POINTS = (1, 1000)
# Rallies are longer on some surfaces. Hard courts and unknown surfaces are the baseline category.
SURFACE_FEATURE_CATEGORIES = ("clay", "grass", "carpet")
# Fallback heuristic used when there is no training data.
MINUTES_PER_POINT = 0.65


def predict_durations(
    raw_df: DataFrame, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Fit minutes per point by surface on valid durations before the cutoff; predict the rest.

    ``kind`` is ``test`` where the actual duration is known and ``fill`` where it is missing or
    out of range.
    """
    winner_svpt = F.col("w_svpt")
    loser_svpt = F.col("l_svpt")
    has_valid_points = winner_svpt.between(
        *PLAUSIBLE_SERVICE_POINTS
    ) & loser_svpt.between(*PLAUSIBLE_SERVICE_POINTS)
    points = winner_svpt + loser_svpt
    features = {
        "points": points,
        **{
            name: F.when(F.col("surface") == name, points)
            for name in SURFACE_FEATURE_CATEGORIES
        },
    }
    valid_df = with_train_flag(
        raw_df.filter(has_valid_points), train_before
    ).withColumn("surface", fold("surface"))
    matches_df = with_features(valid_df, features)

    has_valid_minutes = F.col("minutes").between(*PLAUSIBLE_MINUTES).eqNullSafe(True)
    is_train = has_valid_minutes & F.col("is_early")
    prediction = _fit(matches_df.filter(is_train), list(features))
    return matches_df.filter(~is_train).select(
        "line_no",
        *named(
            kind=F.when(has_valid_minutes, "test").otherwise("fill"),
            minutes="minutes",
            predicted_minutes=F.greatest(prediction, F.lit(PLAUSIBLE_MINUTES[0])),
        ),
    )


def _fit(train_df: DataFrame, features: list[str]) -> Column:
    """Fit weighted least squares on the mean duration per feature vector; return the prediction.

    Weighting by match count is equivalent to fitting every match, using only a few thousand rows.
    """
    means = stage(
        train_df.groupBy(*features).agg(*named(label=F.avg("minutes"), n=F.count("*")))
    )
    if means.row_count == 0:
        return F.col("points") * MINUTES_PER_POINT
    regression = LinearRegression(weightCol="n", solver="normal", regParam=1e-6)
    model = regression.fit(means.rows.select(as_vector(features), "label", "n"))
    return model.intercept + weighted_sum(features, model.coefficients.toArray())
