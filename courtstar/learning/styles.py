"""Cluster players into serving styles by their career serve rates."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import label_at, named, summed
from courtstar.learning.features import as_vector, with_features
from courtstar.session import run_concurrently
from courtstar.sources.scratch import stage
from courtstar.star.marts import Mart

NUM_STYLES = 4
# Rates based on fewer service points than this are mostly noise.
MIN_SERVICE_POINTS = 500
# Maps each rate to its (numerator, denominator) columns.
RATES = {
    "ace_rate": ("ace", "service_points"),
    "fault_rate": ("double_fault", "service_points"),
    "first_in_rate": ("first_in", "service_points"),
    "first_won_rate": ("first_won", "first_in"),
}
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def compute_career_serve_rates(mart: Mart) -> DataFrame:
    """Compute serve rates for players with enough service points, ignoring rows with nulls."""
    count_columns = list(
        dict.fromkeys(column for pair in RATES.values() for column in pair)
    )
    return (
        mart.facts("player_id", *count_columns)
        .dropna()
        .groupBy("player_id")
        .agg(*summed(*count_columns))
        .filter(
            (F.col("service_points") >= MIN_SERVICE_POINTS) & (F.col("first_in") > 0)
        )
        .select(
            "player_id",
            *named(**{rate: F.try_divide(*pair) for rate, pair in RATES.items()}),
        )
    )


def with_style(rates_df: DataFrame, num_styles: int = NUM_STYLES) -> DataFrame:
    """Add each player's ``style`` cluster, numbered from 0 in ascending order of ace rate.

    The rates are scaled to unit variance so that they contribute equally to the distance.
    """
    players = stage(rates_df, **{rate: F.stddev_pop(rate) for rate in RATES})
    scaled_rates = {
        f"scaled_{rate}": F.try_divide(rate, F.lit(players.figures[rate]))
        for rate in RATES
    }
    features_df = with_features(players.rows, scaled_rates).select(
        *rates_df.columns, as_vector(scaled_rates)
    )
    # MLlib fails if k exceeds the number of distinct points.
    num_clusters = players.rows.select(*RATES).distinct().limit(num_styles).count()
    if num_clusters < 2:
        return players.rows.withColumn("style", F.lit(0))

    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed, tol=0.02).fit, features_df)
        for seed in _SEEDS
    )
    models = run_concurrently(rates_df.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    style = label_at(
        "prediction", [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(features_df).select(
        *rates_df.columns, style.alias("style")
    )
