"""Test that the models beat simple baselines on held-out seasons without target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtstar.learning import queries
from courtstar.learning.durations import predict_durations
from courtstar.learning.styles import RATES, with_style
from courtstar.learning.winners import predict_win_probabilities
from courtstar.schemas import WIDE_SERVE_COLUMNS
from courtstar.sources.inputs import read_input
from courtstar.specs import build_spec_sql
from tests.compare import assert_equals_sql, assert_same_rows, to_sorted_rows, run_sql
from tests.tables import create_df


@pytest.fixture
def raw(spark, sample_dir):
    return read_input(spark, sample_dir, "raw_matches")


def replace_later_rows(raw_df, replacement_df):
    is_holdout = F.col("tourney_date") >= 2020_01_01
    return raw_df.where(~is_holdout).unionByName(replacement_df.where(is_holdout))


def test_predicts_win_probability_for_every_holdout_match(case):
    predictions = queries.predict_match_winner(*case).toArrow()
    expected_sql = build_spec_sql("later_pairings")
    assert_equals_sql(
        predictions.drop_columns("a_probability"), expected_sql, case.data_dir
    )
    assert all(
        0 <= probability <= 1
        for probability in predictions["a_probability"].to_pylist()
    )


def test_win_probabilities_beat_ranking_baseline(raw):
    predictions = predict_win_probabilities(raw).join(raw, "line_no").toPandas()
    baseline_winner_prob = 0.5 + 0.15 * np.sign(
        predictions.loser_rank - predictions.winner_rank
    ).fillna(0)
    assert len(predictions) >= 1_000
    assert ((predictions.a_probability - predictions.a_won) ** 2).mean() < (
        (baseline_winner_prob - 1) ** 2
    ).mean()


def test_win_probabilities_have_no_target_leakage(raw):
    opposite_side = {"winner": "loser", "loser": "winner"}
    name_parts = (name.partition("_") for name in raw.columns)
    swapped_df = raw.toDF(
        *(
            opposite_side.get(side, side) + sep + suffix
            for side, sep, suffix in name_parts
        )
    )
    outcome_columns = ["score", "minutes", *WIDE_SERVE_COLUMNS]
    masked_df = swapped_df.withColumns(dict.fromkeys(outcome_columns, F.lit(None)))
    actual, expected = (
        dict(predict_win_probabilities(df).select("line_no", "a_probability").collect())
        for df in (replace_later_rows(raw, masked_df), raw)
    )
    assert actual == pytest.approx(expected)


def test_predicts_duration_for_every_match_outside_training_set(case):
    predictions = queries.predict_match_minutes(*case).toArrow()
    expected_sql = build_spec_sql("durations_to_predict")
    assert_equals_sql(
        predictions.drop_columns("predicted_minutes"), expected_sql, case.data_dir
    )
    assert all(
        0 < minutes < np.inf for minutes in predictions["predicted_minutes"].to_pylist()
    )


def test_duration_predictions_halve_mae_of_mean_baseline(raw):
    predictions = predict_durations(raw).where("kind = 'test'").toPandas()
    train_df = raw.where("tourney_date < 20200101 AND minutes BETWEEN 1 AND 400")
    train_mean = train_df.select(F.avg("minutes")).first()[0]
    mae = (predictions.minutes - predictions.predicted_minutes).abs().mean()
    assert len(predictions) >= 1_000
    assert mae <= (predictions.minutes - train_mean).abs().mean() / 2


def test_duration_predictions_have_no_target_leakage(raw):
    modified_df = replace_later_rows(raw, raw.withColumn("minutes", F.lit(7)))
    actual_df, expected_df = (
        predict_durations(df).drop("kind", "minutes") for df in (modified_df, raw)
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("earlier_rows", [0, 1])
def test_models_handle_empty_or_single_row_training_set(raw, earlier_rows):
    valid_df = raw.where(
        "w_svpt > 0 AND minutes BETWEEN 1 AND 400 AND winner_id > loser_id"
    )
    df = replace_later_rows(valid_df.orderBy("line_no").limit(earlier_rows), raw)
    assert predict_win_probabilities(df).toPandas().a_probability.between(0, 1).all()
    assert predict_durations(df).toPandas().predicted_minutes.between(1, 2_000).all()


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_assigns_serve_style_to_every_eligible_player(case):
    clustered = queries.cluster_serve_styles(*case).toArrow()
    assert_equals_sql(
        clustered.drop_columns("style"),
        build_spec_sql("career_serve_rates"),
        case.data_dir,
    )
    assert set(clustered["style"].to_pylist()) <= {0, 1, 2, 3}


def test_style_clustering_cost_is_close_to_best_kmeans_restart(spark, sample_dir):
    rates = run_sql(build_spec_sql("career_serve_rates"), sample_dir)
    clustered = with_style(spark.createDataFrame(rates)).toPandas()
    points = clustered[list(RATES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_kmeans_cost(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return within_cluster_sum_of_squares(points, labels)

    assert within_cluster_sum_of_squares(
        points, clustered["style"].to_numpy()
    ) <= 1.1 * min(map(compute_kmeans_cost, range(30)))
    assert clustered.groupby("style").ace_rate.mean().is_monotonic_increasing


def test_style_clustering_handles_fewer_players_than_clusters(spark):
    schema = "player_id bigint, " + ", ".join(f"{rate} double" for rate in RATES)
    rates_df = create_df(
        spark, schema, (1, 0.2, 0.0, 0.6, 0.7), (2, 0.1, 0.0, 0.6, 0.7)
    )
    assert to_sorted_rows(with_style(rates_df).select("player_id", "style")) == [
        (1, 1),
        (2, 0),
    ]
