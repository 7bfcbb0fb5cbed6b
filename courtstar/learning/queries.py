"""Prediction and clustering queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtstar.learning.durations import predict_durations
from courtstar.learning.styles import compute_career_serve_rates, with_style
from courtstar.learning.winners import predict_win_probabilities
from courtstar.sources.inputs import read_input
from courtstar.star.marts import SourceMart


def predict_match_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for matches from 2020 onward, training on earlier seasons."""
    return predict_win_probabilities(read_input(spark, data_dir, "raw_matches"))


def predict_match_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for matches that are missing one, and for the test set (2020 onward)."""
    return predict_durations(read_input(spark, data_dir, "raw_matches"))


def cluster_serve_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serve rates and one of four serving styles per player with enough service points."""
    return with_style(
        compute_career_serve_rates(SourceMart.from_folder(spark, data_dir))
    )
