"""Rating queries over the matches from both sources in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtstar.ratings.elo import compute_season_ratings
from courtstar.ratings.pagerank import compute_pagerank
from courtstar.ratings.strengths import fit_strengths
from courtstar.star.sources import Sources


def season_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating at the end of every season they played."""
    return compute_season_ratings(
        Sources.from_folder(spark, data_dir).matches_by_season()
    )


def win_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time PageRank scores, where beating a highly rated player counts for more."""
    return compute_pagerank(Sources.from_folder(spark, data_dir).matches())


def fit_player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an opponent-adjusted Bradley-Terry strength for each player from all results."""
    return fit_strengths(Sources.from_folder(spark, data_dir).matches())
