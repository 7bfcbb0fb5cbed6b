"""Report queries that run directly against the two sources in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtstar.reports import comparisons, hierarchies, matches, players, timelines
from courtstar.star.marts import SourceMart
from courtstar.star.sources import Sources


def rollup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by year, quarter, month and day."""
    return hierarchies.summarise_by_date(SourceMart.from_folder(spark, data_dir))


def rollup_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by region, country, city and tournament name."""
    return hierarchies.summarise_by_place(SourceMart.from_folder(spark, data_dir))


def rollup_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field strength and serve quality by tournament level and name."""
    return hierarchies.summarise_by_level(SourceMart.from_folder(spark, data_dir))


def rollup_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by round and by individual match."""
    return hierarchies.summarise_by_round(SourceMart.from_folder(spark, data_dir))


def cube_surface_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rates for all combinations of surface and both players' handedness."""
    return hierarchies.summarise_by_surface_and_hands(
        SourceMart.from_folder(spark, data_dir)
    )


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player results per country, relative to its population and its region."""
    return comparisons.summarise_country_results(
        SourceMart.from_folder(spark, data_dir)
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rates of home and visiting players in each host country."""
    return comparisons.compare_home_and_visitors(
        SourceMart.from_folder(spark, data_dir)
    )


def serve_by_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ace rates and their medians by surface and height band."""
    return comparisons.summarise_serves_by_height(
        SourceMart.from_folder(spark, data_dir)
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career statistics for each player."""
    return players.summarise_careers(SourceMart.from_folder(spark, data_dir))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by wins per season and surface, including ties."""
    return players.rank_top_players(SourceMart.from_folder(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current win streaks."""
    return timelines.compute_streaks(SourceMart.from_folder(spark, data_dir))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's results over the 52 weeks before each tournament date."""
    return timelines.form(SourceMart.from_folder(spark, data_dir))


def year_end_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's last known rank and points as of each year end."""
    return timelines.compute_year_end_ranks(SourceMart.from_folder(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every pair of players who have played each other."""
    return matches.summarise_head_to_head(
        Sources.from_folder(spark, data_dir).matches()
    )


def tournament_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches, entrants, champion and runner-up of each tournament edition."""
    return matches.summarise_editions(Sources.from_folder(spark, data_dir).matches())


def upset_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate of the worse-ranked player by match format and rank gap."""
    return matches.upsets(Sources.from_folder(spark, data_dir))


def champion_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of the chain of defeats from each tournament entrant to the champion."""
    return matches.compute_champion_distance(
        Sources.from_folder(spark, data_dir).matches()
    )
