"""Queries that build individual relational tables from the cleaned file in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtstar.findings import report
from courtstar.operators.lookup import materialize_for_join
from courtstar.relational import tables
from courtstar.session import run_concurrently
from courtstar.sources.inputs import read_input
from courtstar.sources.scratch import stage


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "processed_matches"),
        read_input(spark, data_dir, "country_replies"),
    )


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country table and report countries without a usable API response."""
    cleaned, responses = _read_inputs(spark, data_dir)
    country = stage(tables.build_country_table(cleaned, responses)).rows
    report(
        tables.find_incomplete_countries(country, responses), "countries_without_reply"
    )
    return country


def normalize_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tournament table and report ids with conflicting attributes across matches."""
    cleaned, responses = _read_inputs(spark, data_dir)
    country, _ = run_concurrently(
        spark,
        lambda: stage(tables.build_country_table(cleaned, responses)).rows,
        lambda: report(
            tables.find_tournament_conflicts(cleaned), "conflicting_tournaments"
        ),
    )
    return tables.tournaments(cleaned, country)


def normalize_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player table from winners and losers, deduplicated by id."""
    cleaned, responses = _read_inputs(spark, data_dir)
    return tables.players(
        cleaned, materialize_for_join(tables.build_country_table(cleaned, responses))
    )


def normalize_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match table, with ids assigned in file order."""
    return tables.matches(read_input(spark, data_dir, "processed_matches"))


def normalize_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics table, with one winner row and one loser row per match."""
    cleaned = read_input(spark, data_dir, "processed_matches")
    return tables.build_player_stats(tables.assign_match_ids(cleaned))
