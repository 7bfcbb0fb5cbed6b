"""The graph of match results used as input to all rating algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import stacked, summed


def count_results(matches: DataFrame, *period_columns: str) -> DataFrame:
    """Count how many ``times`` each ``winner_fk`` beat each ``loser_fk``, optionally per period.

    Matches with a null player key or the same player on both sides are excluded.
    """
    valid_matches = matches.filter("winner_fk != loser_fk")
    return valid_matches.groupBy("winner_fk", "loser_fk", *period_columns).agg(
        F.count("*").alias("times")
    )


def records(results: DataFrame) -> DataFrame:
    """Return total ``wins`` and ``losses`` for each ``player_id`` in the results."""
    zero = F.lit(0).cast("bigint")
    sides = [("winner_fk", "times", zero), ("loser_fk", zero, "times")]
    player_results = results.select(stacked(["player_id", "wins", "losses"], sides))
    return player_results.groupBy("player_id").agg(*summed("wins", "losses"))


def alias_for_both_sides(players: DataFrame, value_column: str) -> list[DataFrame]:
    """Return two lookups to join to results, with the value aliased as ``winner`` and ``loser``."""
    lookup = players.select("player_id", value_column)
    return [lookup.toDF(f"{side}_fk", side) for side in ("winner", "loser")]
