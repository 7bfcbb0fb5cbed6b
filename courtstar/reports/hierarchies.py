"""Rollups along the star schema's date, place, level and round hierarchies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named, paired_sums, positive
from courtstar.operators.subtotals import (
    aggregate_cube,
    roll_up_metrics,
    aggregate_grouping_sets,
)
from courtstar.star.appearances import is_win
from courtstar.star.marts import Mart

_PLACE_HIERARCHY = {
    f"tournament_{name}": name for name in ("region", "country_name", "city", "name")
}

# (numerator, denominator) columns for each serve rate.
SERVE_RATES = {
    "first_in_rate": ("first_in", "service_points"),
    "first_won_rate": ("first_won", "first_in"),
    "break_save_rate": ("break_points_saved", "break_points_faced"),
}


def _sum_and_count(column: Column | str) -> tuple[Column, Column]:
    return F.sum(column), F.count(column)


def summarise_by_date(mart: Mart) -> DataFrame:
    """Roll up facts, players, aces, double faults and duration by year, quarter, month and day."""
    levels = ["year", "quarter", "month", "day"]
    return roll_up_metrics(
        mart.facts(*levels, "player_id", "ace", "double_fault", "minutes"),
        levels,
        distinct={"players": "player_id"},
        sums={"aces": "ace", "double_faults": "double_fault"},
        ratios={"avg_minutes": _sum_and_count("minutes")},
    )


def summarise_by_place(mart: Mart) -> DataFrame:
    """Roll up facts, editions, players, aces and duration by region, country, city and tournament."""
    facts = mart.facts(
        *_PLACE_HIERARCHY, "tournament_id", "player_id", "ace", "minutes"
    )
    return roll_up_metrics(
        facts.withColumnsRenamed(_PLACE_HIERARCHY),
        list(_PLACE_HIERARCHY.values()),
        distinct={"tournaments": "tournament_id", "players": "player_id"},
        sums={"aces": "ace"},
        ratios={"avg_minutes": _sum_and_count("minutes")},
    )


def summarise_by_level(mart: Mart) -> DataFrame:
    """Roll up average rank and serve rates by tournament level and name. Rank 0 means unranked."""
    levels = ["tournament_level", "tournament_name"]
    count_columns = dict.fromkeys(
        column for pair in SERVE_RATES.values() for column in pair
    )
    rates = {name: paired_sums(*pair) for name, pair in SERVE_RATES.items()}
    facts = mart.facts(*levels, "rank", *count_columns)
    return roll_up_metrics(
        facts, levels, ratios={"avg_rank": _sum_and_count(positive("rank")), **rates}
    )


def summarise_by_round(mart: Mart) -> DataFrame:
    """Roll up winner aces, loser aces and maximum duration by round and match."""
    match_key = ["round", "tournament_id", "match_num"]
    aggregates = {
        "records": F.count("is_winner"),
        "winner_aces": F.sum(F.when(is_win(), F.col("ace"))),
        "loser_aces": F.sum(F.when(F.col("is_winner") == 0, F.col("ace"))),
        "max_minutes": F.max("minutes"),
    }
    facts = mart.facts(*match_key, "is_winner", "ace", "minutes")
    depth = 2 - F.grouping("round") - F.grouping("match_num")
    totals = aggregate_grouping_sets(
        facts, [[], ["round"], match_key], depth=depth, **aggregates
    )
    return totals.select("depth", *match_key, *aggregates)


def summarise_by_surface_and_hands(mart: Mart) -> DataFrame:
    """Compute a cube of win rate and average aces over surface, player hand and opponent hand.

    ``totalled`` is a bitmask of the dimensions a row aggregates over: 4, 2 and 1 respectively.
    """
    dimensions = ["surface", "player_hand", "opponent_hand"]
    partial_aggregates = named(
        facts=F.count("*"),
        won=F.count_if(is_win()),
        aces=F.sum("ace"),
        with_aces=F.count("ace"),
    )
    return aggregate_cube(
        mart.facts(*dimensions, "is_winner", "ace")
        .groupBy(*dimensions)
        .agg(*partial_aggregates),
        dimensions,
        records=F.zeroifnull(F.sum("facts")),
        wins=F.zeroifnull(F.sum("won")),
        win_rate=F.try_divide(F.sum("won"), F.sum("facts")),
        avg_aces=F.try_divide(F.sum("aces"), F.sum("with_aces")),
    )
