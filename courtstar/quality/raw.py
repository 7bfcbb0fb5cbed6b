"""Data quality checks that run on the raw file before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.cleaning.scores import parse_sets
from courtstar.functions import first_label, named, nan_to_null, stacked
from courtstar.operators.constraints import find_duplicate_candidates
from courtstar.operators.reshape import union_all
from courtstar.schemas import FILE_MATCH_KEY, SERVE_MEASURES
from courtstar.sides import unpivot_sides

# Each predicate is true when a player's serve counts are inconsistent.
SERVE_VIOLATION_RULES = {
    "negative": f"least({', '.join(SERVE_MEASURES)}) < 0",
    "first_in": "first_in > service_points",
    "first_won": "first_won > first_in",
    "second_serve": "second_won + double_fault > service_points - first_in",
    "aces": "ace > first_won + second_won",
    "break_points": "break_points_saved > break_points_faced",
}


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Find groups of rows that are identical except for ``line_no``, treating NaN as null."""
    aggregates = {
        "first_line_no": F.min("line_no"),
        "last_line_no": F.max("line_no"),
        "surplus_rows": F.count("*") - 1,
    }
    return (
        find_duplicate_candidates(raw, FILE_MATCH_KEY)
        .withColumns(
            {name: nan_to_null(name) for name, dtype in raw.dtypes if dtype == "double"}
        )
        .groupBy(*(name for name in raw.columns if name != "line_no"))
        .agg(*named(**aggregates))
        .filter("surplus_rows > 0")
        .select(
            "first_line_no", "last_line_no", "tourney_id", "match_num", "surplus_rows"
        )
    )


def find_serve_violations(raw: DataFrame) -> DataFrame:
    """Return one row per match, side and violated rule. Missing counts are not violations."""
    side = F.when(F.col("is_winner") == 1, "winner").otherwise("loser")
    rules = [
        (F.lit(rule), F.expr(predicate))
        for rule, predicate in SERVE_VIOLATION_RULES.items()
    ]
    return (
        unpivot_sides(raw)
        .withColumns({name: nan_to_null(name) for name in SERVE_MEASURES})
        .select("line_no", side.alias("side"), stacked(["rule", "broken"], rules))
        .filter("broken")
        .drop("broken")
    )


def find_irregular_scores(raw: DataFrame) -> DataFrame:
    """Find matches whose score shows no completed win, with the first ``problem`` that applies.

    The labels are ``no_sets`` for a walkover or missing score, ``stopped_early``,
    ``unfinished_set``, ``loser_ahead`` if the sides appear swapped, and ``set_count`` if the
    winner's set count differs from the number that ``best_of`` requires.
    """
    game_margin = F.col("winner_games") - F.col("loser_games")
    sets_won = F.count_if(game_margin > 0)
    sets_lost = F.count_if(game_margin < 0)
    problem = first_label(
        {
            "no_sets": F.count("set_no") == 0,
            "stopped_early": F.bool_or("stopped_early"),
            "unfinished_set": ~F.bool_and("finished"),
            "loser_ahead": sets_lost > sets_won,
            "set_count": 2 * sets_won - 1 != F.col("best_of"),
        }
    )
    match_columns = ["line_no", "best_of"]
    return (
        union_all([raw.select(*match_columns), parse_sets(raw, *match_columns)])
        .groupBy(*match_columns)
        .agg(*named(sets_won=sets_won, sets_lost=sets_lost, problem=problem))
        .filter("problem IS NOT NULL")
    )
