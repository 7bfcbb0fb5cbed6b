"""Per-player time series reports.

A catch-all player id can heavily skew the data, so no window runs directly over a player's fact
rows. They are first reduced to one row per day or year, or numbered across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.operators.numbering import add_row_numbers, position
from courtstar.operators.survivors import last_per_key
from courtstar.star.appearances import is_win
from courtstar.star.marts import Mart

FORM_WINDOW_DAYS = 364


def form(mart: Mart, window_days: int = FORM_WINDOW_DAYS) -> DataFrame:
    """Return each player's rest days and rolling results and aces before each tournament date."""
    daily_df = (
        mart.facts("player_id", "date", "is_winner", "ace")
        .filter("date IS NOT NULL")
        .groupBy("player_id", F.unix_date("date").alias("day"))
        .agg(
            *named(
                matches=F.count("*"),
                wins=F.count_if(is_win()),
                aces=F.sum("ace"),
                with_aces=F.count("ace"),
            )
        )
    )
    player_window = Window.partitionBy("player_id").orderBy("day")

    def sum_prior(col_name: str) -> Column:
        return F.sum(col_name).over(player_window.rangeBetween(-window_days, -1))

    return daily_df.select(
        "player_id",
        *named(
            date=F.date_from_unix_date("day"),
            prior_matches=F.zeroifnull(sum_prior("matches")),
            prior_wins=F.zeroifnull(sum_prior("wins")),
            prior_win_rate=F.try_divide(sum_prior("wins"), sum_prior("matches")),
            prior_avg_aces=F.try_divide(sum_prior("aces"), sum_prior("with_aces")),
            rest_days=F.col("day") - F.lag("day").over(player_window),
        ),
    )


def compute_year_end_ranks(mart: Mart) -> DataFrame:
    """Return each player's last known rank at each year end, forward-filling inactive years."""
    rank, active_year = F.col("rank"), F.col("played")
    ranked_df = (
        mart.facts("player_id", "date", "rank", "rank_points")
        .filter("date IS NOT NULL AND rank > 0")
        .withColumns({"played": F.year("date"), "standing": -rank})
    )
    window = Window.partitionBy("player_id").orderBy(active_year)
    return (
        last_per_key(
            ranked_df, ["player_id", "played"], ["date", "standing", "rank_points"]
        )
        .withColumn("change", rank - F.lag(rank).over(window))
        .withColumn(
            "holds_until", F.coalesce(F.lead(active_year).over(window) - 1, active_year)
        )
        .withColumn("year", F.explode(F.sequence(active_year, "holds_until")))
        .withColumn(
            "rank_change",
            F.when(F.col("year") == active_year, F.col("change")).otherwise(0),
        )
        .withColumnRenamed("date", "as_of_date")
        .select("player_id", "year", "as_of_date", "rank", "rank_points", "rank_change")
    )


def compute_streaks(mart: Mart) -> DataFrame:
    """Return each player's longest win streak (the earliest on ties) and current streak.

    If a match has conflicting fact rows, its wins are counted before its losses.
    """
    order_cols = ["player_id", "date", "tournament_id", "match_num"]
    matches_df = (
        mart.facts(*order_cols, "is_winner")
        .filter("date IS NOT NULL")
        .groupBy(*order_cols)
        .agg(*named(wins=F.count_if(is_win()), lost=F.bool_or(~is_win())))
    )
    # Gaps and islands: each loss adds a zero-win row that starts the next streak. Every added
    # row shifts all later rows by one position, so the rows of a streak share the same offset.
    win_counts = F.when(F.col("lost"), F.array("wins", F.lit(0))).otherwise(
        F.array("wins")
    )
    win_date = F.when(F.col("wins") > 0, F.col("date"))
    streak = F.struct(
        *named(longest_streak="wins", streak_from="first_win", streak_to="last_win")
    )
    return (
        add_row_numbers(matches_df, "turn", order_cols)
        .select("turn", "player_id", "date", F.explode(win_counts).alias("wins"))
        .withColumn("run", position() - F.col("turn"))
        .groupBy("player_id", "run")
        .agg(
            *named(
                wins=F.sum("wins"), first_win=F.min(win_date), last_win=F.max(win_date)
            )
        )
        .groupBy("player_id")
        .agg(
            F.max_by(streak, F.struct("wins", -F.col("run"))).alias("longest"),
            F.max_by("wins", "run").alias("current_streak"),
        )
        .select("player_id", "longest.*", "current_streak")
    )
