"""Player career and season reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstar.functions import named, paired_sums, positive
from courtstar.reports.matches import is_final
from courtstar.star.appearances import is_win
from courtstar.star.marts import Mart


def summarise_careers(mart: Mart) -> DataFrame:
    """Return matches, wins, titles, opponents, career span, best rank and ace rate per player."""
    facts_df = mart.facts(
        *("player_id", "opponent_player_id", "tournament_id", "date", "round"),
        *("is_winner", "rank", "ace", "service_points"),
    )
    return facts_df.groupBy("player_id").agg(
        *named(
            matches=F.count("*"),
            wins=F.count_if(is_win()),
            titles=F.count_distinct(
                F.when(is_win() & is_final(), F.col("tournament_id"))
            ),
            opponents=F.count_distinct("opponent_player_id"),
            first_date=F.min("date"),
            last_date=F.max("date"),
            best_rank=F.min(positive("rank")),
            ace_rate=F.try_divide(*paired_sums("ace", "service_points")),
        )
    )


def rank_top_players(mart: Mart, top_n: int = 10) -> DataFrame:
    """Return the top players by wins per year and surface. Ties share a rank and are all kept.

    Spark pushes the rank limit below the window's shuffle, so the task for a season receives
    only the top rows of each partition instead of every player.
    """
    rank_window = Window.partitionBy("year", "surface").orderBy(F.desc("wins"))
    return (
        mart.facts("year", "surface", "player_id", "is_winner")
        .filter("year IS NOT NULL AND surface IS NOT NULL")
        .groupBy("year", "surface", "player_id")
        .agg(*named(matches=F.count("*"), wins=F.count_if(is_win())))
        .filter("wins > 0")
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(mart.members("dim_player"), "player_id")
        .select("year", "surface", "player_id", "name", "matches", "wins", "place")
    )
