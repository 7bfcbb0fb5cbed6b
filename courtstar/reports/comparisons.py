"""Reports that compare groups of players by country, venue and height."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstar.functions import named, positive
from courtstar.operators.quantiles import quantile, summarise_frequencies
from courtstar.star.appearances import is_win
from courtstar.star.marts import Mart

HEIGHT_BAND_CM = 5


def summarise_country_results(mart: Mart) -> DataFrame:
    """Summarise results by country, with wins per million inhabitants and regional rank by wins."""
    counts = {
        "records": F.count("*"),
        "wins": F.count_if(is_win()),
        "players": F.count_distinct("player_id"),
    }
    facts = mart.facts("country_name", "player_id", "is_winner")
    results = facts.groupBy(F.col("country_name").alias("name")).agg(*named(**counts))
    return (
        mart.members("dim_country")
        .select("name", "region", "population")
        .join(results, "name", "left")
        .fillna(0, list(counts))
        .withColumns(
            {
                "win_rate": F.try_divide("wins", "records"),
                "wins_per_million": F.col("wins") * 1e6 / positive("population"),
                "region_rank": F.rank().over(
                    Window.partitionBy("region").orderBy(F.desc("wins"))
                ),
            }
        )
    )


def compare_home_and_visitors(mart: Mart) -> DataFrame:
    """Compare the win rates of home and visiting players for each host country."""
    is_home = F.col("country_name") == F.col("tournament_country_name")
    win_flag = is_win().cast("int")
    return (
        mart.facts("tournament_country_name", "country_name", "is_winner")
        .filter(is_home.isNotNull())
        .groupBy("tournament_country_name")
        .agg(
            *named(
                home_records=F.count_if(is_home),
                visitor_records=F.count_if(~is_home),
                home_win_rate=F.avg(F.when(is_home, win_flag)),
                visitor_win_rate=F.avg(F.when(~is_home, win_flag)),
            )
        )
        .withColumn("advantage", F.try_divide("home_win_rate", "visitor_win_rate"))
    )


def summarise_serves_by_height(mart: Mart) -> DataFrame:
    """Compute ace rate, its exact per-match median, and win rate by surface and height band."""
    height = F.col("player_height")
    band_and_rate = named(
        height_band=height - height % HEIGHT_BAND_CM,
        value=F.try_divide("ace", "service_points"),
    )
    frequencies = (
        mart.facts("surface", "player_height", "ace", "service_points", "is_winner")
        .filter("player_height > 0 AND service_points > 0 AND ace IS NOT NULL")
        .groupBy("surface", *band_and_rate)
        .agg(
            *named(
                count=F.count("*"),
                aces=F.sum("ace"),
                points=F.sum("service_points"),
                wins=F.count_if(is_win()),
            )
        )
    )
    return summarise_frequencies(
        frequencies,
        ["surface", "height_band"],
        records=F.sum("count"),
        ace_rate=F.sum("aces") / F.sum("points"),
        median_ace_rate=quantile(0.5),
        win_rate=F.sum("wins") / F.sum("count"),
    )
