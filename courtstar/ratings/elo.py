"""Elo ratings that are updated once per season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import stacked, summed
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.reshape import union_all
from courtstar.ratings.results import count_results, alias_for_both_sides
from courtstar.schemas import BIGINT, DOUBLE, INT, struct
from courtstar.sources.inputs import create_literal_df
from courtstar.sources.scratch import create_scratch_folder, stage, write_parquet

INITIAL_RATING = 1500.0
# Rating difference at which a win is ten times as likely as a loss.
ELO_SCALE = 400
# Maximum rating change per match and per season.
MATCH_K_FACTOR = 32
SEASON_K_FACTOR = 700

_RATINGS_SCHEMA = struct(
    player_id=BIGINT, year=INT, matches=BIGINT, wins=BIGINT, rating=DOUBLE
)


def compute_season_ratings(matches: DataFrame) -> DataFrame:
    """Compute each player's match count, wins and final rating for every ``season`` they played.

    Each season depends on the previous one, so they run sequentially, each reading only its own
    partition. A season's matches are rated in one batch against the start-of-season ratings.
    """
    spark = matches.sparkSession
    results = stage(
        count_results(matches.filter("season IS NOT NULL"), "season"),
        partition_by=["season"],
        seasons=F.collect_set("season"),
    )
    ratings_dir = create_scratch_folder(spark, "ratings")
    ratings = create_literal_df(spark, [], _RATINGS_SCHEMA)
    for season in sorted(results.figures["seasons"]):
        updated_ratings = _apply_season_results(
            ratings, results.rows.filter(F.col("season") == season)
        )
        ratings = write_parquet(updated_ratings, f"{ratings_dir}/year={season}").rows
    return (
        spark.read.schema(_RATINGS_SCHEMA)
        .parquet(ratings_dir)
        .filter("matches > 0")
        .select(*_RATINGS_SCHEMA.names)
    )


def _apply_season_results(ratings: DataFrame, results: DataFrame) -> DataFrame:
    """Update ratings for one season. Inactive players keep their rating, with null ``matches``."""
    lookups = (
        Lookup(table, table.columns[0])
        for table in alias_for_both_sides(ratings, "rating")
    )
    results_with_ratings = join_lookups(
        results, *lookups, spread_by=["winner_fk", "loser_fk"]
    )

    rating_diff = F.col("winner") - F.col("loser")
    residual = F.col("times") / (1 + F.pow(10.0, rating_diff / ELO_SCALE))
    sides = [
        ("winner_fk", "times", "times", residual),
        ("loser_fk", "times", F.lit(0).cast("bigint"), -residual),
    ]
    player_results = results_with_ratings.fillna(
        INITIAL_RATING, ["winner", "loser"]
    ).select(stacked(["player_id", "matches", "wins", "surprise"], sides))
    k_factor = F.least(F.lit(MATCH_K_FACTOR), SEASON_K_FACTOR / F.col("matches"))
    rating_change = F.zeroifnull(k_factor * F.col("surprise"))
    return (
        union_all([player_results, ratings.select("player_id", "rating")])
        .groupBy("player_id")
        .agg(*summed("matches", "wins", "surprise", "rating"))
        .withColumn(
            "rating", F.coalesce("rating", F.lit(INITIAL_RATING)) + rating_change
        )
        .drop("surprise")
    )
