"""Reports at match grain, which also count matches that have no statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import first_label, named, positive, to_int
from courtstar.operators.graphs import compute_root_distances
from courtstar.operators.survivors import last_per_key
from courtstar.star.sources import Sources

# Inclusive lower bound of each rank difference bucket.
RANK_GAPS = (1, 10, 50, 100, 500)


def is_final() -> Column:
    """Return whether the match is its tournament's final."""
    return F.trim("round").eqNullSafe("F")


def summarise_head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of opponents; ``player_a`` has the lower id."""
    winner = F.col("winner_fk")
    loser = F.col("loser_fk")
    return (
        matches.filter(winner != loser)
        .groupBy(
            *named(player_a=F.least(winner, loser), player_b=F.greatest(winner, loser))
        )
        .agg(
            *named(
                meetings=F.count("*"),
                a_wins=F.count_if(winner < loser),
                b_wins=F.count_if(winner > loser),
                finals=F.count_if(is_final()),
                avg_minutes=F.avg(positive("minutes")),
            )
        )
    )


def summarise_editions(matches: DataFrame) -> DataFrame:
    """Summarise the matches, entrants and final of each tournament edition.

    Matches are deduplicated, keeping the last file record or else the last relational record.
    """
    match_key = ["tournament_fk", "match_num"]
    outcome_columns = {
        "champion_id": "winner_fk",
        "runner_up_id": "loser_fk",
        "final_score": "score",
    }
    versions = matches.dropna(subset=match_key).select(
        *(*match_key, "line_no", "id", "winner_fk", "loser_fk", "minutes"),
        F.when(is_final(), F.struct("match_num", *named(**outcome_columns))).alias(
            "final"
        ),
    )
    aggregates = {
        "matches": F.count_if(F.col("side") == 0),
        "entrants": F.count_distinct("entrant"),
        "longest_minutes": F.max("minutes"),
    }
    return (
        last_per_key(versions, match_key, ["line_no", "id"])
        .select(
            "*", F.posexplode(F.array("winner_fk", "loser_fk")).alias("side", "entrant")
        )
        .groupBy(F.col("tournament_fk").alias("tournament_id"))
        .agg(*named(**aggregates, final=F.max("final")))
        .select(
            "tournament_id", *aggregates, *(f"final.{name}" for name in outcome_columns)
        )
    )


def upsets(sources: Sources) -> DataFrame:
    """Compute how often the worse-ranked player wins, by match format and rank gap bucket."""
    ranks = {
        f"{side}_rank": F.max(F.when(F.col("is_winner") == flag, F.col("rank")))
        for side, flag in [("winner", 1), ("loser", 0)]
    }
    match_ranks = (
        sources.table("player_match_stats")
        .groupBy(F.col("match_fk").alias("id"))
        .agg(*named(sides=F.count("*"), **ranks))
        .filter("sides = 2")
    )
    db_matches = (
        sources.table("match").join(match_ranks, "id").select("best_of", *ranks)
    )
    file_matches = sources.cleaned.select("best_of", *map(to_int, ranks))
    rank_diff = F.col("winner_rank") - F.col("loser_rank")
    gap_bucket = first_label(
        {gap: F.abs(rank_diff) >= gap for gap in reversed(RANK_GAPS)}
    )
    return (
        db_matches.union(file_matches)
        .filter("winner_rank > 0 AND loser_rank > 0 AND winner_rank != loser_rank")
        .groupBy("best_of", gap_bucket.alias("gap_from"))
        .agg(*named(matches=F.count("*"), upsets=F.count_if(rank_diff > 0)))
        .withColumn("upset_rate", F.try_divide("upsets", "matches"))
    )


def compute_champion_distance(matches: DataFrame) -> DataFrame:
    """Compute each entrant's shortest distance from the champion in the tournament's win graph.

    The distance is null if missing matches make the entrant unreachable, or there is no final.
    """
    edges = matches.select(
        *named(
            graph="tournament_fk",
            source="winner_fk",
            target="loser_fk",
            root=is_final(),
        )
    )
    return compute_root_distances(edges.dropna()).toDF(
        "tournament_id", "player_id", "distance"
    )
