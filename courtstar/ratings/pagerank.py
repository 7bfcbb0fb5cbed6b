"""All-time PageRank over the graph in which each match is an edge from loser to winner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named, summed
from courtstar.operators.lookup import RepeatedLookup
from courtstar.operators.reshape import union_all
from courtstar.ratings.results import count_results, records
from courtstar.sources.scratch import IterationCheckpointer, stage

DAMPING = 0.85
ITERATIONS = 20


def compute_pagerank(matches: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute each player's wins, losses and PageRank ``score``. The scores sum to 1.

    Each iteration propagates ``DAMPING`` times a player's score to the opponents who beat them,
    split equally per loss. The remaining mass, including that of dangling nodes (unbeaten
    players), is distributed uniformly. The propagated total is observed while the scores are
    written, so each iteration is a single job with one join and one aggregation.
    """
    results = stage(count_results(matches)).rows
    players = stage(records(results))

    score = F.col("score")
    propagated_mass = DAMPING * F.zeroifnull(F.sum(F.when(F.col("losses") > 0, score)))
    share_columns = named(
        loser_fk="player_id", share=F.try_divide(DAMPING * score, "losses")
    )
    contribution_columns = named(
        player_id="winner_fk", score=F.col("share") * F.col("times")
    )
    totals = summed("wins", "losses", "score")

    def distribute_uniformly(mass: float) -> DataFrame:
        return players.rows.withColumn("score", F.lit(mass / max(players.row_count, 1)))

    checkpointer = IterationCheckpointer(matches.sparkSession)
    state = checkpointer.advance(distribute_uniformly(1), passed_on=propagated_mass)
    with RepeatedLookup(results, "loser_fk") as edges:
        for _ in range(iterations):
            contributions = edges.join(state.rows.select(*share_columns)).select(
                *contribution_columns
            )
            score_terms = union_all(
                [distribute_uniformly(1 - state.figures["passed_on"]), contributions]
            )
            state = checkpointer.advance(
                score_terms.groupBy("player_id").agg(*totals), passed_on=propagated_mass
            )
    return state.rows
