"""Join match rows and statistics rows that arrive on separate streams.

Either side can arrive arbitrarily late. Spark's stream-stream join would therefore keep every
row of both streams in state indefinitely and send all rows of a hot match to one task. Instead,
each row is stored once, and each micro-batch looks up only its own join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtstar.functions import named
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.reshape import union_all
from courtstar.sources.batches import BatchTable
from courtstar.star.appearances import opponent
from courtstar.streaming.history import HistoryTable
from courtstar.streaming.jobs import StreamJob

_MATCH_ATTRIBUTES = ("tournament_fk", "winner_fk", "loser_fk", "minutes")
_STATS_ATTRIBUTES = ("player_fk", "is_winner", "ace")
_MATCH_COLUMNS = ("match_id", *_MATCH_ATTRIBUTES)
_STATS_COLUMNS = ("stats_id", "match_id", *_STATS_ATTRIBUTES)


def union_streams(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Union both streams into the input of ``MatchStatsJoin``. Match rows have a null ``stats_id``."""
    joinable_stats = stats.filter("match_fk IS NOT NULL")
    return union_all(
        [
            joinable_stats.select(
                *named(stats_id="id", match_id="match_fk"), *_STATS_ATTRIBUTES
            ),
            matches.select(*named(match_id="id"), *_MATCH_ATTRIBUTES),
        ]
    )


class MatchStatsJoin(StreamJob):
    """Join each statistics row to its match and append the result once both have arrived.

    Each match arrives once, so a buffered statistics row is joined in exactly one later batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._matches = HistoryTable(spark, f"{folder}/matches", "match_id")
        self._early = HistoryTable(spark, f"{folder}/early", "match_id")
        self._stats = BatchTable(spark, f"{folder}/statistics", partition_by=["state"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return the joined rows, including each player's opponent."""
        id_columns = named(
            tournament_id="tournament_fk",
            player_id="player_fk",
            opponent_player_id=opponent(),
        )
        joined = self._stats.read().filter("state = 'paired'")
        return joined.select(
            "stats_id", "match_id", *id_columns, "is_winner", "ace", "minutes"
        )

    def waiting(self) -> DataFrame:
        """Return the statistics rows whose match has not arrived yet."""
        match_lookup = Lookup(
            self._matches.read().select("match_id"), "match_id", "left_anti"
        )
        return join_lookups(
            self._early.read(), match_lookup, spread_by=["stats_id"]
        ).select(*_STATS_COLUMNS)

    def _load(self, batch_df: DataFrame, batch_no: int) -> None:
        self._matches.add(
            batch_no, batch_df.filter("stats_id IS NULL").select(*_MATCH_COLUMNS)
        )
        new_stats = batch_df.filter("stats_id IS NOT NULL").select(*_STATS_COLUMNS)
        join_results = [
            _join_stats_to_matches(
                new_stats, self._matches.stored_for(new_stats), "left"
            )
        ]
        if self._early.batches(before=batch_no):
            matches = self._matches.read([batch_no])
            join_results.append(
                _join_stats_to_matches(
                    self._early.stored_for(matches, batch_no), matches, "inner"
                )
            )
        self._stats.append(batch_no, union_all(join_results))
        unmatched_stats = self._stats.read([batch_no]).filter("state = 'early'")
        self._early.add(batch_no, unmatched_stats.select(*_STATS_COLUMNS))


def _join_stats_to_matches(stats: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    tagged_matches = matches.select(*_MATCH_COLUMNS, F.lit("paired").alias("state"))
    joined = join_lookups(
        stats, Lookup(tagged_matches, "match_id", how), spread_by=["stats_id"]
    )
    return joined.fillna({"state": "early"})
