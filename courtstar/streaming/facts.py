"""Streaming fact load with incremental inserts into the player dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtstar.functions import named
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.numbering import add_row_numbers
from courtstar.sources.batches import BATCH_NO, BatchTable
from courtstar.sources.scratch import scratch_scope, stage
from courtstar.star.appearances import SOURCE_ROW, build_file_appearances
from courtstar.streaming.history import HistoryTable
from courtstar.streaming.jobs import StreamJob

_ROLES = ("player", "opponent_player")
_KEY_COLUMNS = ("line_no", "is_winner", "player_tk", "opponent_player_tk")
_VALUE_COLUMNS = ("date", "tournament_id", "match_num", "minutes")
# Dimension batch 0 holds the initial players; micro-batch n writes dimension batch n + 1.
_INITIAL_PLAYERS_BATCH = 0


class FactLoad(StreamJob):
    """Loads two fact rows per match from a stream of cleaned matches.

    The dimension is seeded from the relational ``player`` table. Each new player is assigned the
    next surrogate key before any fact references it, and assigned keys never change.
    """

    def __init__(self, spark: SparkSession, base_dir: str, player: DataFrame):
        super().__init__(spark, base_dir)
        self._known = player.select(F.col("id").alias("player_id"))
        self.dimension = HistoryTable(spark, f"{base_dir}/dim_player", "player_id")
        self.facts = BatchTable(spark, f"{base_dir}/facts")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._add_players(_INITIAL_PLAYERS_BATCH, self._known)
        appearances_df = build_file_appearances(stream_df).withColumnRenamed(
            SOURCE_ROW, "line_no"
        )
        columns = [
            "line_no",
            "is_winner",
            "player_id",
            "opponent_player_id",
            *_VALUE_COLUMNS,
        ]
        return appearances_df.select(*columns).writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return the facts with their natural player ids and a ``new_player`` flag."""
        players_df = self.dimension.read()
        flagged_df = players_df.withColumn(
            "new_player", F.col(BATCH_NO) != _INITIAL_PLAYERS_BATCH
        ).drop(BATCH_NO)
        enriched_df = join_lookups(
            self.facts.read(),
            Lookup(flagged_df, "player_tk"),
            Lookup(
                _alias_for_role(players_df, "opponent_player"), "opponent_player_tk"
            ),
            spread_by=["line_no"],
        )
        return enriched_df.select(
            *_KEY_COLUMNS,
            "player_id",
            "opponent_player_id",
            "new_player",
            *_VALUE_COLUMNS,
        )

    @scratch_scope()
    def _load(self, batch_df: DataFrame, batch_no: int) -> None:
        appearances_df = stage(batch_df).rows
        existing_df = stage(
            self.dimension.stored_for(appearances_df, before=batch_no + 1)
        ).rows
        new_ids_df = (
            appearances_df.select("player_id")
            .distinct()
            .join(existing_df, "player_id", "left_anti")
        )
        self._add_players(batch_no + 1, new_ids_df)

        players_df = existing_df.unionByName(
            self.dimension.read([batch_no + 1]).drop(BATCH_NO)
        )
        lookups = (
            Lookup(_alias_for_role(players_df, role), f"{role}_id") for role in _ROLES
        )
        keyed_df = join_lookups(appearances_df, *lookups, spread_by=["line_no"])
        self.facts.append(batch_no, keyed_df.select(*_KEY_COLUMNS, *_VALUE_COLUMNS))

    def _add_players(self, batch_no: int, ids_df: DataFrame) -> None:
        numbered_df = add_row_numbers(
            ids_df, "player_tk", ["player_id"], after=self.dimension.row_count()
        )
        self.dimension.add(batch_no, numbered_df)


def _alias_for_role(players_df: DataFrame, role: str) -> DataFrame:
    return players_df.select(
        *named(**{f"{role}_tk": "player_tk", f"{role}_id": "player_id"})
    )
