"""Running totals over the stream of raw matches."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtstar.functions import compact_date, finite, fold, named, positive
from courtstar.sides import unpivot_sides
from courtstar.sources.batches import KeyedTable
from courtstar.star.appearances import is_win
from courtstar.streaming.jobs import StreamJob


class RunningTotals(StreamJob):
    """A streaming aggregation that upserts its changed rows into ``table`` after each batch.

    Spark runs a partial aggregation in each task before updating state, so a hot key reaches the
    state store as one row per task.
    """

    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/totals", self.key)

    @abstractmethod
    def totals(self, raw_matches: DataFrame) -> DataFrame:
        """Aggregate to one row per ``key``. Accepts a streaming or a static DataFrame."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.totals(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
        )

    def result(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read()

    def _publish(self, batch_df: DataFrame, batch_no: int) -> None:
        if batch_no in self.table.versions():
            # A replayed batch is already stored, but must be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        self.table.upsert(batch_no, batch_df)


class WeeklyTotals(RunningTotals):
    """Match count, total aces and mean duration per surface and week (Monday to Sunday)."""

    key = ("week_start", "surface")

    def totals(self, raw_matches: DataFrame) -> DataFrame:
        aces = F.zeroifnull(finite("w_ace")) + F.zeroifnull(finite("l_ace"))
        return (
            raw_matches.withColumn("date", compact_date("tourney_date"))
            .filter("date IS NOT NULL")
            .groupBy(
                *named(week_start=F.trunc("date", "week"), surface=fold("surface"))
            )
            .agg(
                F.count("*").alias("matches"),
                F.sum(aces).alias("aces"),
                F.avg(positive("minutes")).alias("avg_minutes"),
            )
        )


class PlayerTotals(RunningTotals):
    """Wins, losses, latest known rank and best rank per player."""

    key = ("player_id",)

    def totals(self, raw_matches: DataFrame) -> DataFrame:
        is_ranked = (finite("rank") > 0) & F.isnotnull("date")
        latest_ranking = F.max(
            F.when(is_ranked, F.struct("date", "line_no", "is_winner", "rank"))
        )
        return (
            unpivot_sides(raw_matches.withColumn("date", compact_date("tourney_date")))
            .filter("player_id IS NOT NULL")
            .groupBy("player_id")
            .agg(
                *named(
                    wins=F.count_if(is_win()),
                    losses=F.count_if(~is_win()),
                    latest_rank=latest_ranking["rank"],
                    rank_date=latest_ranking["date"],
                    best_rank=F.min(F.when(is_ranked, F.col("rank"))),
                )
            )
        )
