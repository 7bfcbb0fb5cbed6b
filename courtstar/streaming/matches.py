"""Streaming jobs that clean raw matches and maintain the latest version of each match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtstar.cleaning.lookups import Lookups
from courtstar.cleaning.matches import clean
from courtstar.functions import named
from courtstar.operators.lookup import Lookup, join_lookups, materialize_for_join
from courtstar.schemas import FILE_MATCH_KEY, RAW_MATCHES
from courtstar.sources.batches import BATCH_NO, BatchTable, KeyedTable
from courtstar.sources.scratch import scratch_scope
from courtstar.streaming.jobs import StreamJob


class MatchCleaning(StreamJob):
    """Cleans raw matches using the batch job's rules and appends them to a table.

    A stream's median is not known in advance, so missing heights are imputed from ``heights``,
    usually the result of ``compute_median_heights`` on the last cleaned file. Each micro-batch is
    cleaned as a static DataFrame, so its hot keys are split if the lookups are too large to
    broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        lookups: Lookups,
        heights: Mapping[str, float],
    ):
        super().__init__(spark, base_dir)
        self._lookups = lookups
        self._heights = heights
        self._table = BatchTable(spark, f"{base_dir}/cleaned")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return all cleaned rows."""
        return self._table.read().drop(BATCH_NO)

    def _load(self, rows: DataFrame, batch_no: int) -> None:
        self._table.append(batch_no, clean(rows, self._lookups, self._heights))


def _keep_latest_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate matches, keeping the row with the highest ``line_no``, which is unique.

    Duplicates are rare. They are detected from the key columns alone, so the wide rows are only
    filtered, not aggregated.
    """
    aggs = named(
        versions=F.count("*"), last_line=F.max("line_no"), total=F.sum("deliveries")
    )
    duplicates_df = materialize_for_join(
        rows.groupBy(*FILE_MATCH_KEY).agg(*aggs).filter("versions > 1")
    )
    return (
        join_lookups(rows, Lookup(duplicates_df, FILE_MATCH_KEY), spread_by=["line_no"])
        .filter("last_line IS NULL OR line_no = last_line")
        .select(
            *RAW_MATCHES.names, F.coalesce("total", "deliveries").alias("deliveries")
        )
    )


class LatestMatches(StreamJob):
    """Upserts the row with the highest ``line_no`` for each match and counts its ``deliveries``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._table = KeyedTable(
            spark, f"{base_dir}/matches", FILE_MATCH_KEY, _keep_latest_versions
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        keyed_df = stream_df.dropna(subset=FILE_MATCH_KEY).withColumn(
            "deliveries", F.lit(1)
        )
        return keyed_df.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return the latest version of every match."""
        return self._table.read()

    @scratch_scope()
    def _load(self, rows: DataFrame, batch_no: int) -> None:
        self._table.upsert(batch_no, _keep_latest_versions(rows))
