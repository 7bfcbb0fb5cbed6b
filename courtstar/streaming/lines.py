"""Streaming ingestion of raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from courtstar.cleaning.lines import (
    STATUSES,
    get_invalid_lines,
    get_valid_rows,
    parse_lines,
)
from courtstar.functions import named, summed
from courtstar.sources.batches import BatchTable, KeyedTable
from courtstar.streaming.history import HistoryTable
from courtstar.streaming.jobs import StreamJob

_COUNT_COLUMNS = ("line_count", *(f"{status}_lines" for status in STATUSES))


def _merge_file_counts(tallies: DataFrame) -> DataFrame:
    first_received = F.min("first_received").alias("first_received")
    return tallies.groupBy("file_name").agg(first_received, *summed(*_COUNT_COLUMNS))


class LineIngest(StreamJob):
    """Deduplicates lines, stores them partitioned by status and maintains per-file line counts."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._lines = BatchTable(spark, f"{base_dir}/lines", partition_by=["status"])
        self._seen = HistoryTable(spark, f"{base_dir}/seen", "line_id")
        self._tally = KeyedTable(
            spark, f"{base_dir}/tally", ["file_name"], _merge_file_counts
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return one row per file with its earliest arrival time and line counts by status."""
        return self._tally.read()

    def matches(self) -> DataFrame:
        """Return the typed match records parsed from valid lines."""
        return get_valid_rows(self._lines.read())

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their file, text and status."""
        return get_invalid_lines(self._lines.read())

    def _load(self, batch_df: DataFrame, batch_no: int) -> None:
        new_lines_df = batch_df.distinct()
        if self._seen.batches(before=batch_no):
            seen_ids_df = self._seen.stored_for(batch_df, before=batch_no)
            new_lines_df = new_lines_df.join(seen_ids_df, "line_id", "left_anti")
        self._lines.append(batch_no, parse_lines(new_lines_df))
        written_df = self._lines.read([batch_no])
        self._seen.add(batch_no, written_df.select("line_id"))

        status_counts = {
            f"{s}_lines": F.count_if(F.col("status") == s) for s in STATUSES
        }
        aggs = named(
            first_received=F.min("received_at"),
            line_count=F.count("*"),
            **status_counts,
        )
        self._tally.upsert(batch_no, written_df.groupBy("file_name").agg(*aggs))
