"""Key lookups against all earlier batches, at a cost that scales with the current batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.functions import any_of
from courtstar.operators.lookup import fits_broadcast
from courtstar.sources.batches import (
    BATCH_NO,
    COMPACTION_FAN_IN,
    BatchTable,
    CompactedBatches,
)

_MAX_KEY_RANGES = 64
# Key gaps smaller than this are too narrow for Parquet to skip a page.
_MIN_RANGE_GAP = 1_000


class HistoryTable(BatchTable):
    """An append-only table that later batches look up by an integer ``key``.

    Older batches are compacted and sorted by that key, so a lookup opens only a few directories
    regardless of the stream's age and reads only the Parquet pages that cover its keys.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self._key = key
        # Sorting by the other columns too lets a hot key's rows span tasks.
        self._roll_ups = CompactedBatches(
            self, lambda df: df.sort(key, *df.columns), COMPACTION_FAN_IN
        )

    def add(self, batch_no: int, df: DataFrame) -> None:
        """Append a batch idempotently and update the compacted batches."""
        self.append(batch_no, df)
        self._roll_ups.update(self.batches())

    def stored_for(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the stored rows whose key occurs in ``batch_df``.

        If ``before`` is set, only earlier batches are read. A batch small enough to broadcast is
        also semi-joined on its exact keys, which avoids shuffling the history.
        """
        key = F.col(self._key)
        range_filters = (
            key.between(*bounds) for bounds in compute_key_ranges(batch_df, self._key)
        )
        history_df = self._roll_ups.read(self.batches(before)).drop(BATCH_NO)
        in_range_df = history_df.filter(any_of([F.lit(False), *range_filters]))
        if not fits_broadcast(batch_df):
            return in_range_df
        return in_range_df.join(
            F.broadcast(batch_df.select(key)), self._key, "left_semi"
        )


def compute_key_ranges(batch_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a few tight ranges covering a batch's keys. An outlying late row adds only its key."""
    min_key, max_key = batch_df.select(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    if max_key - min_key < _MIN_RANGE_GAP:
        return [(min_key, max_key)]
    bucket = F.shiftright(key, ((max_key - min_key) // _MAX_KEY_RANGES).bit_length())
    bucket_bounds_df = (
        batch_df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key))
    )
    ranges: list[tuple[int, int]] = []
    for _, low, high in sorted(bucket_bounds_df.collect()):
        if ranges and low - ranges[-1][1] < _MIN_RANGE_GAP:
            low = ranges.pop()[0]
        ranges.append((low, high))
    return ranges
