"""Parquet tables updated in numbered batches with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtstar.operators.survivors import last_per_key
from courtstar.schemas import INT
from courtstar.sources.files import Journal
from courtstar.sources.scratch import write_parquet

log = logging.getLogger(__name__)

BATCH_NO = "batch_no"
COMPACTION_FAN_IN = 8


class BatchTable:
    """An append-only table with one folder per batch.

    A batch is visible to readers only after it is committed to the journal. A failed batch is
    overwritten on retry, and a committed batch is immutable.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = folder
        self._partition_by = partition_by
        self._journal = Journal(spark, f"{folder}/_batches")
        self._notes: dict[int, dict[str, Any]] = {}

    def __contains__(self, batch_no: int) -> bool:
        return bool(self.notes(batch_no))

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted committed batch numbers, optionally only those below ``before``."""
        committed = sorted(n for n in map(int, self._journal.names()) if n in self)
        return [
            batch_no for batch_no in committed if before is None or batch_no < before
        ]

    def notes(self, batch_no: int) -> dict[str, Any]:
        """Return a batch's immutable commit metadata, including its row count under ``rows``."""
        if not self._notes.get(batch_no):
            self._notes[batch_no] = self._journal.get(str(batch_no))
        return self._notes[batch_no]

    def row_count(self) -> int:
        """Return the total row count of all committed batches, as recorded in the journal."""
        return sum(self.notes(batch_no)["rows"] for batch_no in self.batches())

    def append(self, batch_no: int, df: DataFrame, **metadata: Any) -> int:
        """Append a batch unless it is already committed, and return the number of rows written."""
        if batch_no in self:
            log.info("%s: batch %d is already loaded", self.folder, batch_no)
            return 0
        num_rows = write_parquet(
            df, self._path(batch_no), mode="overwrite", partition_by=self._partition_by
        ).row_count
        self._journal.record(
            str(batch_no), rows=num_rows, schema=df.schema.jsonValue(), **metadata
        )
        log.info("%s: batch %d added %d rows", self.folder, batch_no, num_rows)
        return num_rows

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with a ``batch_no`` column."""
        batches = self.batches() if batches is None else batches
        if not batches:
            raise LookupError(f"{self.folder} holds no finished batch")
        schema = StructType.fromJson(self.notes(batches[-1])["schema"]).add(
            BATCH_NO, INT
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, batches))

    def _path(self, batch_no: int) -> str:
        return f"{self.folder}/{BATCH_NO}={batch_no}"


class CompactedBatches:
    """Tiered compaction of a table's batches, so a long history can be read from a few folders.

    Every ``fan_in`` batches are compacted into one segment, every ``fan_in`` segments into a
    larger one, and so on. Each row is rewritten once per level, and a reader opens fewer than
    ``fan_in`` folders per level. Each level reuses its folders, so old segments do not accumulate.
    """

    def __init__(
        self, table: BatchTable, merge_fn: Callable[[DataFrame], DataFrame], fan_in: int
    ):
        self._table = table
        self._condense = merge_fn
        self._fan_in = fan_in
        self._folder = f"{table.folder}/roll_ups"
        self._journal = Journal(table.spark, f"{table.folder}/_roll_ups")

    def read(self, batches: Sequence[int]) -> DataFrame:
        """Read consecutive batches. Compacted rows get the last ``batch_no`` of their segment."""
        entries = ((name, self._journal.get(name)) for name in self._journal.names())
        remaining, dfs = set(batches), []
        for name, entry in sorted(entries, key=lambda item: -item[1].get("batches", 0)):
            if entry and {entry["first"], entry["last"]} <= remaining:
                remaining = {
                    n for n in remaining if not entry["first"] <= n <= entry["last"]
                }
                reader = self._table.spark.read.schema(
                    StructType.fromJson(entry["schema"])
                )
                segment_df = reader.parquet(f"{self._folder}/{name}")
                dfs.append(segment_df.withColumn(BATCH_NO, F.lit(entry["last"])))
        if remaining or not dfs:
            dfs.append(self._table.read(sorted(remaining)))
        return reduce(DataFrame.unionByName, dfs)

    def update(self, batches: Sequence[int]) -> None:
        """Run compaction if the last of ``batches`` completes a segment that is not yet written."""
        segment_size = 1
        while batches and len(batches) % (segment_size * self._fan_in) == 0:
            segment_size *= self._fan_in
        name = f"{segment_size}-{len(batches) // segment_size % self._fan_in}"
        if segment_size == 1 or self._journal.get(name).get("last") == batches[-1]:
            return
        self._journal.record(name)
        segment_df = self._condense(self.read(batches[-segment_size:])).drop(BATCH_NO)
        write_parquet(segment_df, f"{self._folder}/{name}", mode="overwrite")
        batch_range = {
            "first": batches[-segment_size],
            "last": batches[-1],
            "batches": segment_size,
        }
        self._journal.record(name, schema=segment_df.schema.jsonValue(), **batch_range)


class KeyedTable:
    """A merge-on-read table with one current row per key. Earlier versions stay readable.

    An upsert writes only the changed rows, so its cost scales with the size of the change. Reads
    merge the stored rows to one per key with ``combine``, which keeps the latest by default.
    Every ``compact_after`` upserts are also compacted into a separate copy to bound read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = COMPACTION_FAN_IN,
    ):
        self._batches = BatchTable(spark, folder)
        self._combine = combine or (lambda df: last_per_key(df, key, [BATCH_NO]))
        self._roll_ups = CompactedBatches(self._batches, self._combine, compact_after)

    def versions(self) -> list[int]:
        return self._batches.batches()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default)."""
        snapshots, upserts = self._needed_for(version)
        dfs = [
            self._batches.read([v]).drop(*self._batches.notes(v)["remarks"])
            for v in snapshots
        ]
        if upserts or not snapshots:
            dfs.append(self._roll_ups.read(upserts))
        df = reduce(DataFrame.unionByName, dfs)
        return (df if len(snapshots + upserts) == 1 else self._combine(df)).drop(
            BATCH_NO
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written in ``version``."""
        return self._batches.read([version]).drop(BATCH_NO)

    def replace(self, df: DataFrame, remarks: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new full snapshot and return it. A failure leaves the table unchanged.

        ``remarks`` lists metadata columns that describe this change. They are stored with the
        version but are not part of the table schema.
        """
        version = max(self.versions(), default=0) + 1
        self._batches.append(version, df, whole=True, remarks=list(remarks))
        return self.changes(version)

    def upsert(self, version: int, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` (one row per key) unless ``version`` is already committed."""
        self._batches.append(version, changes_df)
        self._roll_ups.update(self._needed_for(None)[1])

    def _needed_for(self, version: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot, if any, and the upserts after it, as of ``version``."""
        versions = [v for v in self.versions() if version is None or v <= version]
        snapshots = [v for v in versions if self._batches.notes(v).get("whole")][-1:]
        return snapshots, [v for v in versions if not snapshots or v > snapshots[0]]
