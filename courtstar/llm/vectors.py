"""Distributed sum of fixed-size vectors, each computed from one partition's texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.llm.arrays import to_binary_array
from courtstar.llm.scratch import stage_with_shuffle_cleanup
from courtstar.llm.texts import iter_blocks
from courtstar.llm.workers import prepare_workers

_SLICE_LENGTH = 16_384
_TASKS_PER_GROUP = 512
_SLICES_SCHEMA = "slice long, values binary"


def sum_over_tasks(
    texts: DataFrame,
    partition_fn: Callable[[Iterator[pa.Array]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's text blocks and sum the resulting vectors.

    ``texts`` has a single column. The vectors are sliced and summed in a two-level tree
    aggregation, so a task receives at most a few hundred slices and the driver only the totals.
    """

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.asarray(
            partition_fn(iter_blocks(batch.column(0) for batch in batches)), np.float32
        )
        for slice_id, start in enumerate(range(0, length, _SLICE_LENGTH)):
            if (part := vector[start : start + _SLICE_LENGTH]).any():
                yield _slice(slice_id, part)

    prepare_workers(texts.sparkSession)
    task_group = (F.spark_partition_id() / _TASKS_PER_GROUP).cast("int")
    slices = texts.mapInArrow(compute_slices, _SLICES_SCHEMA).withColumn(
        "team", task_group
    )
    partial_sums = slices.groupBy("slice", "team").applyInArrow(
        _sum_slices, _SLICES_SCHEMA
    )
    totals = stage_with_shuffle_cleanup(
        partial_sums.groupBy("slice").applyInArrow(_sum_slices, _SLICES_SCHEMA)
    )

    total = np.zeros(length, np.float32)
    for slice_id, values in totals.rows.toLocalIterator():
        total[slice_id * _SLICE_LENGTH :][:_SLICE_LENGTH] = np.frombuffer(
            values, np.float32
        )
    return total


def _slice(slice_id: int, values: np.ndarray) -> pa.RecordBatch:
    packed = to_binary_array(values, np.array([0, len(values)]))
    return pa.record_batch({"slice": [slice_id], "values": packed})


def _sum_slices(slices: pa.Table) -> pa.Table:
    parts = (
        np.frombuffer(values.as_buffer(), np.float32) for values in slices["values"]
    )
    total = sum(part.astype(np.float64) for part in parts)
    return pa.table(_slice(slices["slice"][0].as_py(), total.astype(np.float32)))
