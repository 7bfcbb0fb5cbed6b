"""Intermediate results, written as Parquet under ``spark.checkpoint.dir``.

A written table cuts the lineage and outlives any executor, as a checkpoint does. It also lets
later steps read single columns and gives the planner its true size.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtstar.functions import named
from courtstar.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# The checkpoint directory is optional only in local mode, which falls back to this environment
# variable and then to the Spark warehouse directory.
LOCAL_FOLDER_VARIABLE = "COURTSTAR_LOCAL_SCRATCH"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


@dataclass(frozen=True)
class WriteResult:
    """A Parquet table and the metrics observed while writing it."""

    spark: SparkSession
    path: str
    schema: StructType
    figures: Mapping[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    @property
    def row_count(self) -> int:
        return self.figures["row_count"]


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    **figures: Column,
) -> WriteResult:
    """Write ``rows``, by default to a new folder, and compute the ``figures`` metrics in one pass."""
    observation = Observation()
    observed_df = rows.observe(observation, *named(row_count=F.count("*"), **figures))
    observed_df.write.parquet(
        path, mode=mode, partitionBy=list(partition_by) or None, compression=compression
    )
    return WriteResult(rows.sparkSession, path, rows.schema, observation.get)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block or decorated function when it exits.

    Use it for work whose results are persisted elsewhere. DataFrames that read from these
    folders must not be used after the scope exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def create_scratch_folder(spark: SparkSession, label: str = "stage") -> str:
    """Create a shared folder that is deleted when its ``scratch_scope`` or the application ends."""
    path = (
        f"{_get_scratch_root(spark).rstrip('/')}/courtstar-{label}-{uuid.uuid4().hex}"
    )
    folder = TemporaryFolder(spark, path)
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return path


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, falling back to scratch space."""
    return f"{output_dir or create_scratch_folder(spark, 'output')}/{name}"


def stage(
    rows: DataFrame, *, partition_by: Sequence[str] = (), **figures: Column
) -> WriteResult:
    """Materialise ``rows`` as a scratch table to avoid recomputation."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    return write_parquet(rows, path, partition_by=partition_by, **figures)


def stage_bulk(rows: DataFrame) -> WriteResult:
    """Stage ``rows`` with zstd, for large tables whose size does not affect broadcast decisions."""
    return write_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", compression="zstd"
    )


class IterationCheckpointer:
    """Checkpoint storage for a loop in which each state is computed from the previous one.

    Writes alternate between two tables, so disk usage does not grow with the iteration count.
    """

    def __init__(self, spark: SparkSession):
        folder = create_scratch_folder(spark, "loop")
        self._paths = itertools.cycle([f"{folder}/even", f"{folder}/odd"])

    def advance(self, state: DataFrame, **figures: Column) -> WriteResult:
        """Checkpoint the next state. The state from two iterations ago becomes unreadable."""
        return write_parquet(state, next(self._paths), mode="overwrite", **figures)
