"""Consecutive row numbers and running totals without a single-partition shuffle.

Both range-partition the rows, compute results within each partition and then add an offset from
the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from courtstar.functions import ColumnOrName
from courtstar.sources.scratch import stage

# Tables with at most this many rows are small enough to sort in a single task.
SINGLE_TASK_MAX_ROWS = 100_000


def position() -> Column:
    """Return a zero-based global row index in partition order, for use in ``select``.

    This is the JVM-side ``zipWithIndex`` that pandas-on-Spark uses for its default index.
    Only partition sizes are collected, and lost partitions are recomputed.
    """
    return InternalFunction.distributed_sequence_id()


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    *,
    after: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Number the rows from ``after + 1``, sorted by ``order_by`` ascending with nulls first.

    The result is sorted and has the bigint ``output_col`` followed by the ``keep`` columns
    (default: all). Tied rows share a partition and may swap numbers between actions, so
    ``order_by`` should end with a tiebreaker column.
    """
    row_number = (position() + (after + 1)).alias(output_col)
    return df.orderBy(*order_by).select(row_number, *(["*"] if keep is None else keep))


def get_max_key(table: DataFrame, key: str) -> int:
    """Return the maximum surrogate key, or 0 if the table is empty."""
    return table.select(F.max(key)).first()[0] or 0


def key_range_bucket(key: str, min_key: int, max_key: int, num_ranges: int) -> Column:
    """Map ``key`` to one of ``num_ranges`` ascending buckets from ``min_key`` to ``max_key``.

    ``orderBy`` would evaluate the input an extra time to sample bounds that are already known.
    """
    range_width = (max_key - min_key) // num_ranges + 1
    return F.zeroifnull(((F.col(key) - min_key) / range_width).cast("int"))


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight_col: str,
    single_task_max_rows: int = SINGLE_TASK_MAX_ROWS,
) -> DataFrame:
    """Add the per-group ``running_total`` and ``group_total`` of ``weight_col``.

    Inputs larger than ``single_task_max_rows`` are range-partitioned into equal-sized slices, so
    each window partition holds at most one slice of a group.
    """
    group_window = Window.partitionBy(*group_by)
    staged = stage(df)
    if staged.row_count <= single_task_max_rows:
        return staged.rows.withColumns(
            {
                "running_total": _running_sum(weight_col, group_by, order_by),
                "group_total": F.sum(weight_col).over(group_window),
            }
        )

    # Materialize the slices, because Spark resamples range bounds each time it plans the query.
    partitioned = staged.rows.repartitionByRange(*group_by, *order_by)
    sliced = stage(
        partitioned.withColumn("_slice", F.struct(*group_by, F.spark_partition_id()))
    ).rows
    offsets = (
        sliced.groupBy(*group_by, "_slice")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            "_slice",
            (_running_sum("_weight", group_by, ["_slice"]) - F.col("_weight")).alias(
                "_before"
            ),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    running_total = F.col("_before") + _running_sum(weight_col, ["_slice"], order_by)
    return sliced.join(offsets, "_slice").select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )


def _running_sum(
    weight_col: str, group_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight_col).over(window)
