"""Exact quantiles from a frequency table.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module
counts the values first and then ranks them with a distributed running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.operators.numbering import SINGLE_TASK_MAX_ROWS, with_running_total


def quantile(fraction: float) -> Column:
    """Return an exact quantile aggregate for use with ``summarise_frequencies``.

    Linearly interpolates at zero-based position ``fraction * (n - 1)`` in ascending order.
    """
    value = F.col("value")
    cumulative_count = F.col("running_total")
    position = (F.col("group_total") - 1) * float(fraction)
    lower = F.min(F.when(cumulative_count > F.floor(position), value))
    upper = F.min(F.when(cumulative_count > F.ceil(position), value))
    weight = F.max(position % 1)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def summarise_frequencies(
    frequencies: DataFrame,
    group_columns: Sequence[str],
    single_task_max_rows: int = SINGLE_TASK_MAX_ROWS,
    **aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates``, which may include ``quantile``, for each group.

    ``frequencies`` has one row per group and non-null ``value``, with its ``count``.
    """
    ranked = with_running_total(
        frequencies, group_columns, ["value"], "count", single_task_max_rows
    )
    return ranked.groupBy(*group_columns).agg(*named(**aggregates))
