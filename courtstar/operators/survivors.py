"""Deduplicate rows by key using an explicit ordering.

``dropDuplicates`` keeps an arbitrary row, and a ranking window sends every row of a key to one
task. An aggregate is reproducible and reduces a skewed key to one row per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` ascending with nulls first."""
    return _deduplicate_by_key(df, key_columns, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` ascending with nulls first."""
    return _deduplicate_by_key(df, key_columns, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key_columns]
    deduplicated = df.groupBy(*key_columns).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in key_columns else f"_row.{name}" for name in df.columns)
    )
