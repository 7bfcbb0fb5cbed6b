"""Helpers for unpivoting and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import label_at


def unpivot_pairs(
    df: DataFrame, flag: str, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot paired columns into two rows per input row, with ``flag`` set to 1 and 0.

    Each new column in ``pairs`` takes the first of its two source columns where the flag is 1
    and the second where it is 0. Unlike a union this scans the input once, and unlike
    ``unpivot`` it lets Spark prune the pairs that are unused downstream.
    """
    output_columns = {
        name: F.expr(f"if({flag} = 1, {first}, {second})")
        for name, (first, second) in pairs.items()
    }
    return df.withColumn(flag, F.explode(F.lit([1, 0]))).withColumns(output_columns)


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``count`` for type-compatible columns in one scan."""
    return (
        df.select(F.posexplode(F.array(*columns)).alias("column_no", "value"))
        .groupBy("column_no", "value")
        .count()
        .select(label_at("column_no", columns).alias("column_name"), "value", "count")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
