"""Exact column profiles of any flat table. Null and NaN are treated as missing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from courtstar.functions import (
    compact_date,
    count_true,
    finite,
    label_at,
    named,
    nan_to_null,
)
from courtstar.operators.numbering import add_row_numbers
from courtstar.operators.quantiles import quantile, summarise_frequencies
from courtstar.operators.reshape import count_values, union_all
from courtstar.schemas import STRING, WIDE_SERVE_COLUMNS
from courtstar.sources.inputs import create_range_df
from courtstar.sources.scratch import stage

# Each value is stored in the column that matches its data type.
_VALUE_COLUMN_TYPES = {
    "value_whole": "bigint",
    "value_number": "double",
    "value_text": "string",
}


def _get_value_column(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "value_whole"
    return (
        "value_number"
        if isinstance(data_type, FloatType | DoubleType)
        else "value_text"
    )


def _count_value_frequencies(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each value per ``column_no``, flagging null and NaN as ``missing``.

    Each type group is counted separately, which is far cheaper than casting numbers to strings.
    The groups have no columns in common, so a columnar file is still read only once.
    """
    positional = df.toDF(*map(str, range(len(df.columns))))
    fields_by_value_column = defaultdict(list)
    for field in positional.schema:
        fields_by_value_column[_get_value_column(field.dataType)].append(field)

    def count_type_group(value_column: str) -> DataFrame:
        fields = fields_by_value_column[value_column]
        columns_to_cast = [
            f.name
            for f in fields
            if value_column == "value_text" and f.dataType != STRING
        ]
        values = positional.withColumns(
            {name: F.col(name).cast(STRING) for name in columns_to_cast}
        )
        value = (
            nan_to_null("value") if value_column == "value_number" else F.col("value")
        )
        value_exprs = {
            n: (value if n == value_column else F.lit(None)).cast(dtype)
            for n, dtype in _VALUE_COLUMN_TYPES.items()
        }
        return count_values(values, [field.name for field in fields]).select(
            *named(
                column_no=F.col("column_name").cast("int"),
                missing=F.isnull(value),
                **value_exprs,
            ),
            "count",
        )

    return union_all(map(count_type_group, fields_by_value_column))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, null and distinct counts."""
    column_indices = create_range_df(df.sparkSession, "column_no", len(df.columns))
    return (
        union_all([_count_value_frequencies(df), column_indices])
        .groupBy("column_no")
        .agg(
            *named(
                column_name=label_at("column_no", df.columns),
                position=F.col("column_no") + 1,
                data_type=label_at("column_no", [dtype for _, dtype in df.dtypes]),
                row_count=F.zeroifnull(F.sum("count")),
                null_count=F.sum(F.when(F.col("missing"), F.col("count")).otherwise(0)),
                distinct_count=F.count_if(~F.col("missing")),
            )
        )
        .drop("column_no")
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return the full frequency table of every column, ranked by descending count.

    An id column has as many values as the table has rows, too many for one window partition. Row
    numbers are assigned globally instead, and each column's starting offset is subtracted.
    """
    frequencies = stage(_count_value_frequencies(df).filter("NOT missing")).rows
    cardinalities = dict(frequencies.groupBy("column_no").count().collect())
    offsets = list(
        accumulate((cardinalities.get(i, 0) for i in range(len(df.columns))), initial=0)
    )
    return add_row_numbers(
        frequencies, "number", ["column_no", F.desc("count"), *_VALUE_COLUMN_TYPES]
    ).select(
        *named(
            column_name=label_at("column_no", df.columns),
            position=F.col("number") - label_at("column_no", offsets),
            value_text=F.coalesce("value_text", F.col("value_whole").cast(STRING)),
            value_number="value_number",
            row_count="count",
        )
    )


def summarise_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the range, exact quartiles and mean of the finite values in each numeric column."""
    value, count = F.col("value"), F.col("count")
    stats = summarise_frequencies(
        count_values(df, columns)
        .withColumn("value", finite(value.cast("double")))
        .dropna(),
        ["column_name"],
        value_count=F.sum(count),
        min_value=F.min(value),
        q1=quantile(0.25),
        median=quantile(0.5),
        q3=quantile(0.75),
        max_value=F.max(value),
        mean_value=F.sum(value * count) / F.sum(count),
    )
    column_indices = create_range_df(df.sparkSession, "no", len(columns))
    column_names = column_indices.select(label_at("no", columns).alias("column_name"))
    # Safe to broadcast: the statistics have at most one row per column.
    return column_names.join(F.broadcast(stats), "column_name", "left").fillna(
        {"value_count": 0}
    )


def count_missing_by_season(raw: DataFrame) -> DataFrame:
    """Count raw matches with missing serve stats, minutes, height or rank, by season and level."""

    def count_missing(*columns: str) -> Column:
        return count_true(F.isnull(nan_to_null(column)) for column in columns)

    missing_serve_count = F.col("serve_gaps")
    serve_column_count = len(WIDE_SERVE_COLUMNS)
    return (
        raw.withColumn("serve_gaps", count_missing(*WIDE_SERVE_COLUMNS))
        .groupBy(F.year(compact_date("tourney_date")).alias("season"), "tourney_level")
        .agg(
            *named(
                row_count=F.count("*"),
                no_serve_stats=F.count_if(missing_serve_count == serve_column_count),
                some_serve_stats=F.count_if(
                    missing_serve_count.between(1, serve_column_count - 1)
                ),
                no_minutes=F.count_if(F.isnull("minutes")),
                no_height=F.count_if(count_missing("winner_ht", "loser_ht") > 0),
                no_rank=F.count_if(count_missing("winner_rank", "loser_rank") > 0),
            )
        )
    )
