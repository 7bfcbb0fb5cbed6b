"""One-pass estimates for files too large to profile exactly. Only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import (
    compact_date,
    date_parts,
    finite,
    label_at,
    named,
    nan_to_null,
    stacked,
)
from courtstar.operators.reshape import union_all
from courtstar.operators.subtotals import aggregate_rollup

# 2**14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Limits a quantile's relative rank error to 1/2,000.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch that tracks k values has an error of at most 3.5/k of the row count.
_FREQUENT_ITEMS_ERROR = 3.5

# Narrow scans of a columnar file cost the same overall, and their generated code compiles faster.
_COLUMNS_PER_SCAN = 10

# Merge sketches in groups of this many partitions first, so no single task receives them all.
_PARTITIONS_PER_MERGE_GROUP = 1_000

_MONTH_HIERARCHY = ("year", "quarter", "month")


def _merge_group_id() -> Column:
    return (F.spark_partition_id() / _PARTITIONS_PER_MERGE_GROUP).cast("int")


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each column."""

    def hash_column(name: str, dtype: str) -> Column:
        """Hash values to support all data types and empty strings, which the sketch would skip."""
        value = nan_to_null(name) if dtype in ("float", "double") else name
        return F.when(F.isnotnull(value), F.xxhash64(name))

    positional = df.toDF(*map(str, range(len(df.columns))))

    def build_sketches(columns: Sequence[tuple[str, str]]) -> DataFrame:
        hashes = positional.select(
            *(hash_column(name, dtype).alias(name) for name, dtype in columns)
        )
        partial_sketches = hashes.groupBy(_merge_group_id()).agg(
            *(F.count(name).alias(f"count_{name}") for name in hashes.columns),
            *(
                F.hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
                for name in hashes.columns
            ),
        )
        counts = {name: F.zeroifnull(F.sum(f"count_{name}")) for name in hashes.columns}
        aggregates = [
            (F.lit(df.columns[int(i)]), counts[i], F.hll_union_agg(i)) for i in counts
        ]
        return partial_sketches.select(
            stacked(["column_name", "value_count", "sketch"], aggregates)
        )

    offsets = range(0, len(df.columns), _COLUMNS_PER_SCAN)
    sketches = union_all(
        build_sketches(positional.dtypes[i : i + _COLUMNS_PER_SCAN]) for i in offsets
    )
    return sketches.withColumn(
        "distinct_estimate", F.hll_sketch_estimate("sketch")
    ).drop("sketch")


def estimate_quantiles(
    df: DataFrame, group_column: str, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the finite values in each column, grouped by ``group_column``."""
    fractions = [percent / 100 for percent in percents]

    def summarise_column(name: str) -> Column:
        value = finite(F.col(name).cast("double"))
        estimates = F.percentile_approx(value, fractions, _QUANTILE_ACCURACY)
        return F.struct(
            *named(
                column_name=F.lit(name), value_count=F.count(value), estimates=estimates
            )
        )

    return (
        df.groupBy(group_column)
        .agg(F.array(*map(summarise_column, columns)).alias("figures"))
        .select(group_column, F.inline("figures"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("percent", label_at("position", percents))
        .select(group_column, "column_name", "percent", "value_count", "estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return all values with relative frequency above ``support`` and none below ``support / 2``.

    The frequency error is under ``support / 5``, so a threshold at the midpoint guarantees both.
    """
    top_k = F.lit(ceil(2 / support))
    max_tracked = F.lit(ceil(_FREQUENT_ITEMS_ERROR / (support / 5)))

    def build_sketch(name: str) -> Column:
        return F.call_function("approx_top_k_accumulate", name, max_tracked).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function("approx_top_k_combine", name, max_tracked)
        top = F.call_function("approx_top_k_estimate", merged, top_k)
        return top.cast(
            "array<struct<value_text: string, count_estimate: bigint>>"
        ).alias(name)

    by_column = stacked(
        ["column_name", "candidates"], [(F.lit(name), name) for name in columns]
    )
    return (
        df.groupBy(_merge_group_id())
        .agg(F.count("*").alias("_rows"), *map(build_sketch, columns))
        # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
        .groupBy(F.lit("all"))
        .agg(F.sum("_rows").alias("_rows"), *map(estimate_top_k, columns))
        .select("_rows", by_column)
        .select("_rows", "column_name", F.inline("candidates"))
        .filter("value_text IS NOT NULL")
        .filter(F.col("count_estimate") > F.col("_rows") * (0.75 * support))
        .drop("_rows")
    )


def build_monthly_player_sketches(raw: DataFrame) -> DataFrame:
    """Return the match count and a mergeable HLL sketch of player ids for each month."""
    winners, losers = (
        F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)
        for column in ("winner_id", "loser_id")
    )
    return (
        raw.withColumn("date", compact_date("tourney_date"))
        .filter("date IS NOT NULL")
        .withColumns(date_parts("date"))
        .groupBy(*_MONTH_HIERARCHY)
        .agg(*named(matches=F.count("*"), players=F.hll_union(winners, losers)))
    )


def roll_up_player_sketches(monthly: DataFrame) -> DataFrame:
    """Roll up monthly match counts and distinct player estimates by year, quarter and month."""
    players = F.hll_sketch_estimate(
        F.hll_union_agg("players", allowDifferentLgConfigK=True)
    )
    matches = F.zeroifnull(F.sum("matches"))
    return aggregate_rollup(
        monthly, _MONTH_HIERARCHY, matches=matches, players_estimate=players
    )
