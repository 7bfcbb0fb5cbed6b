"""Rollup, cube and grouping set aggregations.

Spark's ``rollup`` expands every input row once per depth, and again for every distinct count.
``roll_up_metrics`` pre-aggregates to the finest grain so that only those groups are expanded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstar.functions import first_label, named, summed
from courtstar.operators.reshape import union_all
from courtstar.sources.inputs import create_range_df


def aggregate_grouping_sets(
    rows: DataFrame, sets: Sequence[Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Apply ``GROUP BY GROUPING SETS``; the first set is empty and the last has all columns.

    As in standard SQL, and unlike in Spark, empty input still produces a grand total. A placeholder
    row of nulls is added to guarantee this, so ``aggregates`` must ignore nulls.
    """
    columns = sets[-1]
    is_grand_total = F.bit_count(F.grouping_id()) == len(columns)
    return (
        union_all([rows, create_range_df(rows.sparkSession, "_filler", 1)])
        .groupingSets([list(grouping_set) for grouping_set in sets], *columns)
        .agg(
            *named(
                **aggregates, _wanted=is_grand_total | F.bool_or(F.isnull("_filler"))
            )
        )
        .filter("_wanted")
        .drop("_wanted")
    )


def aggregate_rollup(
    rows: DataFrame, levels: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute subtotals at every ``depth``, from 0 (the grand total) to all ``levels``.

    Columns below a row's depth are null. Use ``depth`` to distinguish a subtotal from a group
    whose key is null.
    """
    sets = [levels[:depth] for depth in range(len(levels) + 1)]
    depth = len(levels) - F.bit_count(F.grouping_id())
    return aggregate_grouping_sets(rows, sets, depth=depth, **aggregates).select(
        "depth", *levels, *aggregates
    )


def aggregate_cube(
    rows: DataFrame, dimensions: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by every subset of ``dimensions``; ``totalled`` is a bitmask of those omitted."""
    sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouping_id = F.grouping_id().cast("int")
    return aggregate_grouping_sets(
        rows, sets, totalled=grouping_id, **aggregates
    ).select("totalled", *dimensions, *aggregates)


def roll_up_metrics(
    rows: DataFrame,
    levels: Sequence[str],
    *,
    distinct: Mapping[str, str] | None = None,
    sums: Mapping[str, str] | None = None,
    ratios: Mapping[str, tuple[Column, Column]] | None = None,
) -> DataFrame:
    """Roll up the ``records`` count and other metrics, pre-aggregating to handle large inputs.

    ``distinct`` specifies id columns for exact distinct counts, and ``sums`` the columns to sum.
    ``ratios`` holds (numerator, denominator) pairs of sums or counts, divided after the rollup.
    """
    additive = {
        "records": F.count("*"),
        **{name: F.sum(c) for name, c in (sums or {}).items()},
    }
    ratio_exprs = {}
    for name, (numerator, denominator) in (ratios or {}).items():
        additive |= {f"_{name}_part": numerator, f"_{name}_whole": denominator}
        ratio_exprs[name] = F.try_divide(f"_{name}_part", f"_{name}_whole")

    if distinct:
        totals = _with_distinct_counts(rows, levels, additive, distinct)
    else:
        preaggregated = rows.groupBy(*levels).agg(*named(**additive))
        totals = aggregate_rollup(
            preaggregated, levels, **{name: F.sum(name) for name in additive}
        )
    metrics = ["records", *(distinct or ()), *(sums or ()), *named(**ratio_exprs)]
    return totals.select("depth", *levels, *metrics).fillna({"records": 0})


def _with_distinct_counts(
    rows: DataFrame,
    levels: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Rewrite distinct counts as additive counts and roll them up together with ``sums``.

    Each id's finest-grain groups are sorted, and the id is counted at every depth from the first
    level that differs from the previous group. Even for a skewed id, the window partition holds
    no more rows than the output.
    """
    id_window = Window.partitionBy("_kind", "_id").orderBy(*levels)
    changed_at_depth = {0: F.row_number().over(id_window) == 1}
    for depth, level in enumerate(levels, start=1):
        changed_at_depth[depth] = ~F.equal_null(level, F.lag(level).over(id_window))
    preaggregated = (
        rows.select(
            "*", F.posexplode(F.array(*distinct.values())).alias("_kind", "_id")
        )
        .groupBy("_kind", "_id", *levels)
        .agg(*named(**sums))
        .withColumn("_new_from", first_label(changed_at_depth))
        .groupBy(*levels, "_kind", "_new_from")
        .agg(F.count("_id").alias("_ids"), *summed(*sums))
    )
    metric_index = F.col("_kind")
    first_new_depth = F.col("_new_from")
    id_count = F.col("_ids")

    def count_distinct_by_depth(index: int) -> Column:
        conditions = (
            (metric_index == index) & (first_new_depth <= depth)
            for depth in changed_at_depth
        )
        return F.array(
            *(F.sum(F.when(is_new, id_count).otherwise(0)) for is_new in conditions)
        )

    totals = aggregate_rollup(
        preaggregated,
        levels,
        **{name: F.sum(F.when(metric_index == 0, F.col(name))) for name in sums},
        **{name: count_distinct_by_depth(index) for index, name in enumerate(distinct)},
    )
    return totals.withColumns({name: F.get(name, "depth") for name in distinct})
