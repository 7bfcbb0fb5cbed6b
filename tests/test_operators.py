"""Test the generic DataFrame operators against reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtstar.models import RELATIONAL_MODEL
from courtstar.operators.constraints import iter_dependency_levels
from courtstar.operators.merge import merge
from courtstar.operators.numbering import add_row_numbers, with_running_total
from courtstar.operators.quantiles import quantile, summarise_frequencies
from courtstar.operators.spelling import find_closest_spelling
from courtstar.operators.split import flag_exact_sample
from courtstar.operators.subtotals import roll_up_metrics
from courtstar.operators.survivors import first_per_key, last_per_key
from tests.brute_force import closest_spelling
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.tables import create_df


def test_rows_are_numbered_in_order_with_nulls_first(either_spark):
    values = [None, *random.Random(1).sample(range(-(10**12), 10**12), 3_000)]
    df = create_df(
        either_spark, "value bigint", *((value,) for value in values)
    ).repartition(7)
    expected = enumerate([None, *sorted(values[1:])], start=2**40 + 1)
    assert_same_rows(add_row_numbers(df, "key", ["value"], after=2**40), expected)


def test_strings_are_numbered_in_code_point_order(either_spark):
    texts = ["a", "Z", "é", "～", "😀", "", " "]
    df = create_df(either_spark, "text string", *((text,) for text in texts))
    assert_same_rows(
        add_row_numbers(df, "key", ["text"]), enumerate(sorted(texts), start=1)
    )


def test_downstream_filter_does_not_change_row_numbers(spark_as_if_large):
    numbered_df = add_row_numbers(spark_as_if_large.range(1_000), "key", [F.desc("id")])
    assert to_sorted_rows(numbered_df.filter("id IN (0, 500)")) == [
        (500, 500),
        (1_000, 0),
    ]


def test_row_numbering_avoids_single_partition_shuffle(spark):
    assert "SinglePartition" not in get_physical_plan(
        add_row_numbers(spark.range(10), "key", [F.desc("id")])
    )


@pytest.mark.parametrize("one_task_rows", [0, 10_000])
def test_running_totals_match_window_sums(spark_as_if_large, one_task_rows):
    df = spark_as_if_large.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, NULL) AS group", "id % 5 AS weight"
    )
    window = Window.partitionBy("group")
    expected_df = df.select(
        "*", *(F.sum("weight").over(w) for w in (window.orderBy("id"), window))
    )
    assert_same_rows(
        with_running_total(df, ["group"], ["id"], "weight", one_task_rows), expected_df
    )


@pytest.mark.parametrize("one_task_rows", [0, 10_000])
def test_quantiles_match_numpy(spark_as_if_large, one_task_rows):
    rng = random.Random(2)
    groups = {
        n: [float(rng.randrange(2 * n)) for _ in range(n)] for n in (1, 2, 5, 999)
    }
    groups[4] = [1.0, 2.0, 4.0, 10.0]
    frequencies = [
        (g, *item) for g, values in groups.items() for item in Counter(values).items()
    ]
    fractions = [0, 0.25, 0.5, 0.9, 1]
    actual_df = summarise_frequencies(
        create_df(
            spark_as_if_large, "group int, value double, count bigint", *frequencies
        ),
        ["group"],
        one_task_rows,
        **{f"q{i}": quantile(fraction) for i, fraction in enumerate(fractions)},
    )
    assert_same_rows(
        actual_df, [(g, *np.quantile(v, fractions).tolist()) for g, v in groups.items()]
    )


def test_deduplication_keeps_whole_rows_including_nulls(spark):
    df = create_df(
        spark, "key int, turn int, a string", (1, 2, "x"), (1, 1, None), (None, 5, "y")
    )
    assert to_sorted_rows(first_per_key(df, ["key"], ["turn"])) == [
        (None, 5, "y"),
        (1, 1, None),
    ]
    assert to_sorted_rows(last_per_key(df, ["key"], ["turn"])) == [
        (None, 5, "y"),
        (1, 2, "x"),
    ]


def get_sampled_ids(df, fraction=0.2, seed=1, key="id"):
    return to_sorted_rows(
        flag_exact_sample(df, [key], fraction, seed).filter("picked").select("id")
    )


@pytest.mark.parametrize(
    ("size", "fraction", "wanted"),
    [
        (0, 0.2, 0),
        (2, 0.2, 0),
        (3, 0.2, 1),
        (50_003, 0.2, 10_001),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_split_has_exact_size(spark, size, fraction, wanted):
    assert len(get_sampled_ids(spark.range(size), fraction)) == wanted


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5_000)
    assert (
        get_sampled_ids(df)
        == get_sampled_ids(df.repartition(13))
        != get_sampled_ids(df, seed=2)
    )


def test_split_has_exact_size_with_duplicate_keys(spark):
    assert (
        len(
            get_sampled_ids(
                spark.range(1_000).withColumn("key", F.col("id") % 3), key="key"
            )
        )
        == 200
    )


def test_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        get_sampled_ids(spark.range(1), fraction=20)


def test_merge_upserts_and_is_idempotent(either_spark):
    target_rows = [(1, "a", 1), (2, "a", 5), (3, "b", None), (7, None, 1), (4, "c", 1)]
    target_df = create_df(
        either_spark, "id bigint, code string, value int", *target_rows
    )
    source_rows = [("a", 5), ("c", None), ("z", 1), ("y", 2)]
    source_df = create_df(either_spark, "code string, value int", *source_rows)
    merged_df = merge(target_df, source_df, "id", ["code"], ["value"], ["code"])
    assert to_sorted_rows(merged_df) == [
        (1, "a", 5, "updated"),
        (2, "a", 5, "unchanged"),
        (3, "b", None, "unchanged"),
        (4, "c", None, "updated"),
        (7, None, 1, "unchanged"),
        (8, "y", 2, "inserted"),
        (9, "z", 1, "inserted"),
    ]
    rerun_df = merge(
        merged_df.drop("action"), source_df, "id", ["code"], ["value"], ["code"]
    )
    assert_same_rows(rerun_df, merged_df.withColumn("action", F.lit("unchanged")))


def test_roll_up_metrics_matches_spark_rollup(spark):
    df = spark.range(2_000).selectExpr(
        "id",
        "nullif(id % 3, 0) a",
        "nullif(id % 7, 1) b",
        "nullif(id % 400, 2) x",
        "id DIV 90 y",
    )
    actual_df = roll_up_metrics(
        df, ["a", "b"], distinct={"xs": "x", "ys": "y"}, sums={"total": "id"}
    )
    aggregations = [
        F.count("*"),
        F.count_distinct("x"),
        F.count_distinct("y"),
        F.sum("id"),
    ]
    assert_same_rows(actual_df.drop("depth"), df.rollup("a", "b").agg(*aggregations))


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_closest_spelling_matches_brute_force(either_spark, max_edits):
    rng = random.Random(max_edits)
    texts, candidates = (
        {"".join(rng.choices("ab😀", k=rng.randrange(12))) for _ in range(size)}
        for size in (300, 40)
    )
    actual_df = find_closest_spelling(
        create_df(either_spark, "text string", *((text,) for text in texts)),
        create_df(
            either_spark,
            "text string, suggestion string",
            *((text, text) for text in candidates),
        ),
        max_edits,
    )
    closest_matches = (
        (text, *closest_spelling(text, candidates, max_edits)) for text in texts
    )
    assert_same_rows(actual_df, [row for row in closest_matches if row[1] is not None])


def test_tables_are_loaded_in_dependency_order():
    expected_levels = [
        {"country"},
        {"tournament", "player"},
        {"match"},
        {"player_match_stats"},
    ]
    assert list(map(set, iter_dependency_levels(RELATIONAL_MODEL))) == expected_levels
