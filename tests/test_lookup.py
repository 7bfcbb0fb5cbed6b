"""Test that every lookup strategy matches a plain join and hot keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from courtstar.operators import lookup
from courtstar.operators.lookup import (
    Lookup,
    RepeatedLookup,
    fits_broadcast,
    join_lookups,
)
from tests.compare import assert_same_rows, get_physical_plan


def make_skewed_df(spark, hot_key):
    """Build a DataFrame with ``hot_key`` in half the rows. Keys >= 900 are not in ``names``."""
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id") % 1_000)
    return spark.range(20_000).withColumn("key", key)


def names(spark):
    return spark.range(900).selectExpr("id AS key", "concat('n', id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_matches_plain_join(either_spark, how, hot_key):
    df = make_skewed_df(either_spark, hot_key)
    lookup_df = names(either_spark)
    actual_df = join_lookups(df, Lookup(lookup_df, "key", how), spread_by=["id"])
    assert_same_rows(actual_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_spread_across_partitions(spark_as_if_large, hot_key):
    df = make_skewed_df(spark_as_if_large, hot_key)
    lookup_df = names(spark_as_if_large)
    joined_df = join_lookups(df, Lookup(lookup_df, "key"), spread_by=["id"])
    partition_sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in partition_sizes) < 0.35 * 20_000


def test_salt_count_scales_with_key_frequency_for_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(lookup, "shuffle_partitions", lambda _: 4_000)
    key = F.when(F.col("id") < 1_000_000, -1).otherwise(F.col("id") % 1_500)
    [skewed_keys] = lookup._find_skewed_keys(
        spark.range(10_000_000).withColumn("key", key), [["key"]]
    )
    salt_counts = dict(
        skewed_keys.copy(spark.range(-1, 1_501).toDF("key"))
        .groupBy("key")
        .count()
        .collect()
    )
    # At 2,500 rows per partition, the hottest key fills 400 partitions and the others 2.4 each.
    assert (salt_counts.pop(-1), salt_counts.pop(1_500)) == (8_192, 1)
    assert len(salt_counts) == 1_500 and set(salt_counts.values()) <= {32, 64}


def test_hot_keys_match_across_int_and_bigint(spark_as_if_large):
    df = make_skewed_df(spark_as_if_large, 7).withColumn(
        "key", F.col("key").cast("int")
    )
    lookup_df = names(spark_as_if_large)
    actual_df = join_lookups(df, Lookup(lookup_df, "key", "inner"), spread_by=["id"])
    assert_same_rows(actual_df, df.join(lookup_df, "key"))


def test_null_safe_join_distinguishes_null_from_empty_string_and_minus_one(
    either_spark,
):
    df = either_spark.range(9_000).selectExpr(
        "id",
        "array(NULL, '', 'a')[int(id % 3)] AS text",
        "array(NULL, -1)[int(id % 2)] AS number",
    )
    lookup_df = df.filter("id < 6").withColumnRenamed("id", "found")
    joined_df = join_lookups(
        df, Lookup(lookup_df, ["text", "number"], null_safe=True), spread_by=["id"]
    )
    assert_same_rows(
        joined_df.select("id", "found"), [(n, n % 6) for n in range(9_000)]
    )


def test_broadcasts_only_tables_within_threshold(spark):
    df = make_skewed_df(spark, 7)
    large_df = spark.range(10**9).withColumnRenamed("id", "key")
    assert fits_broadcast(names(spark)) and not fits_broadcast(large_df)
    assert "Broadcast" in get_physical_plan(
        join_lookups(df, Lookup(names(spark), "key"), spread_by=["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookups(df, Lookup(large_df, "key"), spread_by=["id"])
    )


def test_repeated_lookup_joins_new_tables_in_each_iteration(either_spark):
    df = make_skewed_df(either_spark, 7).withColumn(
        "other", F.least(F.col("id") % 900, F.lit(300))
    )
    with RepeatedLookup(df, "key", "other") as repeated_lookup:
        for step in range(2):
            key_lookup_df = names(either_spark).withColumn("step", F.lit(step))
            other_lookup_df = names(either_spark).toDF("other", "other_name")
            expected_df = df.join(key_lookup_df, "key").join(other_lookup_df, "other")
            assert_same_rows(
                repeated_lookup.join(key_lookup_df, other_lookup_df).select(
                    expected_df.columns
                ),
                expected_df,
            )
