"""Test that large jobs shuffle narrow rows and iterative jobs cap their total broadcast size."""

import datetime
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from courtstar.operators import lookup
from courtstar.operators.packing import BitPacking
from courtstar.ratings.pagerank import compute_pagerank
from courtstar.star.appearances import MEASURES
from courtstar.star.designs import CONFORMED
from courtstar.star.queries import bi_extract, fact_player_match_strict
from courtstar.star.sources import Sources
from tests.compare import assert_same_rows, get_physical_plan, shuffled_columns
from tests.tables import create_df


@contextmanager
def written(describe):
    """Yield a list that records ``describe(df)`` for each Parquet write within the block."""
    original_parquet = DataFrameWriter.parquet
    captured = []

    def record_and_write(writer, *args, **options):
        captured.append(describe(writer._df))
        original_parquet(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield captured


def assert_measures_are_packed(shuffles):
    assert shuffles and not set().union(*shuffles).intersection(MEASURES)


def assert_attributes_shuffled_separately(shuffles):
    marker_columns = {"player_name", "opponent_name", "tournament_name", "score", "ace"}
    name_shuffles = [
        columns for columns in shuffles if columns & {"player_name", "opponent_name"}
    ]
    assert name_shuffles and all(
        len(columns & marker_columns) == 1 for columns in name_shuffles
    )


def test_bit_packing_preserves_values_and_sort_order(spark):
    records = [
        (int_value, full_range_long, text, negative_long, day, None)
        for int_value in (None, -(2**31), 2**31 - 1)
        for full_range_long in (None, -(2**63), 2**63 - 1)
        for text in (None, "a")
        for negative_long in (None, -(2**63), -2)
        for day in (None, datetime.date(1900, 1, 1), datetime.date(2020, 2, 29))
    ]
    schema = "small int, wide bigint, text string, far bigint, day date, unset int"
    df = create_df(spark, schema, *reversed(records))
    packing = BitPacking.of(df, df.columns)
    unpacked_df = packing.unpack(packing.pack(df).orderBy(*packing.columns)).select(
        df.columns
    )
    assert unpacked_df.dtypes == df.dtypes
    assert list(map(tuple, unpacked_df.collect())) == records
    assert len(packing.columns) == 5


def test_fact_key_lookups_and_row_numbering_use_packed_measures(
    spark, spark_as_if_large, tiny_dir
):
    with written(shuffled_columns) as shuffles_per_write:
        fact_df = CONFORMED.fact(
            *CONFORMED.prepare(Sources.from_folder(spark_as_if_large, tiny_dir))
        )
    shuffles = sum(shuffles_per_write, shuffled_columns(fact_df))
    # Exclude the match table: it supplies the minutes measure from the lookup side of the join.
    assert_measures_are_packed(
        [columns for columns in shuffles if "winner_fk" not in columns]
    )
    assert_same_rows(
        fact_df,
        CONFORMED.fact(*CONFORMED.prepare(Sources.from_folder(spark, tiny_dir))),
    )


@pytest.mark.parametrize("last_id", [999, 10**12])
def test_ordered_lookup_matches_sorted_join(either_spark, monkeypatch, last_id):
    monkeypatch.setattr(lookup, "_ROWS_PER_RANGE", 100)
    df = either_spark.range(999, -1, -1).selectExpr(
        f"CASE id WHEN 0 THEN NULL WHEN 999 THEN {last_id} ELSE id END AS id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key",
    )
    lookup_df = either_spark.range(40).selectExpr(
        "id AS key", "concat('n', id) AS name"
    )
    actual_df = lookup.join_lookups_ordered(df, "id", lookup.Lookup(lookup_df, "key"))
    expected_df = df.join(lookup_df, "key", "left").orderBy("id")
    assert actual_df.select(expected_df.columns).collect() == expected_df.collect()
    assert actual_df.rdd.getNumPartitions() == 10


def test_strict_facts_are_sorted_with_packed_measures(spark, tiny_dir):
    assert_measures_are_packed(
        shuffled_columns(fact_player_match_strict(spark, tiny_dir))
    )


def test_iterative_job_stops_broadcasting_when_cumulative_size_reaches_threshold(spark):
    def run_pagerank(session):
        matches_df = session.range(2_000).selectExpr(
            "id % 37 AS winner_fk", "id % 500 AS loser_fk"
        )
        return compute_pagerank(matches_df, iterations=8)

    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    with written(
        lambda df: "BroadcastExchange" in get_physical_plan(df)
    ) as broadcast_flags:
        actual_df = run_pagerank(low_threshold_session)
    assert any(broadcast_flags) and not any(broadcast_flags[-3:])
    assert_same_rows(actual_df, run_pagerank(spark))
