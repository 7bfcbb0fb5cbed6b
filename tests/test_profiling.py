"""Test that estimates stay within their error bounds and exact profiles support any flat schema."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from courtstar.profiling import queries
from courtstar.profiling.exact import profile_columns, value_counts
from courtstar.profiling.sketches import estimate_distinct, find_frequent_values
from tests.compare import to_sorted_rows
from tests.tables import create_df, read_table


@pytest.fixture
def raw(case):
    return read_table(case.data_dir, "raw_matches")


def get_valid_values(rows, column):
    non_null_values = (row[column] for row in rows if row[column] is not None)
    return [
        value
        for value in non_null_values
        if not (isinstance(value, float) and math.isnan(value))
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_estimates_are_within_tolerance(case, raw):
    estimates = to_sorted_rows(queries.approx_distinct_profile(*case))
    assert len(estimates) == 50
    for column, value_count, estimate in estimates:
        values = get_valid_values(raw, column)
        assert (value_count, estimate) == (len(values), approx_count(len(set(values))))
        assert values or estimate == 0


def test_distinct_estimates_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(400_000).selectExpr(
        "id", "string(id % 70001) AS text", "id / 7 AS number"
    )
    estimates = {
        column: estimate for column, _, estimate in estimate_distinct(df).collect()
    }
    assert estimates == approx_count({"id": 400_000, "text": 70_001, "number": 400_000})


def test_quantile_estimates_are_within_tolerance(case, raw):
    groups = defaultdict(list)
    for column in ("winner_ht", "loser_ht", "winner_rank", "loser_rank", "minutes"):
        for row in raw:
            if row[column] is not None and math.isfinite(row[column]):
                groups[row["tourney_level"], column].append(row[column])

    estimates = to_sorted_rows(queries.approx_quantile_profile(*case))
    expected_keys = [
        (*group, percentile) for group in groups for percentile in (1, 25, 50, 75, 99)
    ]
    assert [row[:3] for row in estimates] == to_sorted_rows(expected_keys)
    for level, column, percentile, count, estimate in estimates:
        values = groups[level, column]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_frequent_value_estimates_are_within_tolerance(case, raw):
    key_columns = (
        "tourney_id",
        "tourney_name",
        "winner_id",
        "loser_id",
        "winner_ioc",
        "loser_ioc",
    )
    exact_counts = Counter(
        (column, str(value))
        for column in key_columns
        for value in get_valid_values(raw, column)
    )
    estimates = {
        (column, text): n
        for column, text, n in queries.approx_frequent_values(*case).collect()
    }
    assert {
        value for value, count in exact_counts.items() if count > 0.01 * len(raw)
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.005 * len(raw)
        assert abs(estimate - exact_counts[value]) <= math.ceil(0.005 * len(raw))


def test_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    key_expr = (
        "CASE WHEN id % 99 = 0 THEN -1 WHEN id % 201 = 0 THEN -2 ELSE id END AS key"
    )
    [(_, value, count)] = find_frequent_values(
        spark.range(300_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert (value, count) == ("-1", pytest.approx(3_031, abs=1_500))


def test_profiles_support_arbitrary_column_names_and_types(spark):
    day = date(2020, 1, 2)
    df = create_df(
        spark,
        "`a.b` boolean, count date, value float",
        *[(True, day, 0.0), (None, day, -0.0), (False, None, math.nan)],
    )
    assert to_sorted_rows(profile_columns(df)) == [
        ("a.b", 1, "boolean", 3, 1, 2),
        ("count", 2, "date", 3, 1, 1),
        ("value", 3, "float", 3, 1, 1),
    ]
    assert to_sorted_rows(value_counts(df)) == [
        ("a.b", 1, "false", None, 1),
        ("a.b", 2, "true", None, 1),
        ("count", 1, "2020-01-02", None, 2),
        ("value", 1, None, 0.0, 2),
    ]
