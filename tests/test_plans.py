"""Test that physical plans scale to large tables."""

import re

import pytest

from courtstar.catalogue import get_all_queries
from tests.compare import get_physical_plan

QUERIES = get_all_queries()


def get_scanned_columns(plan):
    """Return the set of columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_winner_and_loser_columns_are_read_in_one_pruned_scan(spark, tiny_dir):
    required_columns = {
        "line_no",
        "tourney_date",
        "winner_id",
        "loser_id",
        "winner_ioc",
        "loser_ioc",
    }
    assert get_scanned_columns(
        get_physical_plan(QUERIES["player_country_history"](spark, tiny_dir))
    ) == [required_columns]


def test_report_prunes_unused_columns(either_spark, tiny_dir):
    scanned_columns = set().union(
        *get_scanned_columns(
            get_physical_plan(QUERIES["player_form"](either_spark, tiny_dir))
        )
    )
    assert {"ace", "w_ace", "l_ace"} <= scanned_columns
    assert not scanned_columns & {"score", "rank", "first_in", "w_svpt", "winner_name"}


def test_profile_reads_each_column_once(spark, tiny_dir):
    scans = get_scanned_columns(
        get_physical_plan(QUERIES["profile_raw_matches"](spark, tiny_dir))
    )
    assert sum(map(len, scans)) == len(set().union(*scans)) == 49


def test_report_filter_is_pushed_down_through_salted_joins(
    spark_as_if_large, awkward_dir
):
    plan = get_physical_plan(QUERIES["year_end_ranks"](spark_as_if_large, awkward_dir))
    assert "_salt" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(rank,0\)", plan)


def test_season_leaders_applies_partial_rank_limit_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(QUERIES["season_leaders"](spark, tiny_dir))
    assert re.search(r"rank\(.*\), 10, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "fact_player_match_strict",
        "profile_value_counts",
        "suggest_tourney_spellings",
        "win_streaks",
    ],
)
def test_plan_avoids_single_partition_cross_join_broadcast_and_python_udf(
    spark_as_if_large, tiny_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark_as_if_large, tiny_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan)
