"""Tests for the load jobs: output, load order, failure handling and recovery."""

import dataclasses
import logging

import pytest

from courtstar.cleaning.lookups import Lookups
from courtstar.operators.constraints import IntegrityError
from courtstar.plans.preprocess import preprocess, read_cleaned_file
from courtstar.plans.relational_load import validate_relational
from courtstar.sources.inputs import InputTables, read_input
from courtstar.specs import build_spec_sql
from courtstar.star.marts import read_star
from courtstar.star.members import dates
from courtstar.star.queries import bi_extract, fact_player_match
from tests.compare import assert_equals_sql, assert_same_rows, to_sorted_rows, run_sql


def assert_star_schema_matches_spec(store, data_dir):
    for name, df in read_star(store).items():
        assert_equals_sql(df.toArrow(), build_spec_sql(name), data_dir)


def test_preprocess_splits_cleaned_rows_deterministically(spark, awkward_dir, tmp_path):
    raw_df = read_input(spark, awkward_dir, "raw_matches")
    runs = []
    for df in (raw_df, raw_df.repartition(5)):
        result = preprocess(df, Lookups.from_folder(spark, awkward_dir), str(tmp_path))
        runs.append(
            [
                to_sorted_rows(read_cleaned_file(spark, path))
                for path in (result.share_80, result.share_20)
            ]
        )
    large_split, small_split = runs[0]
    assert runs[1] == runs[0]
    assert len(small_split) == round((len(large_split) + len(small_split)) / 5)
    assert_same_rows(
        large_split + small_split, run_sql(build_spec_sql("clean_matches"), awkward_dir)
    )


def test_validation_rejects_orphaned_rows(spark, awkward_dir):
    with pytest.raises(IntegrityError, match="player_match_stats"):
        validate_relational(InputTables(spark, awkward_dir))


def test_fact_build_logs_unmatched_lookup_count(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "courtstar"):
        fact_df = fact_player_match(spark, awkward_dir)
    unmatched_count = fact_df.filter("country_tk IS NULL").count()
    assert unmatched_count and f"'without_country_tk': {unmatched_count}" in caplog.text
