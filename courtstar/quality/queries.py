"""Data quality reports for a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtstar.models import FACT_TABLE, RAW_FILE_RULES, RELATIONAL_MODEL, STAR_MODEL
from courtstar.operators.constraints import (
    audit_foreign_keys,
    count_constraint_violations,
    find_column_violations,
)
from courtstar.quality.comparison import compare_stars
from courtstar.quality.raw import (
    find_duplicate_groups,
    find_irregular_scores,
    find_serve_violations,
)
from courtstar.quality.sources import (
    find_grain_violations,
    find_unique_key_violations,
    find_player_conflicts,
    count_duplicate_matches,
)
from courtstar.quality.star import (
    fact_count_reconciliation,
    audit_dimension_keys,
    find_hierarchy_violations,
)
from courtstar.relational.tables import (
    build_country_table,
    build_dependent_table,
    assign_match_ids,
)
from courtstar.session import run_concurrently
from courtstar.sources.inputs import RELATIONAL_INPUTS, read_input
from courtstar.sources.scratch import resolve_output_path, stage
from courtstar.star import members
from courtstar.star.designs import CONFORMED, STRICT
from courtstar.star.sources import Sources


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw matches and count the extra copies of each."""
    return find_duplicate_groups(read_input(spark, data_dir, "raw_matches"))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that violate the relational model's not-null or length constraints."""
    return find_column_violations(
        read_input(spark, data_dir, "raw_matches"), RAW_FILE_RULES
    )


def check_serve_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent raw serve counts that would distort the measures."""
    return find_serve_violations(read_input(spark, data_dir, "raw_matches"))


def check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw matches whose score shows no completed win, as they distort per-match averages."""
    return find_irregular_scores(read_input(spark, data_dir, "raw_matches"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that violate a unique constraint in either source."""
    return find_unique_key_violations(Sources.from_folder(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for each foreign key in the relational source."""
    tables = {
        name: read_input(spark, data_dir, RELATIONAL_INPUTS[name])
        for name in RELATIONAL_MODEL
    }
    audit = audit_foreign_keys(tables, RELATIONAL_MODEL).drop(
        "parent_rows", "unused_rows"
    )
    return audit.replace(RELATIONAL_INPUTS, subset=["child_table", "parent_table"])


def check_relational_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the cleaned file and count the rows that violate relational constraints."""
    cleaned = read_input(spark, data_dir, "processed_matches")
    country = stage(
        build_country_table(cleaned, read_input(spark, data_dir, "country_replies"))
    ).rows
    matches_with_ids = stage(assign_match_ids(cleaned)).rows

    def stage_table(name: str) -> tuple[str, DataFrame]:
        return name, stage(build_dependent_table(name, matches_with_ids, country)).rows

    tasks = (
        partial(stage_table, name) for name in RELATIONAL_MODEL if name != "country"
    )
    return count_constraint_violations(
        dict(run_concurrently(spark, *tasks), country=country), RELATIONAL_MODEL
    )


def check_match_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relational matches that do not have exactly one statistics row per player."""
    return find_grain_violations(
        read_input(spark, data_dir, "db_match"),
        read_input(spark, data_dir, "db_player_stats"),
    )


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player attributes that differ between the cleaned file and the relational source."""
    return find_player_conflicts(Sources.from_folder(spark, data_dir))


def check_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed lookups and unused rows per dimension key of the conformed star schema."""
    appearances, dimensions = CONFORMED.prepare(Sources.from_folder(spark, data_dir))
    return audit_dimension_keys(
        {**dimensions, FACT_TABLE: CONFORMED.with_keys(appearances, dimensions)}
    )


def check_dimension_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dimension rows that violate the star schema's length and key constraints."""
    return count_constraint_violations(
        CONFORMED.all_dimensions(Sources.from_folder(spark, data_dir)), STAR_MODEL
    )


def double_counted_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate source matches per tournament, which the star schema double-counts."""
    return count_duplicate_matches(Sources.from_folder(spark, data_dir))


def reconcile_fact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tournament's fact row count with the expected two rows per match."""
    return fact_count_reconciliation(Sources.from_folder(spark, data_dir))


def check_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries, cities and tournament names that have more than one parent."""
    return find_hierarchy_violations(
        members.tournaments(Sources.from_folder(spark, data_dir))
    )
