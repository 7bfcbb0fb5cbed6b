"""Cleaning jobs for a data directory. Output goes to ``target``, or scratch storage by default."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from courtstar.cleaning import lines, matches
from courtstar.cleaning.lookups import Lookups, find_lookup_issues, suggest_spellings
from courtstar.cleaning.scores import parse_sets
from courtstar.findings import report
from courtstar.schemas import SOURCE_MATCH
from courtstar.session import run_concurrently
from courtstar.sources.inputs import read_input
from courtstar.sources.scratch import resolve_output_path, write_parquet

log = logging.getLogger(__name__)


def clean_matches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned matches, logging input and output sizes and duplicate lookup keys."""
    raw = read_input(spark, data_dir, "raw_matches")
    lookups = Lookups.from_folder(spark, data_dir)
    cleaned, raw_count, _ = run_concurrently(
        spark,
        lambda: matches.clean(raw, lookups),
        raw.count,
        lambda: report(lookups.repeated_keys(), "repeated_lookup_keys"),
    )
    output = write_parquet(
        cleaned, resolve_output_path(spark, target, "cleaned_matches")
    )
    log.info("before cleaning: %d rows, %d columns", raw_count, len(raw.columns))
    log.info(
        "after cleaning: %d rows, %d columns", output.row_count, len(cleaned.columns)
    )
    return output.rows


def cleaning_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the raw rows rejected by cleaning and return their line numbers and reasons."""
    raw = read_input(spark, data_dir, "raw_matches")
    rejected = matches.get_rejected_rows(raw, Lookups.from_folder(spark, data_dir))
    quarantine = write_parquet(
        rejected, resolve_output_path(spark, target, "rejected_matches")
    )
    return quarantine.rows.select("line_no", "reason")


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and rejection rates per season to show how cleaning biases trends."""
    raw = read_input(spark, data_dir, "raw_matches")
    return matches.losses(raw, Lookups.from_folder(spark, data_dir))


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referenced lookup keys that need maintenance: missing, duplicated or incomplete."""
    raw = read_input(spark, data_dir, "raw_matches")
    return find_lookup_issues(
        matches.drop_team_ties(raw), Lookups.from_folder(spark, data_dir)
    )


def suggest_tourney_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known name for each tournament missing from the place lookup."""
    raw = read_input(spark, data_dir, "raw_matches")
    places = read_input(spark, data_dir, "tourney_places")
    return suggest_spellings(matches.drop_team_ties(raw), places)


def score_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw match scores into one typed row per set."""
    return parse_sets(read_input(spark, data_dir, "raw_matches"), "line_no")


def parse_match_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the raw CSV lines and return each with its status.

    The output is written in one pass, partitioned by status. ``match_lines/status=ok`` holds the
    typed records, and the other partitions hold quarantined lines with their file name and text.
    """
    raw_lines = lines.deduplicate_match_lines(
        read_input(spark, data_dir, "raw_match_lines")
    )
    path = resolve_output_path(spark, target, "match_lines")
    output = write_parquet(lines.parse_lines(raw_lines), path, partition_by=["status"])
    return output.rows.select("line_id", "status", *SOURCE_MATCH.names)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the raw CSV lines without sampling."""
    raw_lines = lines.deduplicate_match_lines(
        read_input(spark, data_dir, "raw_match_lines")
    )
    return lines.infer_types(raw_lines, SOURCE_MATCH.names)
