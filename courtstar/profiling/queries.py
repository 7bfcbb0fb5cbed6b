"""Profiling queries for the raw match file in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtstar.profiling import exact, sketches
from courtstar.sources.inputs import read_input
from courtstar.sources.scratch import resolve_output_path


def _read_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_matches").drop("line_no")


def preview_raw_matches(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` rows of the raw file."""
    return read_input(spark, data_dir, "raw_matches").orderBy("line_no").limit(num_rows)


def profile_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each raw column."""
    return exact.profile_columns(_read_raw_matches(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each raw column, ranked by descending frequency."""
    return exact.value_counts(_read_raw_matches(spark, data_dir))


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles and ranges of numeric columns to guide imputation and validity checks."""
    raw = _read_raw_matches(spark, data_dir).drop("tourney_date")
    numeric_columns = [name for name, dtype in raw.dtypes if dtype in ("int", "double")]
    return exact.summarise_numeric_columns(raw, numeric_columns)


def profile_gaps_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing data by season to help decide which levels to drop or columns to impute."""
    return exact.count_missing_by_season(_read_raw_matches(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return sketches.estimate_distinct(read_input(spark, data_dir, "raw_matches"))


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of heights, ranks and durations per tournament level."""
    return sketches.estimate_quantiles(
        _read_raw_matches(spark, data_dir),
        "tourney_level",
        ["winner_ht", "loser_ht", "winner_rank", "loser_rank", "minutes"],
        percents=[1, 25, 50, 75, 99],
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys that occur in over 1% of the raw rows, such as placeholder ids."""
    keys = [
        "tourney_id",
        "tourney_name",
        "winner_id",
        "loser_id",
        "winner_ioc",
        "loser_ioc",
    ]
    return sketches.find_frequent_values(_read_raw_matches(spark, data_dir), keys)
