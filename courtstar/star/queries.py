"""Queries that build individual star schema tables from the two sources in a data directory.

Queries that write output use ``target`` if given, and scratch space otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.models import FACT_TABLE
from courtstar.sources.inputs import read_input
from courtstar.sources.scratch import resolve_output_path, scratch_scope, write_parquet
from courtstar.star.appearances import (
    SOURCE_ROW,
    build_file_appearances,
    build_relational_appearances,
)
from courtstar.star.designs import CONFORMED, FOREIGN_KEYS, STRICT
from courtstar.star.extract import extract_from_sources
from courtstar.star.sources import Sources

log = logging.getLogger(__name__)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from both sources, with conformed names."""
    return CONFORMED.dimension("dim_country", Sources.from_folder(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tournament date dimension from both sources, with day, month, quarter and year."""
    return CONFORMED.dimension("dim_date", Sources.from_folder(spark, data_dir))


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension from both sources, deduplicated by id."""
    return CONFORMED.dimension("dim_player", Sources.from_folder(spark, data_dir))


def dim_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of tournament editions from both sources, with location and level."""
    return CONFORMED.dimension("dim_tournament", Sources.from_folder(spark, data_dir))


def dim_match_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the junk dimension of score, format, round, seed, entry and rank combinations."""
    return CONFORMED.dimension("dim_match_info", Sources.from_folder(spark, data_dir))


def fact_rows_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relational source's fact rows with natural keys, before surrogate key lookup."""
    appearances_df = build_relational_appearances(Sources.from_folder(spark, data_dir))
    return appearances_df.withColumnRenamed(SOURCE_ROW, "stats_id")


def fact_rows_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned file's fact rows with natural keys, before surrogate key lookup."""
    appearances_df = build_file_appearances(
        read_input(spark, data_dir, "processed_matches")
    )
    return appearances_df.withColumnRenamed(SOURCE_ROW, "line_no")


def fact_player_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fact table from both sources and log the null count for each foreign key."""
    path = resolve_output_path(spark, target, FACT_TABLE)
    null_key_counts = {
        f"without_{key}": F.count_if(F.isnull(key)) for key in FOREIGN_KEYS
    }
    with scratch_scope():
        fact_df = CONFORMED.fact(
            *CONFORMED.prepare(Sources.from_folder(spark, data_dir))
        )
        write_result = write_parquet(fact_df, path, **null_key_counts)
    log.info("%s: %s", FACT_TABLE, write_result.figures)
    return write_result.rows


def fact_player_match_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the relational source only, dropping rows that fail a lookup."""
    return STRICT.fact(*STRICT.prepare(Sources.from_folder(spark, data_dir)))


def bi_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the 44-column dashboard extract in ``record_id`` order."""
    path = resolve_output_path(spark, target, "extract")
    with scratch_scope():
        return write_parquet(
            extract_from_sources(Sources.from_folder(spark, data_dir)), path
        ).rows
