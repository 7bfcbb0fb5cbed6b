"""Apply the cleaned file in a data directory to stored tables.

Tables are stored in ``target``, or in scratch space by default. A table that does not exist yet
is first initialized from the relational source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.identity.groups import resolve_identities
from courtstar.session import run_concurrently
from courtstar.sources.batches import BATCH_NO, BatchTable, KeyedTable
from courtstar.sources.inputs import read_input
from courtstar.sources.scratch import resolve_output_path
from courtstar.star import members
from courtstar.star.appearances import trim_text
from courtstar.star.designs import CONFORMED, FACT_KEY
from courtstar.star.extract import join_natural_keys
from courtstar.star.marts import read_star
from courtstar.star.sources import Sources
from courtstar.updates.history import build_country_history
from courtstar.updates.matches import SeasonTable, merge_matches
from courtstar.updates.persons import REPOINTED_FACTS, merge_players, get_merge_log
from courtstar.updates.star import extend_match_info, update_players


def upsert_matches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the file into the match table and return each row with its merge action."""
    table = KeyedTable(spark, resolve_output_path(spark, target, "match"), ["id"])
    if not table.versions():
        table.replace(read_input(spark, data_dir, "db_match"))
    return merge_matches(table, read_input(spark, data_dir, "processed_matches"))


def upsert_dim_player(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update changed players and insert new ones, preserving existing surrogate keys."""
    sources = Sources.from_folder(spark, data_dir)
    dimension = KeyedTable(
        spark, resolve_output_path(spark, target, "dim_player"), ["player_tk"]
    )
    if not dimension.versions():
        dimension.replace(CONFORMED.dimension("dim_player", sources.with_file(None)))
    return update_players(dimension, sources.cleaned, members.countries(sources))


def extend_dim_match_info(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the file's new match contexts as the next load, preserving existing keys."""
    sources = Sources.from_folder(spark, data_dir)
    dimension = BatchTable(spark, resolve_output_path(spark, target, "dim_match_info"))
    if not dimension.batches():
        extend_match_info(
            dimension, 1, trim_text(members.extract_stored_match_contexts(sources))
        )
    load_no = dimension.batches()[-1] + 1
    extend_match_info(
        dimension, load_no, members.extract_file_match_contexts(sources.cleaned)
    )
    return dimension.read().withColumnRenamed(BATCH_NO, "load_no")


def reload_latest_season(
    spark: SparkSession, data_dir: str, target: str | None = None, load_no: int = 2
) -> DataFrame:
    """Reload the season of the file's latest match and return a summary of the stored seasons."""
    sources = Sources.from_folder(spark, data_dir)
    table = SeasonTable(spark, resolve_output_path(spark, target, "match_by_season"))
    if not table.is_loaded():
        table.load(sources.with_file(None), load_no=1)
    table.reload_latest(sources, load_no)
    return table.seasons()


def player_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each player represented a country, based on the raw matches."""
    return build_country_history(read_input(spark, data_dir, "raw_matches"))
