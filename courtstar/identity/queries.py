"""Player identity resolution queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtstar.identity.aliases import build_player_records, resolve_aliases
from courtstar.identity.groups import resolve_identities
from courtstar.sources.inputs import read_input
from courtstar.star.sources import Sources


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the raw file's player ids into persons, linked transitively by name and country code."""
    return resolve_identities(read_input(spark, data_dir, "raw_matches"))


def resolve_player_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every combination of player id, name and country in any source to a person."""
    records_df = build_player_records(
        read_input(spark, data_dir, "raw_matches"),
        read_input(spark, data_dir, "ioc_countries"),
        Sources.from_folder(spark, data_dir),
    )
    return resolve_aliases(records_df, weight="matches")
