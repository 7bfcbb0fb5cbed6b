"""Group player ids into persons by shared match keys, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import all_of, fold, named
from courtstar.operators.graphs import connected_components
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sides import unpivot_sides
from courtstar.sources.scratch import stage


def assign_person_ids(keys_df: DataFrame) -> DataFrame:
    """Map each ``player_id`` to a ``person_id``, the lowest id in its connected component.

    The other columns of ``keys_df`` are strings that form a composite match key; a key with a null
    or empty part creates no edges. Each id is linked only to the lowest id for its key, so a key
    with n ids produces n edges rather than all pairs. ``keys_df`` is read several times.
    """
    key_columns = keys_df.drop("player_id").columns
    valid_df = keys_df.filter(all_of(F.col(column) != "" for column in key_columns))
    min_ids_df = valid_df.groupBy(*key_columns).agg(F.min("player_id").alias("lowest"))
    edges_df = join_lookups(
        valid_df, Lookup(min_ids_df, key_columns, "inner"), spread_by=["player_id"]
    )
    components_df = connected_components(edges_df.select("player_id", "lowest"))
    return (
        keys_df.select("player_id", F.col("player_id").alias("person_id"))
        .union(components_df)
        .groupBy("player_id")
        .agg(F.min("person_id").alias("person_id"))
    )


def resolve_identities(raw_df: DataFrame) -> DataFrame:
    """Resolve each player id in the raw matches to a person by shared name and country code."""
    players_df = (
        unpivot_sides(raw_df)
        .filter("player_id IS NOT NULL")
        .select("player_id", "name", "ioc")
    )
    keys_df = players_df.distinct().select(
        "player_id", *named(name=fold("name"), ioc=fold("ioc"))
    )
    person_ids_df = stage(assign_person_ids(stage(keys_df).rows)).rows
    group_sizes_df = person_ids_df.groupBy("person_id").agg(
        F.count("*").alias("group_size")
    )
    joined_df = join_lookups(
        person_ids_df,
        Lookup(group_sizes_df, "person_id", "inner"),
        spread_by=["player_id"],
    )
    return joined_df.select("player_id", "person_id", "group_size")
