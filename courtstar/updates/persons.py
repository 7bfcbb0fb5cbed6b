"""Deduplicate players that appear under multiple ids in a stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import any_of, named
from courtstar.models import FACT_TABLE
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.scratch import scratch_scope, stage
from courtstar.sources.stores import Warehouse
from courtstar.star.designs import FACT_KEY

# Maps each removed ``player_id`` and ``player_tk`` to its ``survivor_id`` and ``survivor_tk``.
MERGED_PLAYERS = "merged_players"
# Keys of the facts updated by a merge.
REPOINTED_FACTS = "repointed_facts"

_ROLE_KEYS = ("player_tk", "opponent_player_tk")


@scratch_scope()
def merge_players(star: Warehouse, persons: DataFrame) -> int:
    """Keep each person's lowest-id row and repoint the facts' player and opponent keys to it.

    ``persons`` maps ``player_id`` to ``person_id``; unmapped ids are treated as distinct people.
    Returns the number of rows removed. The ``MERGED_PLAYERS`` and ``REPOINTED_FACTS`` tables log
    the changes of all merges. They are written first, then the facts, then the dimension, so a
    failure at any point preserves referential integrity and a retry completes the merge.
    """
    players = star.read("dim_player")
    facts = star.read(FACT_TABLE)
    duplicates = stage(_find_duplicate_players(players, persons))
    key_lookups = (
        Lookup(
            duplicates.rows.select("player_tk", "survivor_tk").toDF(key, f"new_{key}"),
            key,
        )
        for key in _ROLE_KEYS
    )
    joined = join_lookups(facts, *key_lookups, spread_by=[FACT_KEY])
    has_new_key = any_of(F.isnotnull(f"new_{key}") for key in _ROLE_KEYS)
    _append_to_merge_log(star, MERGED_PLAYERS, duplicates.rows)
    _append_to_merge_log(
        star, REPOINTED_FACTS, joined.filter(has_new_key).select(FACT_KEY)
    )

    if duplicates.row_count:
        repointed = joined.withColumns(
            {key: F.coalesce(f"new_{key}", key) for key in _ROLE_KEYS}
        )
        star.revise(FACT_TABLE, repointed.select(*facts.columns))
        star.revise(
            "dim_player", players.join(duplicates.rows, "player_tk", "left_anti")
        )
    return duplicates.row_count


def get_merge_log(star: Warehouse) -> Warehouse:
    """Return the warehouse of the two log tables. A rebuild reassigns keys, so it gets a new log."""
    return Warehouse(star.spark, f"{star.folder}/merges/{star.build_of(FACT_TABLE)}")


def _find_duplicate_players(players: DataFrame, persons: DataFrame) -> DataFrame:
    candidates = stage(
        players.join(persons, "player_id").select("player_id", "player_tk", "person_id")
    )
    survivor_keys = named(
        survivor_id=F.min("player_id"), survivor_tk=F.min_by("player_tk", "player_id")
    )
    survivors = Lookup(
        candidates.rows.groupBy("person_id").agg(*survivor_keys), "person_id"
    )
    joined = join_lookups(candidates.rows, survivors, spread_by=["player_id"])
    return joined.filter("player_tk != survivor_tk").drop("person_id")


def _append_to_merge_log(star: Warehouse, table_name: str, df: DataFrame) -> None:
    merge_log = get_merge_log(star)
    if table_name in merge_log.tables():
        merge_log.revise(
            table_name, merge_log.read(table_name).unionByName(df).distinct()
        )
    else:
        merge_log.write(table_name, df)
