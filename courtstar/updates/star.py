"""Incrementally update dimension and fact tables. Keys referenced by facts never change."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtstar.functions import any_of, named
from courtstar.operators.constraints import IntegrityError
from courtstar.operators.lookup import Lookup, join_lookups, materialize_for_join
from courtstar.operators.merge import merge
from courtstar.operators.numbering import add_row_numbers
from courtstar.operators.reshape import union_all
from courtstar.operators.survivors import last_per_key
from courtstar.relational.tables import PLAYER_COLUMNS, extract_player_records
from courtstar.sources.batches import BatchTable, KeyedTable
from courtstar.sources.scratch import scratch_scope
from courtstar.star.appearances import MATCH_INFO
from courtstar.star.designs import CONFORMED, FOREIGN_KEYS, MATCH_INFO_ORDER, Star
from courtstar.star.members import conform_attributes

log = logging.getLogger(__name__)


@scratch_scope()
def update_players(
    dimension: KeyedTable, cleaned: DataFrame, countries: DataFrame
) -> DataFrame:
    """Upsert each player's last record in the file into the dimension (SCD Type 1).

    ``countries`` is the country dimension, which supplies the region. Returns the new version of
    the player dimension with each row's ``action``.
    """
    latest = last_per_key(
        extract_player_records(cleaned), ["id"], ["line_no", "is_winner"]
    )
    players = conform_attributes(latest).select(
        F.col("id").alias("player_id"), *PLAYER_COLUMNS
    )
    regions = materialize_for_join(
        countries.select(F.col("name").alias("country_name"), "region")
    )
    merged = merge(
        dimension.read(),
        join_lookups(players, Lookup(regions, "country_name"), spread_by=["player_id"]),
        key="player_tk",
        on=["player_id"],
        compare=PLAYER_COLUMNS,
        insert_order=["player_id"],
    )
    return dimension.replace(merged, remarks=["action"])


def extend_match_info(dimension: BatchTable, load_no: int, contexts: DataFrame) -> int:
    """Append the match contexts that are not stored yet and return the number of rows added.

    Grouping incoming and existing rows together drops duplicates and stored contexts in one shuffle.
    """
    key = "match_info_tk"
    existing = [dimension.read()] if dimension.batches() else []
    new_contexts = (
        union_all([contexts.withColumn(key, F.lit(None).cast("bigint")), *existing])
        .groupBy(*MATCH_INFO)
        .agg(F.count(key).alias("stored"))
        .filter("stored = 0")
    )
    keyed_contexts = add_row_numbers(
        new_contexts,
        key,
        MATCH_INFO_ORDER,
        after=dimension.row_count(),
        keep=MATCH_INFO,
    )
    return dimension.append(load_no, keyed_contexts)


def build_audited_facts(
    appearances: DataFrame, dimensions: Star, after: int
) -> DataFrame:
    """The facts of ``CONFORMED.appearances``, numbered on, once their missed lookups are logged.

    A cleaned file is complete in itself, so a miss among its rows means that the dimensions were
    not extended. That is an error, since stored facts never get their keys later.
    """
    null_checks = {key: F.isnull(key) for key in FOREIGN_KEYS}
    observation = Observation()
    file_misses = F.count_if(F.col("from_file") & any_of(null_checks.values()))
    metrics = named(
        of_file=file_misses,
        **{key: F.count_if(is_null) for key, is_null in null_checks.items()},
    )
    keyed = CONFORMED.with_keys(appearances, dimensions).observe(observation, *metrics)
    facts = CONFORMED.numbered(keyed, CONFORMED.fact_columns, after)

    if miss_counts := {
        key: observation.get[key] for key in null_checks if observation.get[key]
    }:
        log.warning("missed lookups: %s", miss_counts)
    if observation.get["of_file"]:
        raise IntegrityError(
            f"the dimensions lack rows that the file needs: {miss_counts}"
        )
    return facts


@scratch_scope()
def append_facts(
    fact: BatchTable, batch_no: int, appearances: DataFrame, dimensions: Star
) -> int:
    """Append a batch of facts with the next surrogate keys, unless ``batch_no`` is already loaded.

    ``appearances`` comes from ``CONFORMED.appearances``. Returns the number of facts added.
    """
    if batch_no in fact:
        return 0
    return fact.append(
        batch_no, build_audited_facts(appearances, dimensions, after=fact.row_count())
    )
