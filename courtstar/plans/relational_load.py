"""Full refresh of the five relational tables from a cleaned match file."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from courtstar.findings import report
from courtstar.models import RELATIONAL_MODEL
from courtstar.operators.constraints import (
    IntegrityError,
    audit_foreign_keys,
    summarise_tables,
)
from courtstar.relational import tables
from courtstar.schemas import BIGINT, STRING, struct
from courtstar.session import run_concurrently
from courtstar.sources.inputs import create_literal_df
from courtstar.sources.scratch import scratch_scope, stage
from courtstar.sources.stores import Store, Tables

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = struct(
    table_name=STRING, row_count=BIGINT, distinct_ids=BIGINT, orphan_rows=BIGINT
)


@scratch_scope()
def load_relational(
    cleaned: DataFrame, replies: DataFrame, target: Store, findings: str | None = None
) -> DataFrame:
    """Normalise ``cleaned`` into ``target`` and return the ``validate_relational`` summary.

    Child tables are cleared first and parent tables are loaded first, so foreign key constraints
    hold at every step. Countries without a usable response and tournaments with conflicting
    attributes are logged, and written to the ``findings`` directory if one is given.
    """
    spark = cleaned.sparkSession

    def write_table(name: str, df: DataFrame) -> None:
        log.info("%s: %d rows inserted", name, target.write(name, df))

    def load_table(name: str, matches: DataFrame) -> None:
        write_table(
            name, tables.build_dependent_table(name, matches, target.read("country"))
        )

    def load_parent_tables() -> None:
        country_names = stage(tables.extract_country_names(cleaned)).rows
        write_table("country", tables.enrich_countries(country_names, replies))
        incomplete_countries = tables.find_incomplete_countries(country_names, replies)
        run_concurrently(
            spark,
            *(partial(load_table, name, cleaned) for name in ("tournament", "player")),
            lambda: report(incomplete_countries, "countries_without_reply", findings),
        )

    for name in reversed(list(RELATIONAL_MODEL)):
        target.clear(name)
    matches_with_ids, *_ = run_concurrently(
        spark,
        lambda: stage(
            tables.assign_match_ids(cleaned.drop(*tables.DESCRIPTIVE_COLUMNS))
        ).rows,
        load_parent_tables,
        lambda: report(
            tables.find_tournament_conflicts(cleaned),
            "conflicting_tournaments",
            findings,
        ),
    )
    for name in ("match", "player_match_stats"):
        load_table(name, matches_with_ids)
    log.info("tables present: %s", ", ".join(target.tables()))
    return validate_relational(target)


def validate_relational(store: Tables) -> DataFrame:
    """Return row, distinct id and orphan counts per table. Fails on any key violation."""
    stored_tables = {name: store.read(name) for name in RELATIONAL_MODEL}
    counts = summarise_tables(stored_tables, RELATIONAL_MODEL).select(
        "table_name", "row_count", "distinct_keys"
    )
    fk_audit = audit_foreign_keys(stored_tables, RELATIONAL_MODEL).select(
        "child_table", "orphan_rows"
    )
    spark = counts.sparkSession
    table_counts, orphan_counts = run_concurrently(
        spark, counts.collect, fk_audit.collect
    )

    summary = [
        (
            name,
            row_count,
            id_count,
            sum(count for child, count in orphan_counts if child == name),
        )
        for name, row_count, id_count in table_counts
    ]
    invalid_tables = [
        name
        for name, row_count, id_count, orphan_count in summary
        if row_count != id_count or orphan_count
    ]
    if invalid_tables:
        raise IntegrityError(
            f"repeated ids or orphaned rows in {', '.join(invalid_tables)}"
        )
    return create_literal_df(spark, summary, _SUMMARY_SCHEMA)
