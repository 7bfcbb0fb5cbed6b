"""Data quality checks for the star schema's keys, row counts and hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named, stacked
from courtstar.models import STAR_MODEL
from courtstar.operators.constraints import audit_foreign_keys
from courtstar.operators.reshape import union_all
from courtstar.star.designs import Star, flag_strict_facts
from courtstar.star.sources import Sources

# (child, parent) column pairs in the tournament place and level hierarchies.
HIERARCHY_STEPS = (
    ("country_name", "region"),
    ("city", "country_name"),
    ("name", "city"),
    ("name", "level"),
)


def audit_dimension_keys(star: Star) -> DataFrame:
    """Count failed lookups and unused dimension rows for each dimension key of the fact table."""
    return audit_foreign_keys(star, STAR_MODEL).select(
        *named(
            key_column="child_column",
            dimension_name="parent_table",
            dimension_rows="parent_rows",
            fact_rows="child_rows",
            null_keys="null_rows",
            orphan_keys="orphan_rows",
        ),
        "unused_rows",
    )


def fact_count_reconciliation(sources: Sources) -> DataFrame:
    """Reconcile facts per tournament (two per match) and count those a strict build drops."""
    matches = sources.matches().withColumnRenamed("tournament_fk", "tournament_id")
    flagged_facts = flag_strict_facts(sources).select("tournament_id", "kept")
    db_matches = F.count("id")
    file_matches = F.count("line_no")
    db_facts = F.count("kept")
    return (
        union_all([matches, flagged_facts])
        .groupBy("tournament_id")
        .agg(
            *named(
                db_matches=db_matches,
                file_matches=file_matches,
                expected_rows=2 * (db_matches + file_matches),
                fact_rows=2 * file_matches + db_facts,
                difference=db_facts - 2 * db_matches,
                strict_lost=F.count_if(~F.col("kept")),
            )
        )
    )


def find_hierarchy_violations(tournaments: DataFrame) -> DataFrame:
    """Find hierarchy members with multiple parents, whose totals a drill-down would split."""
    member_key = ["child_column", "parent_column", "child_value"]
    edges = [
        (F.lit(child), F.lit(parent), child, parent)
        for child, parent in HIERARCHY_STEPS
    ]
    return (
        tournaments.select(stacked([*member_key, "parent"], edges))
        .dropna()
        .groupBy(*member_key, "parent")
        .count()
        .groupBy(*member_key)
        .agg(
            *named(
                parent_count=F.count("*"),
                tournament_count=F.sum("count"),
                main_parent=F.min_by("parent", F.struct(-F.col("count"), "parent")),
                main_count=F.max("count"),
            )
        )
        .filter("parent_count > 1")
    )
