"""Data quality checks within and between the relational source and the cleaned file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import first_label, fold, named, stacked
from courtstar.operators.constraints import repeated_keys
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.reshape import union_all
from courtstar.relational.tables import (
    PLAYER_COLUMNS,
    extract_player_records,
    find_tournament_conflicts,
)
from courtstar.star.members import conform_attributes
from courtstar.star.sources import Sources


def find_unique_key_violations(sources: Sources) -> DataFrame:
    """Find key values that violate a warehouse unique constraint, labelled by ``rule``."""
    countries = sources.table("country").withColumn("name", fold("name"))
    stats = sources.table("player_match_stats")
    violations_by_rule = {
        "country_name": repeated_keys(countries, ["name"]),
        "db_match_number": repeated_keys(
            sources.table("match"), ["tournament_fk", "match_num"]
        ),
        "stats_player": repeated_keys(stats, ["match_fk", "player_fk"]),
        "file_match_number": repeated_keys(
            sources.cleaned, ["tourney_id", "match_num"]
        ),
        "file_tournament_id": find_tournament_conflicts(sources.cleaned),
    }
    return union_all(
        df.select(F.lit(rule).alias("rule"), "*")
        for rule, df in violations_by_rule.items()
    )


def find_grain_violations(matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Find matches without exactly one statistics row each for their winner and loser."""
    is_winner = F.col("is_winner") == 1
    is_loser = F.col("is_winner") == 0
    player_fk = F.col("player_fk")
    counts = {
        "stats_rows": F.count("*"),
        "winner_rows": F.count_if(is_winner),
        "loser_rows": F.count_if(is_loser),
    }
    stats_per_match = stats.groupBy(F.col("match_fk").alias("id")).agg(
        *named(
            **counts,
            winner=F.max(F.when(is_winner, player_fk)),
            loser=F.max(F.when(is_loser, player_fk)),
        )
    )
    rules = {
        "no_stats": "stats_rows = 0",
        "row_count": "stats_rows != 2",
        "roles": "winner_rows != 1 OR loser_rows != 1",
        "players": "(winner = winner_fk AND loser = loser_fk) IS NOT TRUE",
        "self_match": "winner_fk = loser_fk",
    }
    problem = first_label(
        {name: F.expr(predicate) for name, predicate in rules.items()}
    )
    return (
        matches.join(stats_per_match, "id", "left")
        .fillna(0, list(counts))
        .select(*named(match_id="id", problem=problem), *counts)
        .filter("problem IS NOT NULL")
    )


def find_player_conflicts(sources: Sources) -> DataFrame:
    """Find file values that differ from the relational row, which the player dimension prefers."""
    attributes = {
        "name": "name",
        "hand": "hand",
        "height": F.col("height").cast("string"),
        "country": "country_name",
    }
    values = F.struct(*named(**attributes))
    db_players = conform_attributes(sources.with_country("player")).select(
        "id", values.alias("db")
    )
    # Pre-aggregate: a player has few distinct attribute combinations, regardless of match count.
    version_counts = (
        extract_player_records(sources.cleaned).groupBy("id", *PLAYER_COLUMNS).count()
    )
    file_players = conform_attributes(version_counts).select(
        "id", "count", values.alias("file")
    )
    value_pairs = [
        (F.lit(attribute), f"file.{attribute}", f"db.{attribute}")
        for attribute in attributes
    ]
    return (
        join_lookups(
            file_players, Lookup(db_players, "id", "inner"), spread_by=["file"]
        )
        .select(
            "id", "count", stacked(["attribute", "file_value", "db_value"], value_pairs)
        )
        .filter(~F.equal_null("file_value", "db_value"))
        .groupBy(F.col("id").alias("player_id"), "attribute", "file_value", "db_value")
        .agg(F.sum("count").alias("appearances"))
    )


def count_duplicate_matches(sources: Sources) -> DataFrame:
    """Count duplicate matches, within or across sources, for each tournament that has any.

    The star schema does not deduplicate, so it overcounts matches by ``surplus_rows``.
    """
    db_count = F.col("stored")
    file_count = F.col("delivered")
    return (
        sources.matches()
        .dropna(subset=["tournament_fk", "match_num"])
        .groupBy(F.col("tournament_fk").alias("tournament_id"), "match_num")
        .agg(*named(stored=F.count("id"), delivered=F.count("line_no")))
        .groupBy("tournament_id")
        .agg(
            *named(
                matches=F.count("*"),
                in_both_sources=F.count_if((db_count > 0) & (file_count > 0)),
                surplus_rows=F.sum(db_count + file_count - 1),
            )
        )
        .filter("surplus_rows > 0")
    )
