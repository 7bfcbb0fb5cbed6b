"""Player appearances: one row per player per match, with natural keys. Input to the fact table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import conform, named
from courtstar.operators.lookup import Lookup, join_lookups, materialize_for_join
from courtstar.relational.tables import unpivot_and_cast_sides
from courtstar.schemas import SERVE_MEASURES
from courtstar.star.sources import Sources

MATCH_INFO = ("score", "best_of", "round", "seed", "entry", "rank")
MEASURES = (*SERVE_MEASURES, "rank_points", "minutes")
# Lineage column: the statistics row id or file line number that an appearance comes from.
SOURCE_ROW = "source_row"
COLUMNS = (
    SOURCE_ROW,
    "date",
    "player_id",
    "opponent_player_id",
    "tournament_id",
    "country_name",
    *MATCH_INFO,
    "is_winner",
    "match_num",
    *MEASURES,
)


def is_win() -> Column:
    """Return a predicate that is true for the winner's appearance or fact row."""
    return F.col("is_winner") == 1


def opponent() -> Column:
    """Return the opponent's id for a statistics row joined to its match."""
    winner = F.col("winner_fk")
    return F.when(F.col("player_fk") == winner, F.col("loser_fk")).otherwise(winner)


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return df.withColumns(
        {name: F.trim(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def joined_statistics(
    sources: Sources, spell: Callable[[str], Column] = F.col, packed: bool = False
) -> DataFrame:
    """Inner-join statistics to their match, tournament and player, without trimming strings.

    ``spell`` normalizes the country name and is applied once per player instead of once per row.
    ``packed`` reduces shuffle size if all measures are needed, but increases it if only a few are.
    """
    dates_df = sources.table("tournament").select(
        *named(tournament_fk="id", date="start_date")
    )
    match_df = join_lookups(
        sources.table("match"),
        Lookup(dates_df, "tournament_fk", "inner"),
        spread_by=["id"],
    )
    player_df = sources.with_country("player").select(
        *named(
            player_fk="id", country_id="country_fk", country_name=spell("country_name")
        )
    )
    joined_df = join_lookups(
        sources.table("player_match_stats"),
        Lookup(materialize_for_join(player_df), "player_fk", "inner"),
        Lookup(match_df.withColumnRenamed("id", "match_fk"), "match_fk", "inner"),
        spread_by=["id"],
        packed=packed,
    )
    renames = {
        "id": SOURCE_ROW,
        "player_fk": "player_id",
        "tournament_fk": "tournament_id",
    }
    with_opponent_df = joined_df.withColumn("opponent_player_id", opponent())
    return with_opponent_df.withColumnsRenamed(renames).select(*COLUMNS, "country_id")


def build_relational_appearances(
    sources: Sources, spell: Callable[[str], Column] = F.col, packed: bool = False
) -> DataFrame:
    """Build appearances from the relational source."""
    return trim_text(joined_statistics(sources, spell, packed).drop("country_id"))


def build_file_appearances(cleaned_df: DataFrame) -> DataFrame:
    """Unpivot each match in a cleaned file into two appearances."""
    renames = {
        "line_no": SOURCE_ROW,
        "tourney_date": "date",
        "tourney_id": "tournament_id",
    }
    return trim_text(
        unpivot_and_cast_sides(cleaned_df).withColumnsRenamed(renames).select(*COLUMNS)
    )


def conformed_appearances(sources: Sources, packed: bool = False) -> DataFrame:
    """Union both sources' appearances, with conformed country names and a ``from_file`` flag."""
    relational_df = build_relational_appearances(sources, conform, packed).withColumn(
        "from_file", F.lit(False)
    )
    file_df = build_file_appearances(sources.cleaned).withColumns(
        {"country_name": conform("country_name"), "from_file": F.lit(True)}
    )
    return relational_df.unionByName(file_df)
