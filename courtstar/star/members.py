"""Dimension members: one conformed row per natural key, before surrogate keys are assigned.

When the sources conflict, the relational row takes precedence because only it has the region.
Otherwise the first record in the file is kept, with a player's wins ordered before their losses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import conform, date_parts, named
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.reshape import union_all
from courtstar.operators.survivors import first_per_key
from courtstar.relational.tables import (
    extract_country_names,
    extract_player_records,
    extract_tournament_records,
)
from courtstar.star.appearances import MATCH_INFO, build_file_appearances, trim_text
from courtstar.star.sources import Sources

PLAYER_ATTRIBUTES = ("name", "hand", "height", "country_name", "region")
TOURNAMENT_ATTRIBUTES = (
    "name",
    "surface",
    "draw_size",
    "level",
    "city",
    "country_name",
    "region",
)

# Normalizer for each text attribute. Codes are only trimmed, preserving their case.
_TEXT_NORMALIZERS = {
    **dict.fromkeys(["name", "surface", "city", "country_name", "region"], conform),
    **dict.fromkeys(["hand", "level"], F.trim),
}


def conform_attributes(df: DataFrame) -> DataFrame:
    """Normalize the text attributes in ``df`` to the format used by the dimensions."""
    text_columns = (name for name in df.columns if name in _TEXT_NORMALIZERS)
    return df.withColumns(
        {name: _TEXT_NORMALIZERS[name](name) for name in text_columns}
    )


def _merge_and_deduplicate(
    relational_df: DataFrame, file_df: DataFrame, order_by: list[str]
) -> DataFrame:
    """Deduplicate by id, preferring relational rows, whose null ``order_by`` columns sort first."""
    return conform_attributes(
        first_per_key(union_all([relational_df, file_df]), ["id"], order_by)
    )


def players(sources: Sources) -> DataFrame:
    """Return one row per player id."""
    file_df = extract_player_records(sources.cleaned)
    deduplicated_df = _merge_and_deduplicate(
        sources.with_country("player"), file_df, ["lost", "line_no"]
    )
    return deduplicated_df.select(F.col("id").alias("player_id"), *PLAYER_ATTRIBUTES)


def tournaments(sources: Sources) -> DataFrame:
    """Return one row per tournament edition."""
    file_df = extract_tournament_records(sources.cleaned)
    deduplicated_df = _merge_and_deduplicate(
        sources.with_country("tournament"), file_df, ["line_no"]
    )
    return deduplicated_df.select(
        F.col("id").alias("tournament_id"), *TOURNAMENT_ATTRIBUTES
    )


def countries(sources: Sources) -> DataFrame:
    """Return one row per conformed name, with attributes from its lowest relational id."""
    countries_df = union_all(
        [sources.table("country"), extract_country_names(sources.cleaned)]
    )
    attribute_aggs = {name: F.min_by(name, "id") for name in ("population", "region")}
    return (
        conform_attributes(countries_df)
        .groupBy("name")
        .agg(*named(country_id=F.min("id"), **attribute_aggs))
        .select("country_id", "name", *attribute_aggs)
    )


def dates(sources: Sources) -> DataFrame:
    """Return the distinct tournament start dates. Gaps between dates are not filled."""
    return (
        sources.table("tournament")
        .select(F.col("start_date").alias("date"))
        .union(sources.cleaned.select("tourney_date"))
        .filter("date IS NOT NULL")
        .distinct()
        .withColumns(date_parts("date"))
    )


def extract_stored_match_contexts(sources: Sources) -> DataFrame:
    """Return the untrimmed match context of every statistics row that joins to a match."""
    match_lookup = Lookup(
        sources.table("match").withColumnRenamed("id", "match_fk"), "match_fk", "inner"
    )
    return join_lookups(
        sources.table("player_match_stats"), match_lookup, spread_by=["id"]
    ).select(*MATCH_INFO)


def extract_file_match_contexts(cleaned_df: DataFrame) -> DataFrame:
    """Return the match context for both players of every match in a cleaned file."""
    return build_file_appearances(cleaned_df).select(*MATCH_INFO)


def match_contexts(sources: Sources) -> DataFrame:
    """Return the distinct combinations of score, format, round, seed, entry and rank."""
    relational_df = trim_text(extract_stored_match_contexts(sources))
    return relational_df.union(extract_file_match_contexts(sources.cleaned)).distinct()
