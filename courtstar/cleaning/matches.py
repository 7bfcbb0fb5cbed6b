"""Cleaning rules for raw matches and reporting on rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstar.cleaning.lookups import Lookups
from courtstar.functions import (
    any_of,
    compact_date,
    first_label,
    matches_whole,
    named,
    nan_to_null,
)
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.quantiles import quantile, summarise_frequencies
from courtstar.operators.reshape import count_values
from courtstar.schemas import CLEANED_MATCHES, DOUBLE, RAW_MATCHES, SIDES

# Team ties are structured differently from tournaments and mostly lack statistics.
TEAM_TIE_LEVEL = "D"

# Defaults for missing values: unseeded, unranked, no points, and direct entry to the draw.
FILL_VALUES = {"seed": 0.0, "rank": 0.0, "rank_points": 0.0, "entry": "Main Draw"}

_FILL_VALUES_BY_COLUMN = {
    f"{side}_{name}": value for side in SIDES for name, value in FILL_VALUES.items()
}
_HEIGHT_COLUMNS = [f"{side}_ht" for side in SIDES]


def _is_team_tie() -> Column:
    return F.col("tourney_level").eqNullSafe(TEAM_TIE_LEVEL)


def _parse_tourney_id() -> Column:
    """Parse ``2019-580`` as 2019580. Return null if non-digits remain after removing hyphens."""
    digits = F.replace("tourney_id", F.lit("-"))
    return F.when(matches_whole(digits, "[0-9]+"), digits.try_cast("bigint"))


def drop_team_ties(raw: DataFrame) -> DataFrame:
    """Filter out team ties, keeping matches with an unknown tournament level."""
    return raw.filter(~_is_team_tie())


def compute_median_heights(matches: DataFrame) -> dict[str, float]:
    """Compute exact medians of ``winner_ht`` and ``loser_ht``, omitting columns with no values."""
    frequencies = count_values(matches, _HEIGHT_COLUMNS).dropna()
    return dict(
        summarise_frequencies(
            frequencies, ["column_name"], median=quantile(0.5)
        ).collect()
    )


def clean(
    raw: DataFrame, lookups: Lookups, default_heights: Mapping[str, float] | None = None
) -> DataFrame:
    """Drop team ties, join lookups, fill missing values, parse ids and dates, drop incomplete rows.

    Missing heights are imputed from ``default_heights``, or else the medians excluding team ties.
    If ``default_heights`` is given, every step is stateless and ``raw`` may be a stream.
    """
    tourney_matches = drop_team_ties(raw)
    enriched = join_lookups(
        tourney_matches,
        *(Lookup(lookups.countries_of(side), f"{side}_ioc", "inner") for side in SIDES),
        Lookup(lookups.complete_places(), "tourney_name", "inner"),
        spread_by=["line_no"],
    )
    return (
        enriched.fillna(
            {
                **_FILL_VALUES_BY_COLUMN,
                **(
                    compute_median_heights(tourney_matches)
                    if default_heights is None
                    else default_heights
                ),
            }
        )
        .withColumns(
            {
                "tourney_id": _parse_tourney_id(),
                "tourney_date": compact_date("tourney_date"),
            }
        )
        .select(*CLEANED_MATCHES.names)
        .dropna()
    )


def with_rejection_reason(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the first ``reason`` why ``clean`` rejects each raw row, or null if the row is valid."""
    tourney_matches = drop_team_ties(raw)
    imputable_cols = [
        name
        for name in _HEIGHT_COLUMNS
        if not tourney_matches.dropna(subset=name).isEmpty()
    ]
    required_cols = [
        nan_to_null(column.name) if column.dataType == DOUBLE else column.name
        for column in RAW_MATCHES
        if column.name in CLEANED_MATCHES.names
        and column.name not in [*_FILL_VALUES_BY_COLUMN, *imputable_cols]
    ]
    reason = first_label(
        {
            "team_tie": _is_team_tie(),
            "bad_id": F.isnull(_parse_tourney_id()),
            "bad_date": F.isnull(compact_date("tourney_date")),
            "no_place": F.isnull("placed"),
            "no_country": F.isnull("winner_country") | F.isnull("loser_country"),
            "missing_value": any_of(map(F.isnull, required_cols)),
        }
    )
    place_flags = lookups.complete_places().select(
        "tourney_name", F.lit(True).alias("placed")
    )
    enriched = join_lookups(
        raw,
        *(Lookup(lookups.countries_of(side), f"{side}_ioc") for side in SIDES),
        Lookup(place_flags.distinct(), "tourney_name"),
        spread_by=["line_no"],
    )
    return enriched.select(*raw.columns, reason.alias("reason"))


def get_rejected_rows(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the raw rows that ``clean`` rejects, with all their columns and a ``reason``."""
    # The explode blocks predicate pushdown, which would copy all the rules into the filter. Across
    # fifty columns, that makes the generated code too large for the JVM to compile.
    with_reason = with_rejection_reason(raw, lookups).withColumn(
        "reason", F.explode(F.array("reason"))
    )
    return with_reason.filter("reason IS NOT NULL")


def losses(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each season's row count and share by ``outcome``: ``kept`` or a rejection reason."""
    season = F.year(compact_date("tourney_date"))
    season_total = F.sum("row_count").over(Window.partitionBy("season"))
    return (
        with_rejection_reason(raw, lookups)
        .groupBy(*named(season=season, outcome=F.coalesce("reason", F.lit("kept"))))
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / season_total)
    )
