"""Denormalized views of the star schema for dashboards and manual inspection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.models import FACT_TABLE, STAR_MODEL
from courtstar.operators.lookup import Lookup, join_lookups, join_lookups_ordered
from courtstar.sources.scratch import stage_bulk
from courtstar.star.appearances import MEASURES
from courtstar.star.designs import (
    CONFORMED,
    EXPANSION_FACTORS,
    FACT_KEY,
    FOREIGN_KEYS,
    Attributes,
    Star,
)
from courtstar.star.members import PLAYER_ATTRIBUTES
from courtstar.star.sources import Sources


def _prefix_columns(prefix: str, *names: str) -> dict[str, str]:
    return {prefix + name: name for name in names}


ATTRIBUTES: Attributes = {
    "player_tk": _prefix_columns("player_", *PLAYER_ATTRIBUTES),
    "opponent_player_tk": _prefix_columns("opponent_", *PLAYER_ATTRIBUTES),
    "country_tk": _prefix_columns("country_", "name", "population", "region"),
    "tournament_tk": _prefix_columns("tournament_", "name")
    | _prefix_columns("", "surface", "draw_size")
    | _prefix_columns("tournament_", "level", "city", "country_name", "region"),
    "date_tk": _prefix_columns("full_", "date")
    | _prefix_columns("", "day", "year", "quarter", "month"),
    "match_info_tk": _prefix_columns(
        "", "score", "round", "best_of", "seed", "entry", "rank"
    ),
}
# Natural keys, which reports need but the extract omits.
NATURAL_KEYS: Attributes = {
    "player_tk": {"player_id": "player_id"},
    "opponent_player_tk": {"opponent_player_id": "player_id"},
    "country_tk": {"country_name": "name"},
    "tournament_tk": {"tournament_id": "tournament_id"},
    "date_tk": {"date": "date"},
    "match_info_tk": {},
}

_EXTRACT_VALUES = (
    *(column for columns in ATTRIBUTES.values() for column in columns),
    "is_winner",
    *MEASURES,
)
_PREVIEW_NAMES = {
    f"{role}_name": role for role in ("player", "opponent", "tournament", "country")
}
_PREVIEW_VALUES = (
    *("year", "month", "round", "best_of", "match_num"),
    *("ace", "double_fault", "rank_points", "minutes"),
)


def _lookups(star: Star, columns: Iterable[str]) -> list[Lookup]:
    """Build lookups for only the dimensions that supply ``columns`` missing from the fact table."""
    missing_columns = set(columns).difference(star[FACT_TABLE].columns)
    lookups = []
    for foreign_key, dimension in FOREIGN_KEYS.items():
        available = {**ATTRIBUTES[foreign_key], **NATURAL_KEYS[foreign_key]}
        if required := {
            alias: name for alias, name in available.items() if alias in missing_columns
        }:
            lookup_df = star[dimension].select(
                *named(**{foreign_key: STAR_MODEL[dimension].key}, **required)
            )
            lookups.append(
                Lookup(lookup_df, foreign_key, expansion=EXPANSION_FACTORS[dimension])
            )
    return lookups


def _with_attributes(
    star: Star, columns: Iterable[str], packed: bool = False
) -> DataFrame:
    return join_lookups(
        star[FACT_TABLE], *_lookups(star, columns), spread_by=[FACT_KEY], packed=packed
    )


def flatten(star: Star, columns: Sequence[str]) -> DataFrame:
    """Return one denormalized row per fact with the given columns."""
    return (
        _with_attributes(star, columns)
        .withColumnRenamed(FACT_KEY, "record_id")
        .select(*columns)
    )


def join_natural_keys(star: Star, *keys: str) -> DataFrame:
    """Append the given natural keys to the fact table, resolved through its foreign keys."""
    return _with_attributes(star, keys, packed=True).select(
        *star[FACT_TABLE].columns, *keys
    )


def extract(star: Star) -> DataFrame:
    """Build the dashboard extract in ``record_id`` order. A strict star has no ``is_winner``."""
    missing_columns = {"is_winner"}.difference(star[FACT_TABLE].columns)
    value_columns = [name for name in _EXTRACT_VALUES if name not in missing_columns]
    flat_df = join_lookups_ordered(
        star[FACT_TABLE], FACT_KEY, *_lookups(star, value_columns)
    )
    return flat_df.select(F.col(FACT_KEY).alias("record_id"), *value_columns)


def extract_from_sources(sources: Sources) -> DataFrame:
    """Build the conformed star schema in scratch space and return its ``extract``.

    If all dimensions can be broadcast, the joins preserve the sort order from fact key assignment.
    Otherwise the fact table is staged first, which is cheaper than sorting the denormalized rows.
    """
    appearances_df, dimensions = CONFORMED.prepare(sources)
    star = {**dimensions, FACT_TABLE: CONFORMED.fact(appearances_df, dimensions)}
    if all(lookup.is_small for lookup in _lookups(star, _EXTRACT_VALUES)):
        return flatten(star, ["record_id", *_EXTRACT_VALUES])
    return extract({**star, FACT_TABLE: stage_bulk(star[FACT_TABLE]).rows})


def preview(star: Star, num_rows: int = 5) -> DataFrame:
    """Return the first facts of a loaded star schema in human-readable form."""
    preview_star = {
        **star,
        FACT_TABLE: star[FACT_TABLE].filter(F.col(FACT_KEY) <= num_rows),
    }
    flat_df = flatten(preview_star, ["record_id", *_PREVIEW_NAMES, *_PREVIEW_VALUES])
    return flat_df.withColumnsRenamed(
        {"record_id": FACT_KEY, **_PREVIEW_NAMES}
    ).orderBy(FACT_KEY)
