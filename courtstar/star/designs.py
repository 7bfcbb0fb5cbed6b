"""The two strategies for building the star schema.

``CONFORMED`` merges both sources, normalizes their text and keeps unmatched facts with a null
foreign key. ``STRICT`` uses the relational source as is and drops unmatched facts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import all_of, named
from courtstar.models import FACT_TABLE, STAR_MODEL
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.numbering import add_row_numbers
from courtstar.operators.packing import BitPacking
from courtstar.session import run_concurrently
from courtstar.sources.scratch import WriteResult, stage, stage_bulk
from courtstar.star import members
from courtstar.star.appearances import (
    MEASURES,
    SOURCE_ROW,
    conformed_appearances,
    joined_statistics,
)
from courtstar.star.sources import Sources

# Star schema tables, keyed by name.
Star = Mapping[str, DataFrame]
# Maps each fact foreign key to {denormalized column name: dimension column name}.
Attributes = Mapping[str, Mapping[str, str]]

FACT_KEY = STAR_MODEL[FACT_TABLE].key
FOREIGN_KEYS = STAR_MODEL[FACT_TABLE].foreign_keys
MATCH_INFO_ORDER = ("round", "best_of", "score", "seed", "entry", "rank")
# dim_match_info has nearly as many rows as the fact table. Because they are sorted, they compress
# to a few bytes each on disk, but take over a hundred bytes each when broadcast.
EXPANSION_FACTORS = dict.fromkeys(FOREIGN_KEYS.values(), 1) | {"dim_match_info": 8}

# Appearance join keys whose names differ from the dimension's natural key.
_APPEARANCE_JOIN_KEYS = {
    ("opponent_player_tk", "player_id"): "opponent_player_id",
    ("country_tk", "name"): "country_name",
}


@dataclass(frozen=True)
class Dimension:
    """A dimension's member builder and natural key, which determines surrogate key order."""

    members: Callable[[Sources], DataFrame]
    natural_key: Sequence[str]
    null_safe: bool = False


@dataclass(frozen=True)
class StarDesign:
    """Defines a star schema's dimensions and how its fact table is built from appearances."""

    name: str
    dimensions: Mapping[str, Dimension]
    appearances: Callable[..., DataFrame]
    keeps_unmatched: bool
    fact_columns: Sequence[str]
    fact_order: Sequence[str]

    def dimension(self, name: str, sources: Sources) -> DataFrame:
        """Build one dimension table, with surrogate keys starting at 1."""
        dimension = self.dimensions[name]
        return add_row_numbers(
            dimension.members(sources), STAR_MODEL[name].key, dimension.natural_key
        )

    def all_dimensions(self, sources: Sources) -> Star:
        """Build the five dimensions concurrently and stage them in scratch space."""

        def stage_dimension(name: str) -> tuple[str, DataFrame]:
            return name, stage(self.dimension(name, sources)).rows

        return dict(
            run_concurrently(
                sources.spark, *(partial(stage_dimension, n) for n in self.dimensions)
            )
        )

    def staged_appearances(self, sources: Sources) -> WriteResult:
        """Build the appearances with all columns and stage them in scratch space."""
        return stage_bulk(self.appearances(sources, packed=True))

    def prepare(self, sources: Sources) -> tuple[DataFrame, Star]:
        """Stage the appearances and dimensions that ``fact`` needs, so each is computed once."""
        appearances_df, dimensions = run_concurrently(
            sources.spark,
            lambda: self.staged_appearances(sources).rows,
            lambda: self.all_dimensions(sources),
        )
        return appearances_df, dimensions

    def with_keys(self, appearances_df: DataFrame, dimensions: Star) -> DataFrame:
        """Add the six surrogate keys to appearances."""

        def build_lookup(foreign_key: str, name: str) -> Lookup:
            dimension = self.dimensions[name]
            join_keys = {
                _APPEARANCE_JOIN_KEYS.get((foreign_key, k), k): k
                for k in dimension.natural_key
            }
            lookup_df = dimensions[name].select(
                *named(**{foreign_key: STAR_MODEL[name].key}, **join_keys)
            )
            join_type = "left" if self.keeps_unmatched else "inner"
            return Lookup(
                lookup_df,
                list(join_keys),
                join_type,
                dimension.null_safe,
                EXPANSION_FACTORS[name],
            )

        lookups = (
            build_lookup(foreign_key, name)
            for foreign_key, name in FOREIGN_KEYS.items()
        )
        return join_lookups(
            appearances_df, *lookups, spread_by=[SOURCE_ROW], packed=True
        )

    def fact(
        self, appearances_df: DataFrame, dimensions: Star, offset: int = 0
    ) -> DataFrame:
        """Build fact rows from appearances, with fact keys starting at ``offset + 1``."""
        return self.numbered(
            self.with_keys(appearances_df, dimensions), self.fact_columns, offset
        )

    def numbered(
        self, keyed_df: DataFrame, columns: Sequence[str], offset: int = 0
    ) -> DataFrame:
        """Assign the fact key to appearances with surrogate keys, and return it with ``columns``.

        The input is staged first; otherwise the sort's sampling pass would recompute the joins.
        """
        staged_df = stage_bulk(
            keyed_df.select(*dict.fromkeys([*self.fact_order, *columns]))
        ).rows
        packing = BitPacking.of(staged_df, staged_df.columns)
        numbered_df = add_row_numbers(
            packing.pack(staged_df), FACT_KEY, packing.columns, after=offset
        )
        return packing.unpack(numbered_df).select(FACT_KEY, *columns)


_CONFORMED_FACT_COLUMNS = (*FOREIGN_KEYS, "is_winner", "match_num", *MEASURES)
_LEADING_SORT_KEYS = ("date_tk", "tournament_tk", "match_num", "player_tk")

CONFORMED = StarDesign(
    name="conformed",
    dimensions={
        "dim_player": Dimension(members.players, ["player_id"]),
        "dim_tournament": Dimension(members.tournaments, ["tournament_id"]),
        "dim_country": Dimension(members.countries, ["name"]),
        "dim_date": Dimension(members.dates, ["date"]),
        "dim_match_info": Dimension(
            members.match_contexts, MATCH_INFO_ORDER, null_safe=True
        ),
    },
    appearances=conformed_appearances,
    keeps_unmatched=True,
    fact_columns=_CONFORMED_FACT_COLUMNS,
    # SOURCE_ROW does not affect the output. It avoids skew by letting identical facts span partitions.
    fact_order=list(
        dict.fromkeys([*_LEADING_SORT_KEYS, *_CONFORMED_FACT_COLUMNS, SOURCE_ROW])
    ),
)


def _dimension_from_table(table: str, attributes: Sequence[str]) -> Dimension:
    """Define a dimension that copies a relational table, enriched with country name and region."""

    def build_members(sources: Sources) -> DataFrame:
        source_df = (
            sources.table(table) if table == "country" else sources.with_country(table)
        )
        return source_df.select(F.col("id").alias(f"{table}_id"), *attributes)

    return Dimension(build_members, [f"{table}_id"])


STRICT = StarDesign(
    name="strict",
    dimensions={
        "dim_player": _dimension_from_table("player", members.PLAYER_ATTRIBUTES),
        "dim_tournament": _dimension_from_table(
            "tournament", members.TOURNAMENT_ATTRIBUTES
        ),
        "dim_country": _dimension_from_table(
            "country", ["name", "population", "region"]
        ),
        "dim_date": Dimension(
            lambda sources: members.dates(sources.with_file(None)), ["date"]
        ),
        "dim_match_info": Dimension(
            lambda sources: members.extract_stored_match_contexts(sources).distinct(),
            MATCH_INFO_ORDER,
            null_safe=True,
        ),
    },
    appearances=joined_statistics,
    keeps_unmatched=False,
    fact_columns=(*FOREIGN_KEYS, "match_num", *MEASURES),
    fact_order=[SOURCE_ROW],
)


def flag_strict_facts(sources: Sources) -> DataFrame:
    """Return the joined statistics with a ``kept`` flag for rows that ``STRICT`` loads as facts."""
    opponents_df = sources.table("player").select(
        *named(opponent_player_id="id", known_opponent="id")
    )
    joined_df = join_lookups(
        joined_statistics(sources),
        Lookup(opponents_df, "opponent_player_id"),
        spread_by=[SOURCE_ROW],
        like=sources.key_stand_in(),
    )
    is_valid = all_of(map(F.isnotnull, ["date", "country_name", "known_opponent"]))
    return joined_df.withColumn("kept", is_valid).drop("known_opponent")
