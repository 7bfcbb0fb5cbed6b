"""Data marts that serve denormalized facts to reports, from a loaded star schema or its sources."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.functions import date_parts, named
from courtstar.models import STAR_MODEL
from courtstar.operators.lookup import Lookup, join_lookups, materialize_for_join
from courtstar.session import run_concurrently
from courtstar.sources.stores import Tables
from courtstar.star.appearances import SOURCE_ROW
from courtstar.star.designs import CONFORMED, FOREIGN_KEYS, Attributes, Star
from courtstar.star.extract import ATTRIBUTES, NATURAL_KEYS, flatten
from courtstar.star.sources import Sources


class Mart(Protocol):
    """Interface through which reports query the conformed star schema."""

    def facts(self, *columns: str) -> DataFrame:
        """Return one row per fact. ``columns`` may be extract columns or natural keys."""

    def members(self, dimension: str) -> DataFrame:
        """Return a dimension's rows, which may not include the surrogate key."""


def read_star(store: Tables) -> Star:
    """Read the six tables of a loaded star schema."""
    return {name: store.read(name) for name in STAR_MODEL}


@dataclass(frozen=True)
class StarMart:
    """A mart backed by an existing star schema."""

    star: Star

    def facts(self, *columns: str) -> DataFrame:
        return flatten(self.star, columns)

    def members(self, dimension: str) -> DataFrame:
        return self.star[dimension]


@dataclass(frozen=True)
class SourceMart:
    """A mart that queries the sources directly.

    Reports never expose surrogate keys, so this skips the sorts that assign them and the match
    context dimension, which together dominate build cost. The facts match those of a built star
    schema, except that an opponent missing from the player dimension keeps their id.
    """

    sources: Sources

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> SourceMart:
        return cls(Sources.from_folder(spark, data_dir))

    def facts(self, *columns: str) -> DataFrame:
        date_columns = {"full_date": F.col("date"), **date_parts("date")}
        df = CONFORMED.appearances(self.sources).withColumns(date_columns)
        missing_columns = set(columns).difference(df.columns)
        required = {
            key: {
                alias: name
                for alias, name in available.items()
                if alias in missing_columns
            }
            for key, available in ATTRIBUTES.items()
            if missing_columns.intersection(available)
        }
        if required:
            key_proxy_df = (
                None if "country_tk" in required else self.sources.key_stand_in()
            )
            df = join_lookups(
                df, *self._lookups(required), spread_by=[SOURCE_ROW], like=key_proxy_df
            )
        return df.select(*columns)

    def members(self, dimension: str) -> DataFrame:
        return CONFORMED.dimensions[dimension].members(self.sources)

    def _lookups(self, required: Attributes) -> list[Lookup]:
        """Build one lookup per foreign key. Role-playing dimensions are computed only once."""
        roles = {
            key: {**NATURAL_KEYS[key], **attributes}
            for key, attributes in required.items()
        }

        def project_dimension(dimension: str) -> tuple[str, DataFrame]:
            dimension_roles = (
                role for key, role in roles.items() if FOREIGN_KEYS[key] == dimension
            )
            columns = dict.fromkeys(
                name for role in dimension_roles for name in role.values()
            )
            return dimension, materialize_for_join(
                self.members(dimension).select(*columns)
            )

        dimensions = {FOREIGN_KEYS[key] for key in roles}
        tables = dict(
            run_concurrently(
                self.sources.spark, *(partial(project_dimension, d) for d in dimensions)
            )
        )
        return [
            Lookup(
                tables[FOREIGN_KEYS[key]].select(*named(**role)),
                list(NATURAL_KEYS[key]),
            )
            for key, role in roles.items()
        ]
