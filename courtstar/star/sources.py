"""The two sources of the star schema: relational tables and a cleaned wide-format file."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.functions import named, stacked
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.reshape import union_all
from courtstar.relational.tables import MATCH_COLUMNS, select_match_columns
from courtstar.schemas import CLEANED_MATCHES
from courtstar.sources.inputs import (
    INPUT_SCHEMAS,
    RELATIONAL_INPUTS,
    InputTables,
    create_literal_df,
    read_input,
)


class Sources:
    """Exposes the relational tables through ``table(name)`` and the wide file as ``cleaned``.

    ``read_table`` is usually a store's ``read`` method. Without a file, ``cleaned`` is an empty
    DataFrame, whose branches Spark prunes from every query plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        cleaned: DataFrame | None = None,
    ):
        self.spark = spark
        self.table = cache(read_table)
        self.cleaned = (
            create_literal_df(spark, [], CLEANED_MATCHES)
            if cleaned is None
            else cleaned
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        cleaned = read_input(spark, data_dir, "processed_matches")
        return cls(spark, InputTables(spark, data_dir).read, cleaned)

    @classmethod
    def of_file(cls, cleaned: DataFrame) -> Sources:
        """Create sources from the file only, with empty relational tables."""
        spark = cleaned.sparkSession

        def create_empty_table(name: str) -> DataFrame:
            return create_literal_df(spark, [], INPUT_SCHEMAS[RELATIONAL_INPUTS[name]])

        return cls(spark, create_empty_table, cleaned)

    def with_file(self, cleaned: DataFrame | None) -> Sources:
        """Return a copy with the same relational tables and a different file, or no file."""
        return Sources(self.spark, self.table, cleaned)

    def with_country(self, name: str) -> DataFrame:
        """Add ``country_name`` and ``region`` to the player or tournament table, null if unknown."""
        columns = named(country_fk="id", country_name="name")
        country_lookup = Lookup(
            self.table("country").select(*columns, "region"), "country_fk"
        )
        return join_lookups(self.table(name), country_lookup, spread_by=["id"])

    def matches(self) -> DataFrame:
        """Union both sources' matches. Relational rows have an ``id``, file rows a ``line_no``."""
        return union_all([self.table("match"), select_match_columns(self.cleaned)])

    def matches_by_season(self, only: int | None = None) -> DataFrame:
        """Return ``matches`` with ``season`` (null if unknown), filtered to season ``only`` if set."""
        seasons_df = self.table("tournament").select(
            *named(tournament_fk="id", season=F.year("start_date"))
        )
        file_df = self.cleaned.select(
            "line_no", *named(**MATCH_COLUMNS, season=F.year("tourney_date"))
        )
        relational_df = join_lookups(
            self.table("match"), Lookup(seasons_df, "tournament_fk"), spread_by=["id"]
        )
        matches_df = union_all([relational_df, file_df])
        return (
            matches_df if only is None else matches_df.filter(F.col("season") == only)
        )

    def key_stand_in(self) -> DataFrame:
        """Approximate the facts' distribution of tournament and player ids without a join."""
        sides = [("winner_fk", "loser_fk"), ("loser_fk", "winner_fk")]
        return self.matches().select(
            F.col("tournament_fk").alias("tournament_id"),
            stacked(["player_id", "opponent_player_id"], sides),
        )
