"""The two manually maintained lookup tables and their maintenance reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar import schemas
from courtstar.functions import first_label, fold, named, stacked
from courtstar.operators.constraints import repeated_keys
from courtstar.operators.lookup import materialize_for_join
from courtstar.operators.reshape import union_all
from courtstar.operators.spelling import find_closest_spelling
from courtstar.sources.csv_files import read_csv
from courtstar.sources.inputs import read_input
from courtstar.sources.scratch import stage

PLACES = "tourney_places"
CODES = "ioc_countries"
_LOOKUP_ENTRY_COLUMNS = ["lookup_name", "key_value"]


@dataclass(frozen=True)
class Lookups:
    """``places`` maps tournaments to city and country; ``codes`` maps IOC codes to countries."""

    places: DataFrame
    codes: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Lookups:
        return cls(
            read_input(spark, data_dir, PLACES), read_input(spark, data_dir, CODES)
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, places_path: str, codes_path: str
    ) -> Lookups:
        return cls(
            stage(read_csv(spark, places_path, schemas.TOURNEY_PLACES)).rows,
            stage(read_csv(spark, codes_path, schemas.IOC_COUNTRIES)).rows,
        )

    def complete_places(self) -> DataFrame:
        """Return the places with no null fields. Duplicate tournament names are preserved."""
        return self.places.dropna()

    def countries_of(self, side: str) -> DataFrame:
        """Return the latest country per code as ``<side>_ioc`` and ``<side>_country``."""
        return get_latest_countries(self.codes).toDF(f"{side}_ioc", f"{side}_country")

    def entries(self) -> DataFrame:
        """Union both lookups as ``lookup_name``, ``key_value`` and ``incomplete``."""
        is_incomplete = F.isnull("tourney_city") | F.isnull("tourney_country")
        places = self.places.select(F.lit(PLACES), "tourney_name", is_incomplete)
        codes = self.codes.select(F.lit(CODES), "ioc", F.isnull("country"))
        return places.union(codes).toDF(*_LOOKUP_ENTRY_COLUMNS, "incomplete")

    def repeated_keys(self) -> DataFrame:
        """Return duplicate keys. A duplicate place fans out that tournament's matches on join."""
        return repeated_keys(self.entries(), _LOOKUP_ENTRY_COLUMNS)


def get_latest_countries(codes: DataFrame) -> DataFrame:
    """Return one ``country`` per ``ioc`` code, taken from the row with the highest ``line_no``."""
    return codes.groupBy("ioc").agg(F.max_by("country", "line_no").alias("country"))


def find_lookup_issues(matches: DataFrame, lookups: Lookups) -> DataFrame:
    """Find lookup keys used by the raw ``matches`` that are missing, duplicated or incomplete."""
    lookup_by_column = {"tourney_name": PLACES, "winner_ioc": CODES, "loser_ioc": CODES}
    keys = [(F.lit(lookup), column) for column, lookup in lookup_by_column.items()]
    key_references = matches.select(stacked(_LOOKUP_ENTRY_COLUMNS, keys))
    lookup_rows = F.count("incomplete")
    problem = first_label(
        {
            "missing": lookup_rows == 0,
            "repeated": lookup_rows > 1,
            "incomplete": F.bool_or("incomplete"),
        }
    )
    return (
        union_all([key_references, lookups.entries()])
        .groupBy(*_LOOKUP_ENTRY_COLUMNS)
        .agg(
            *named(
                problem=problem,
                lookup_rows=lookup_rows,
                uses=F.count("*") - lookup_rows,
            )
        )
        .filter("key_value IS NOT NULL AND uses > 0 AND problem IS NOT NULL")
    )


def suggest_spellings(
    matches: DataFrame, places: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest name within ``max_edits`` for each tournament missing from ``places``."""
    unmatched = materialize_for_join(
        matches.filter("tourney_name IS NOT NULL")
        .groupBy("tourney_name")
        .agg(F.count("*").alias("row_count"))
        .join(places, "tourney_name", "left_anti")
        .withColumn("text", fold("tourney_name"))
    )
    candidates = places.select(
        *named(text=fold("tourney_name"), suggestion="tourney_name")
    )
    return unmatched.join(
        find_closest_spelling(unmatched, candidates, max_edits), "text", "left"
    ).drop("text")
