"""Readers for the input tables in a data directory, stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtstar import schemas

INPUT_SCHEMAS = {
    "raw_matches": schemas.RAW_MATCHES,
    "raw_match_lines": schemas.RAW_MATCH_LINES,
    "tourney_places": schemas.TOURNEY_PLACES,
    "ioc_countries": schemas.IOC_COUNTRIES,
    "country_replies": schemas.COUNTRY_REPLIES,
    "processed_matches": schemas.CLEANED_MATCHES,
    "db_country": schemas.COUNTRY,
    "db_tournament": schemas.TOURNAMENT,
    "db_player": schemas.PLAYER,
    "db_match": schemas.MATCH,
    "db_player_stats": schemas.PLAYER_MATCH_STATS,
}

# Maps each table in the relational model to its input name.
RELATIONAL_INPUTS = {
    "country": "db_country",
    "tournament": "db_tournament",
    "player": "db_player",
    "match": "db_match",
    "player_match_stats": "db_player_stats",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a job to read Parquet footers."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class InputTables:
    """Reader for the relational source in a data directory, using the model's table names."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, RELATIONAL_INPUTS[name])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows. It has a known size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_range_df(spark: SparkSession, col_name: str, count: int) -> DataFrame:
    """Return the integers in ``[0, count)``, as placeholders so empty groups still yield a row."""
    return spark.range(0, count, numPartitions=1).select(
        F.col("id").cast("int").alias(col_name)
    )
