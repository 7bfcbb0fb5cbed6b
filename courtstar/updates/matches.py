"""Update a stored match table by upserting corrections or reloading a season partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.operators.merge import merge
from courtstar.operators.survivors import last_per_key
from courtstar.relational.tables import MATCH_COLUMNS, select_match_columns
from courtstar.schemas import BIGINT, INT, MATCH
from courtstar.sources.batches import KeyedTable
from courtstar.sources.files import Journal
from courtstar.sources.scratch import scratch_scope
from courtstar.star.sources import Sources

MATCH_KEY = ("tournament_fk", "match_num")


@scratch_scope()
def merge_matches(table: KeyedTable, cleaned: DataFrame) -> DataFrame:
    """Upsert the file's matches and write the result as the table's next version.

    If the file has several rows for a match, the last one is used. Returns the table with each
    row's ``action``.
    """
    merged = merge(
        table.read(),
        last_per_key(select_match_columns(cleaned), MATCH_KEY, ["line_no"]),
        key="id",
        on=MATCH_KEY,
        compare=[name for name in MATCH_COLUMNS if name not in MATCH_KEY],
        insert_order=["line_no"],
    )
    return table.replace(merged, remarks=["action"])


class SeasonTable:
    """A match table partitioned by season. ``load_no`` identifies the load that wrote each row."""

    _SCHEMA = MATCH[:].add("line_no", BIGINT).add("load_no", INT).add("season", INT)

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, f"{folder}/_loads")

    def is_loaded(self) -> bool:
        return self._journal.get("whole").get("complete", False)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(self._folder)

    def load(self, sources: Sources, load_no: int) -> None:
        """Overwrite the entire table."""
        self._journal.record("whole", complete=False)
        self._write(sources.matches_by_season(), load_no, "static")
        self._journal.record("whole", complete=True)

    def reload_latest(self, sources: Sources, load_no: int) -> int | None:
        """Overwrite only the season partition of the file's latest match and return that season."""
        season = sources.cleaned.select(F.year(F.max("tourney_date"))).first()[0]
        if season is not None:
            self._write(sources.matches_by_season(only=season), load_no, "dynamic")
        return season

    def seasons(self) -> DataFrame:
        """Return the load number, match count and total minutes of each stored season."""
        aggregations = named(
            load_no=F.max("load_no"),
            matches=F.count("*"),
            total_minutes=F.zeroifnull(F.sum("minutes")),
        )
        return self.read().groupBy("season").agg(*aggregations)

    def _write(self, matches: DataFrame, load_no: int, overwrite_mode: str) -> None:
        df = matches.withColumn("load_no", F.lit(load_no)).select(*self._SCHEMA.names)
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self._folder, mode="overwrite", partitionBy="season")
