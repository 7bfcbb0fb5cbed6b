"""Preprocessing: clean the raw matches and write them to CSV as an 80/20 split."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.cleaning.lookups import Lookups
from courtstar.cleaning.matches import clean
from courtstar.findings import report
from courtstar.operators.split import flag_exact_sample
from courtstar.quality.raw import find_duplicate_groups
from courtstar.schemas import CLEANED_MATCHES, RAW_MATCHES
from courtstar.session import run_concurrently
from courtstar.sources.csv_files import read_csv, write_csv
from courtstar.sources.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

# Fraction of the cleaned matches kept as a file source, and the sampling seed.
FILE_SPLIT_FRACTION = 0.2
SPLIT_SEED = 1


@dataclass(frozen=True)
class PreprocessResult:
    """Preprocessing row counts and the output paths of both splits."""

    raw_rows: int
    clean_rows: int
    duplicate_rows: int
    share_80: str
    share_20: str

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row with these counts, plus split sizes and total minutes read from disk."""
        split_80, split_20 = (
            read_csv(spark, path, CLEANED_MATCHES).withColumn("share", F.lit(split))
            for split, path in [(80, self.share_80), (20, self.share_20)]
        )
        count_fields = ("raw_rows", "clean_rows", "duplicate_rows")
        return split_80.union(split_20).agg(
            *(
                F.lit(getattr(self, name)).cast("bigint").alias(name)
                for name in count_fields
            ),
            *(
                F.count_if(F.col("share") == split).alias(f"rows_{split}")
                for split in (80, 20)
            ),
            F.zeroifnull(F.sum("minutes")).alias("total_minutes"),
        )


def assign_split(matches: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a ``share`` column: 20 for an exact 20% random sample and 80 for the remaining rows."""
    flagged = flag_exact_sample(
        matches, ["line_no"], FILE_SPLIT_FRACTION, seed, flag="share"
    )
    return flagged.withColumn("share", F.when(F.col("share"), 20).otherwise(80))


@scratch_scope()
def preprocess(
    raw: DataFrame, lookups: Lookups, target: str, seed: int = SPLIT_SEED
) -> PreprocessResult:
    """Clean ``raw`` and overwrite the ``share_80`` and ``share_20`` directories under ``target``.

    Duplicate matches are counted but not removed, so the splits add up to the cleaned row count.
    """
    spark = raw.sparkSession
    cleaned, raw_count, _ = run_concurrently(
        spark,
        lambda: stage(clean(raw, lookups)),
        raw.count,
        lambda: report(
            lookups.repeated_keys(), "repeated_lookup_keys", f"{target}/findings"
        ),
    )
    split_matches = assign_split(cleaned.rows, seed)

    def write_split(split: int) -> str:
        path = f"{target}/share_{split}"
        write_csv(
            split_matches.filter(F.col("share") == split).drop("share"),
            path,
            mode="overwrite",
        )
        return path

    path_80, path_20, duplicate_count = run_concurrently(
        spark,
        lambda: write_split(80),
        lambda: write_split(20),
        lambda: find_duplicate_groups(cleaned.rows)
        .select(F.sum("surplus_rows"))
        .first()[0]
        or 0,
    )
    log.info(
        "%d raw rows, %d cleaned, %d duplicates",
        raw_count,
        cleaned.row_count,
        duplicate_count,
    )
    return PreprocessResult(
        raw_count, cleaned.row_count, duplicate_count, path_80, path_20
    )


@scratch_scope()
def preprocess_files(
    spark: SparkSession, raw_csv: str, places_csv: str, codes_csv: str, target: str
) -> PreprocessResult:
    """Run ``preprocess`` on CSV files, staging the raw file so it is parsed only once."""
    raw, lookups = run_concurrently(
        spark,
        lambda: stage(read_csv(spark, raw_csv, RAW_MATCHES)).rows,
        lambda: Lookups.from_csv(spark, places_csv, codes_csv),
    )
    return preprocess(raw, lookups, target)


def read_cleaned_file(spark: SparkSession, path: str) -> DataFrame:
    """Read and stage a cleaned CSV file or split so downstream loads do not reparse it."""
    return stage(read_csv(spark, path, CLEANED_MATCHES)).rows
