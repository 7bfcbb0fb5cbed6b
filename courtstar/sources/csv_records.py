"""A splittable CSV record reader that supports multiline values.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside quotes. This module reads the file as plain text, which is splittable. A line
with an odd number of quotes opens a multiline record, and the next such line closes it. Only those
boundary lines are sorted, and only the multiline records are shuffled for reassembly.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.schemas import BIGINT, STRING, struct
from courtstar.session import run_concurrently
from courtstar.sources.inputs import create_literal_df
from courtstar.sources.scratch import stage, stage_bulk


@dataclass(frozen=True)
class CsvRecords:
    """A CSV ``header`` line, and ``rows`` with each record's raw ``text`` and starting ``line``."""

    header: str
    rows: DataFrame

    @property
    def names(self) -> list[str]:
        return next(csv.reader([self.header]))


def read_records(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> CsvRecords:
    """Read unparsed records from a file, or from a folder's files in name order.

    Lines may end with LF or CRLF, and blank lines are skipped. All files must have the same header.
    With ``multiline=False``, each line is a record and quotes may be unbalanced.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines_df = stage_bulk(
        spark.read.text(path, lineSep="\n").select(
            *named(text="value", odd=(quote_count % 2 == 1) & F.lit(multiline)),
            *named(file="_metadata.file_path", start="_metadata.file_block_start"),
            F.monotonically_increasing_id().alias("row"),
        )
    ).rows
    # Collecting one row per input split is safe: Spark's own plan already lists every split.
    split_aggs = named(first=F.min("row"), lines=F.count("*"), odd=F.count_if("odd"))
    headers_df = (
        lines_df.filter("start = 0")
        .groupBy("file")
        .agg(F.min_by("text", "row").alias("text"))
    )
    splits, headers = run_concurrently(
        spark,
        lambda: sorted(lines_df.groupBy("file", "start").agg(*split_aggs).collect()),
        lambda: [row.text for row in headers_df.select("text").distinct().take(2)],
    )
    if len(headers) != 1:
        raise ValueError(f"the files of {path} must have one and the same header")
    for file, file_splits in groupby(splits, key=lambda split: split.file):
        if sum(split.odd for split in file_splits) % 2:
            raise ValueError(f"a quote in {file} is never closed")

    df = _add_line_numbers(lines_df, splits).filter("start > 0 OR row > first")
    df = (
        _merge_multiline_records(df)
        if any(split.odd for split in splits)
        else df.select("line", "text")
    )
    if headers[0].endswith("\r"):
        df = df.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    return CsvRecords(headers[0].removesuffix("\r"), df.filter("text != ''"))


def _add_line_numbers(lines_df: DataFrame, splits: list[Row]) -> DataFrame:
    """Add a global ``line`` number and the count of odd-quote lines in preceding splits."""
    offsets = accumulate((split.lines for split in splits), initial=0)
    odd_offsets = accumulate((split.odd for split in splits), initial=0)
    offsets_df = create_literal_df(
        lines_df.sparkSession,
        [
            (*split[:3], *counts)
            for split, *counts in zip(splits, offsets, odd_offsets, strict=False)
        ],
        struct(
            file=STRING, start=BIGINT, first=BIGINT, before=BIGINT, odd_before=BIGINT
        ),
    )
    joined_df = lines_df.join(F.broadcast(offsets_df), ["file", "start"])
    return joined_df.withColumn("line", F.col("before") + F.col("row") - F.col("first"))


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    split_row_number = F.row_number().over(Window.partitionBy("before").orderBy("line"))
    spans_df = (
        lines_df.filter("odd")
        .withColumn("pair", F.shiftright(F.col("odd_before") + split_row_number - 1, 1))
        .groupBy("pair")
        .agg(*named(record=F.min("line"), last=F.max("line")))
    )
    line_map = stage(
        spans_df.select("record", F.explode(F.sequence("record", "last")).alias("line"))
    )

    tagged_df = join_lookups(
        lines_df.select("line", "text"),
        Lookup(line_map.rows, "line"),
        spread_by=["line"],
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))["text"]
    merged_df = (
        tagged_df.filter("record IS NOT NULL")
        .groupBy("record")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return tagged_df.filter("record IS NULL").drop("record").union(merged_df)
