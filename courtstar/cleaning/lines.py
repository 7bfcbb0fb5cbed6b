"""Parsing, schema validation and type inference for raw CSV lines."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import first_label, label_at, matches_whole, named
from courtstar.functions.csv_lines import (
    ANY_FIELD_PATTERN,
    DECIMAL_PATTERN,
    NUMBER_PATTERN,
    CORRUPT_RECORD_FIELD,
    INTEGER_PATTERN,
    build_field_pattern,
    has_fields,
    parse_fields,
    split_fields,
)
from courtstar.operators.reshape import union_all
from courtstar.schemas import BIGINT, SOURCE_MATCH, DOUBLE, INT, STRING
from courtstar.sources.inputs import create_range_df

STATUSES = ("skipped", "ok", "bad_shape", "bad_value")

_FIELD_PATTERNS = {
    STRING: ANY_FIELD_PATTERN,
    INT: build_field_pattern(INTEGER_PATTERN),
    BIGINT: build_field_pattern(INTEGER_PATTERN),
    DOUBLE: build_field_pattern(NUMBER_PATTERN),
}


def _is_skipped(line: Column) -> Column:
    """Check whether the line is empty or a header."""
    return (line == "") | line.startswith(f"{SOURCE_MATCH.names[0]},")


def deduplicate_match_lines(lines: DataFrame) -> DataFrame:
    """Drop empty, header and duplicate lines. Redelivered lines are exact duplicates."""
    records = lines.filter(~_is_skipped(F.col("line_text")))
    return records.select("line_id", "file_name", "line_text").distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and the match columns, which are null unless it is ``ok``.

    Other statuses are ``skipped`` for empty and header lines, ``bad_shape`` for invalid quoting
    or a wrong field count, and ``bad_value`` if a numeric field is not a plain number of its
    declared type. ``line_text`` is retained only for lines that are not ``ok``.
    """
    line = F.col("line_text")
    field_patterns = [_FIELD_PATTERNS[column.dataType] for column in SOURCE_MATCH]
    match = F.when(has_fields(line, field_patterns), parse_fields(line, SOURCE_MATCH))
    status = first_label(
        {
            "skipped": _is_skipped(line),
            "ok": F.isnotnull("match") & ~_has_numeric_overflow("match"),
            "bad_value": has_fields(line, [ANY_FIELD_PATTERN] * len(field_patterns)),
        }
    ).otherwise("bad_shape")
    is_ok = F.col("status") == "ok"
    return (
        lines.withColumn("match", match)
        .withColumn("status", status)
        .withColumns(
            {"line_text": F.when(~is_ok, line), "match": F.when(is_ok, F.col("match"))}
        )
        .select(*lines.columns, "status", "match.*")
        .drop(CORRUPT_RECORD_FIELD)
    )


def _has_numeric_overflow(match_col: str) -> Column:
    """Check for overflow, which fails parsing for an integer and yields infinity for a double."""
    doubles = F.array(
        *(f"{match_col}.{c.name}" for c in SOURCE_MATCH if c.dataType == DOUBLE)
    )
    has_infinity = F.exists(doubles, lambda value: F.abs(value).eqNullSafe(math.inf))
    return F.isnotnull(f"{match_col}.{CORRUPT_RECORD_FIELD}") | has_infinity


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed match records from successfully parsed lines."""
    return parsed.filter("status = 'ok'").select("line_id", *SOURCE_MATCH.names)


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines to report to the supplier, with file name, text and status."""
    invalid_lines = parsed.filter("status IN ('bad_shape', 'bad_value')")
    return invalid_lines.select("line_id", "file_name", "line_text", "status")


def infer_types(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, with supporting counts.

    Only well-formed lines with one field for each of ``column_names`` are considered.
    """
    line = F.col("line_text")
    field = F.col("field")
    field_type = F.col("form")
    int_type = first_label(
        {dtype: F.isnotnull(field.try_cast(dtype)) for dtype in ("int", "bigint")}
    )
    field_type_expr = (
        F.when(matches_whole(field, INTEGER_PATTERN), int_type.otherwise("huge"))
        .when(matches_whole(field, DECIMAL_PATTERN), "decimal")
        .when(field != "", "text")
    )

    def count_fields(*field_types: str) -> Column:
        return F.sum(F.when(field_type.isin(*field_types), F.col("count")).otherwise(0))

    narrowest_type = first_label(
        {
            "string": (F.count(field_type) == 0) | (count_fields("text") > 0),
            "double": count_fields("decimal", "huge") > 0,
            "bigint": count_fields("bigint") > 0,
        }
    ).otherwise("int")
    # Most columns have low cardinality, so classify each distinct value once instead of per line.
    value_counts = (
        lines.filter(has_fields(line, [ANY_FIELD_PATTERN] * len(column_names)))
        .select(F.posexplode(split_fields(line)).alias("column_no", "field"))
        .groupBy("column_no", "field")
        .count()
        .withColumn("form", field_type_expr)
    )
    return (
        union_all(
            [
                value_counts,
                create_range_df(lines.sparkSession, "column_no", len(column_names)),
            ]
        )
        .groupBy("column_no")
        .agg(
            *named(
                position=F.col("column_no") + 1,
                column_name=label_at("column_no", column_names),
                filled_count=count_fields("int", "bigint", "huge", "decimal", "text"),
                whole_count=count_fields("int", "bigint", "huge"),
                decimal_count=count_fields("decimal"),
                inferred_type=narrowest_type,
            )
        )
        .drop("column_no")
    )
