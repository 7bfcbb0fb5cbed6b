"""Strict CSV parsing for lines stored in a column.

``from_csv`` silently repairs stray quotes and pads short lines, hiding malformed records that
should be quarantined. Lines are therefore validated against regexes first. All quantifiers are
possessive, so matching time is linear in the length of a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtstar.functions.text import matches_whole

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}\.[0-9]++"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?+"

CORRUPT_RECORD_FIELD = "unfit"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r'[^",]*+'
ANY_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_CONTENT_PATTERN})'


def build_field_pattern(content_pattern: str) -> str:
    """Build a regex for an optionally quoted field that is empty or matches ``content_pattern``."""
    return rf'(?:(?:{content_pattern})?+|"(?:{content_pattern})?+")'


def has_fields(line: Column, patterns: Sequence[str]) -> Column:
    """Check whether the line has exactly one matching field per pattern, in order."""
    return matches_whole(line, ",".join(patterns))


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields without enclosing quotes. Inner quotes stay doubled."""
    field_pattern = F.lit(
        rf'"?((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_CONTENT_PATTERN})"?,'
    )
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), field_pattern, 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def parse_fields(line: Column, schema: StructType) -> Column:
    """Parse a well-formed line into a struct.

    The extra ``CORRUPT_RECORD_FIELD`` is null if all values were converted successfully.
    """
    # Outside quotes, Spark's parser would stop at a line break and drop a byte order mark.
    quoted_line = F.concat(
        F.lit('"'), F.array_join(split_fields(line), '","'), F.lit('"')
    )
    safe_line = F.when(line.rlike(r"[\r\n\uFEFF]"), quoted_line).otherwise(line)
    options = {"escape": '"', "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    return F.from_csv(
        safe_line, f"{schema.toDDL()}, {CORRUPT_RECORD_FIELD} string", options
    )
