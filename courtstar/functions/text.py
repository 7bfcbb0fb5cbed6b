"""String expressions. Only U+0020 counts as a space; tabs and no-break spaces are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtstar.functions.columns import ColumnOrName


def conform(text: ColumnOrName) -> Column:
    """Normalize a name to the warehouse format by trimming it and capitalizing each word.

    Apply this to both sides when joining on a name, or "Trinidad and Tobago" will not match
    "Trinidad And Tobago". Initial letters use title case, which differs from upper case for a few
    characters: the digraph U+01C6 becomes U+01C5, as in a name, rather than U+01C4.
    """
    return F.initcap(F.trim(text))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase a name for case-insensitive comparison."""
    return F.lower(F.trim(text))


def matches_whole(text: ColumnOrName, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing line break."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))
