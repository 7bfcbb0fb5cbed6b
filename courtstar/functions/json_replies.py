"""Extract strictly typed values from saved JSON API responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtstar.functions.columns import ColumnOrName

# The variant type required for each SQL type. There is no coercion: "12" and 12.0 are not integers.
_JSON_TYPES = {"int": "BIGINT", "string": "STRING"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_first_object(body: ColumnOrName) -> Column:
    """Return a JSON array's first element as a string if it is an object, otherwise null.

    Spark stops parsing after the first complete value. To detect trailing text, the body is
    wrapped in an outer array and followed by a sentinel that it cannot contain: its own hash.
    Duplicate keys are allowed at any level.
    """
    sentinel = F.sha2(body, 256)
    outer_array = _parse_json_array(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    )
    starts_with_object = F.regexp_like(body, F.lit(r"\A\s*\[\s*\{"))
    return F.when(
        starts_with_object & (F.get(outer_array, 1) == sentinel),
        F.get(_parse_json_array(body), 0),
    )


def extract_json_field(json_object: ColumnOrName, key: str, sql_type: str) -> Column:
    """Return the last top-level value for ``key``, or null if it is missing or of another type."""
    value = F.from_json(json_object, f"`{key}` variant")[key]
    has_expected_type = F.schema_of_variant(value) == _JSON_TYPES[sql_type]
    return F.when(has_expected_type, F.try_variant_get(value, "$", sql_type))


def _parse_json_array(json_array: ColumnOrName) -> Column:
    return F.from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS)
