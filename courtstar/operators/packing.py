"""Bit-packing of small integer columns into a few bigints to reduce shuffle size.

A shuffled row uses eight bytes per column regardless of the value. Packing gives each column only
the bits that its observed range needs. It is lossless and preserves nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named

# Leave the sign bit clear so that packed words preserve the sort order of their columns.
_WORD_BITS = 63
_PACKABLE_TYPES = ("tinyint", "smallint", "int", "bigint", "date")


def _to_bigint(name: str, dtype: str) -> Column:
    return (F.unix_date(name) if dtype == "date" else F.col(name)).cast("bigint")


@dataclass(frozen=True)
class _BitField:
    """A column encoded in ``bits`` bits: 0 for null, otherwise ``value - lowest + 1``."""

    name: str
    kind: str
    lowest: int
    bits: int

    def appended_to(self, word: Column) -> Column:
        encoded = F.coalesce(
            _to_bigint(self.name, self.kind) - self.lowest + 1, F.lit(0)
        )
        return F.shiftleft(word, self.bits).bitwiseOR(encoded)

    def read(self, word: str, shift: int) -> Column:
        encoded = F.shiftright(word, shift).bitwiseAND(2**self.bits - 1)
        decoded = F.when(encoded > 0, encoded - 1 + self.lowest)
        if self.kind == "date":
            return F.date_from_unix_date(decoded.cast("int"))
        return decoded.cast(self.kind)


@dataclass(frozen=True)
class BitPacking:
    """A bit-packing layout. Its ``columns`` replace the originals and sort and group the same."""

    columns: Sequence[str]
    words: Mapping[str, Sequence[_BitField]]

    @classmethod
    def of(cls, df: DataFrame, input_cols: Sequence[str]) -> BitPacking:
        """Build a layout from the min and max of each input column, computed in one pass.

        Unsupported types, such as strings, and columns that need a full word are left unpacked.
        The layout is only valid for ``df``, whose rows must not change between actions.
        """
        dtypes = {
            name: dtype
            for name, dtype in df.dtypes
            if name in input_cols and dtype in _PACKABLE_TYPES
        }
        bigint_cols = {name: _to_bigint(name, dtype) for name, dtype in dtypes.items()}
        min_max = {
            name: F.array(F.min(col), F.max(col)) for name, col in bigint_cols.items()
        }
        ranges = df.select(*named(**min_max)).first().asDict() if bigint_cols else {}

        columns, words, free_bits = [], {}, 0
        for name in input_cols:
            min_value, max_value = (
                value or 0 for value in ranges.get(name, (0, 2**_WORD_BITS))
            )
            bits = (max_value - min_value + 1).bit_length()
            if bits > _WORD_BITS:
                columns.append(name)
                free_bits = 0
                continue
            if bits > free_bits:
                columns.append(f"_packed_{name}")
                free_bits = _WORD_BITS
            words.setdefault(columns[-1], []).append(
                _BitField(name, dtypes[name], min_value, bits)
            )
            free_bits -= bits
        return cls(columns, words)

    def pack(self, df: DataFrame) -> DataFrame:
        empty_word = F.lit(0).cast("bigint")
        words = {
            name: reduce(
                lambda word, field: field.appended_to(word), fields, empty_word
            )
            for name, fields in self.words.items()
        }
        source_cols = (field.name for fields in self.words.values() for field in fields)
        return df.withColumns(words).drop(*source_cols)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the packed columns, appending them after all other columns."""
        unpacked_cols = {
            field.name: field.read(word, sum(later.bits for later in fields[position:]))
            for word, fields in self.words.items()
            for position, field in enumerate(fields, start=1)
        }
        return df.withColumns(unpacked_cols).drop(*self.words)
