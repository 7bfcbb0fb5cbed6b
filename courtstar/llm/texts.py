"""Shared operator helpers for reading text columns and adding result columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtstar.functions import named
from courtstar.llm.arrays import iter_weighted_slices
from courtstar.llm.workers import prepare_workers
from courtstar.session import input_bytes

# Approximate amount of text a Python worker processes at a time, which bounds its memory usage.
BLOCK_BYTES = 2 << 20

# Spark's minimum file split size. Small files also often consist of a single row group.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10

# Takes a block of values and returns one column per result field.
BlockFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def sanitize_text(column: str) -> Column:
    """Make text safe for Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to use all cores."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(docs)
    if not _MIN_BYTES_PER_TASK < size_bytes < parallelism * _MIN_SPLIT_BYTES:
        return docs
    return docs.repartition(min(parallelism, size_bytes // _MIN_BYTES_PER_TASK + 1))


def iter_blocks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``BLOCK_BYTES`` without splitting individual values."""
    for batch in batches:
        for block_slice in iter_weighted_slices(
            pc.binary_length(batch).to_numpy(), BLOCK_BYTES
        ):
            yield batch[block_slice]


def with_block_columns(
    docs: DataFrame, source: Column, schema_ddl: str, block_fn: BlockFunction
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing existing columns of the same name.

    ``block_fn`` is called on each block of ``source``, which must be a non-null string or binary
    column. No other column is sent to the Python workers.
    """
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(block_fn, iter_blocks(batches)):
            typed_columns = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, arrow_fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(typed_columns, fields=arrow_fields)

    temp_column = _generate_temp_column_name()
    annotated_df = docs.withColumn(
        temp_column, F.arrow_udf(process_batches, schema)(source)
    )
    return _unnest(annotated_df, temp_column, schema.names)


def unwrap_struct(
    rows: DataFrame, struct_column: str, **results: Column | str
) -> DataFrame:
    """Select the fields of ``struct_column`` and add ``results``, replacing same-named fields.

    Operators wrap the caller's columns in a single struct to avoid column name collisions.
    """
    temp_column = _generate_temp_column_name()
    combined_df = rows.select(
        f"{struct_column}.*", F.struct(*named(**results)).alias(temp_column)
    )
    return _unnest(combined_df, temp_column, results)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _generate_temp_column_name() -> str:
    return f"results_{uuid.uuid4().hex}"


def _unnest(rows: DataFrame, struct_column: str, fields: Iterable[str]) -> DataFrame:
    return rows.withColumns({name: F.col(struct_column)[name] for name in fields}).drop(
        struct_column
    )
