"""Lossless reading and writing of CSV files with a header.

Leading and trailing whitespace, quotes, commas and line breaks are preserved. An empty field is
null and ``""`` is an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from courtstar.operators.numbering import add_row_numbers
from courtstar.schemas import STRING, struct
from courtstar.sources.csv_records import read_records
from courtstar.sources.inputs import create_literal_df

LINE_NO = "line_no"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads any value equal to nullValue as null. By default that includes quoted empty
# strings, so the reader uses a sentinel that does not occur in any file.
_NULL_MARKER = "\x00null\x00"


def write_csv(rows: DataFrame, folder: str, mode: str = "error") -> None:
    """Write one CSV file with a header per partition. By default, ``folder`` must not exist."""
    rows.write.options(**_CSV_OPTIONS).csv(folder, mode=mode)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or folder with an explicit schema. A malformed value fails the job.

    Columns are matched by header name, regardless of order and case, and extra columns are
    ignored. If the schema has a ``line_no`` and the file does not, rows are numbered in file order.

    Large files are split across tasks. Pass ``multiline=False`` for files that have no line
    breaks inside values but may have unbalanced quotes in unquoted values.
    """
    records = read_records(spark, path, multiline=multiline)
    header = [name.lower() for name in records.names]
    fields = {field.name.lower(): field for field in schema}
    missing = [name for name in fields if name not in header]
    if missing not in ([], [LINE_NO]):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    int_fields = [
        f
        for f in schema
        if isinstance(f.dataType, IntegralType) and f.name not in missing
    ]
    read_fields = fields | {
        f.name.lower(): StructField(f.name, STRING) for f in int_fields
    }
    unused_fields = (StructField(f"_unused_{i}", STRING) for i in range(len(header)))
    read_schema = StructType(
        [read_fields.get(name) or next(unused_fields) for name in header]
    )
    options = {**_CSV_OPTIONS, "nullValue": _NULL_MARKER, "mode": "FAILFAST"}
    parsed = F.from_csv(
        "text", read_schema.toDDL(), {k: str(v) for k, v in options.items()}
    )

    records_df = (
        add_row_numbers(records.rows, LINE_NO, ["line"]) if missing else records.rows
    )
    # The generator blocks predicate pushdown, which would parse headers and partial records.
    return (
        records_df.select(*missing, F.inline(F.array(parsed)))
        .withColumns({field.name: _parse_integer(field) for field in int_fields})
        .select(*schema.names)
    )


def read_csv_inferred(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read a CSV file with an inferred schema for exploration. Inference takes an extra pass."""
    records = read_records(spark, path, multiline=multiline)
    header_df = create_literal_df(spark, [[records.header]], struct(text=STRING))
    text_df = header_df.union(records.rows.select("text"))
    # Only the JVM reader accepts a Dataset[String]; PySpark's would route the data through Python.
    dataset = getattr(text_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(**_CSV_OPTIONS, inferSchema=True)
    return DataFrame(reader._jreader.csv(dataset), spark)


def _parse_integer(field: StructField) -> Column:
    """Parse ``126`` or ``126.0`` as an integer; pandas writes the latter if a column has nulls."""
    text = F.col(field.name)
    digits = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(
        text
    )
    error_message = F.concat(F.lit(f"{field.name} must be a whole number, not "), text)
    parsed = F.coalesce(digits.try_cast(field.dataType), F.raise_error(error_message))
    return F.when(text != "", parsed)
