"""Helpers for building test input tables. All values in this module are synthetic."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtstar.schemas import BIGINT, DATE, DOUBLE, INT, STRING
from courtstar.sources.inputs import INPUT_SCHEMAS, create_literal_df

# Synthetic, deliberately malformed strings.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "  two  words ",
        "tab\t",
        "\xa0no-break",
        "éCOLE žUPA",
        "😀 ～",
        "～ 😀",
    ),
    *(
        'a "quoted", comma',
        "line\nbreak",
        "carriage\r\nreturn\r",
        "back\\slash\\",
        "#hash",
        '""',
    ),
    *(
        "NaN",
        "null",
        "D",
        "d",
        " F",
        "6-4 7-6(10) RET",
        "6-4\n",
        "٦-٤ 100-1 0-6",
        "7\n",
        "x" * 300,
    ),
]
EDGE_CASE_VALUES = {
    STRING: EDGE_CASE_STRINGS,
    INT: [0, -1, 2, 2**31 - 1, -(2**31), 2023_02_29, 2024_02_29, 202_01_01],
    BIGINT: [0, -5, 2**40, 2**63 - 1],
    DOUBLE: [
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        -1.5,
        185.7,
        2.0**31,
        2.0**31 - 0.5,
        1e-7,
    ],
    DATE: [datetime.date(1899, 12, 31), datetime.date(2024, 2, 29)],
}
# Synthetic field values to inject into raw CSV lines.
_EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        '"12"',
        "12.0",
        "-0",
        "007",
        "+1",
        " 1",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "٣",
        "1\n",
    ),
    *(
        "2147483648",
        "-2147483648",
        "9" * 19,
        "9" * 400,
        '"a,""b"""',
        'a"b',
        '"open',
        '"a"b',
        "a,b",
    ),
]
# Non-nullable columns per table, including every column of the cleaned matches file.
_REQUIRED_COLUMNS = {
    "db_country": ("name", "population", "region"),
    "db_tournament": ("name",),
    "db_player": ("name",),
    "db_player_stats": ("is_winner",),
    "processed_matches": INPUT_SCHEMAS["processed_matches"].names,
}
_SKEWED_TABLES = ("raw_matches", "processed_matches", "db_match", "db_player_stats")


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and rows."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write one Parquet file with the named input table's schema. Missing columns are null."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))
    pq.write_table(table, path, write_statistics=False)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``output_dir`` and return its path. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``data_dir`` to ``output_dir``, injecting edge-case values and skew.

    About a third of the match rows start as copies of a single row, each keeping its own key.
    """
    rng = random.Random(7)
    tables = {name: read_table(data_dir, name) for name in INPUT_SCHEMAS}
    for name, rows in tables.items():
        if name == "raw_match_lines":
            _corrupt_lines(rows, rng)
            continue
        key_column, *columns = INPUT_SCHEMAS[name]
        most_complete_row = dict(
            max(rows, key=lambda row: sum(value is not None for value in row.values()))
        )
        for row in rows:
            if name in _SKEWED_TABLES and rng.random() < 1 / 3:
                row.update(most_complete_row | {key_column.name: row[key_column.name]})
            for column in rng.sample(columns, rng.randrange(2 + len(columns) // 20)):
                nulls = (
                    [] if column.name in _REQUIRED_COLUMNS.get(name, ()) else [None] * 3
                )
                row[column.name] = rng.choice(EDGE_CASE_VALUES[column.dataType] + nulls)
    tables["tourney_places"] += rng.choices(tables["tourney_places"], k=300)
    return write_tables(output_dir, **tables)


def _corrupt_lines(lines: list[dict], rng: random.Random) -> None:
    """Corrupt CSV lines in place. Rows with the same ``line_id`` remain exact duplicates."""
    corrupted_by_id = {}
    for line in rng.sample(lines, len(lines) * 2 // 3):
        fields = line["line_text"].split(",")
        fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_CSV_FIELDS)
        corrupted_by_id[line["line_id"]] = ",".join(fields)
    for line in lines:
        line["line_text"] = corrupted_by_id.get(line["line_id"], line["line_text"])
    lines += [lines[1]] * (len(lines) // 2)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises when evaluated."""
    first_column = df.columns[0]
    return df.where(F.isnull(F.assert_true(F.hash(first_column) == 0, "made to fail")))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the mtime of each Parquet file under ``directory``, for detecting rewrites."""
    mtimes = {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}
    assert mtimes
    return mtimes


def read_rows_in_file_order(directory: Path) -> list[dict]:
    return [
        row
        for file in sorted(get_file_mtimes(directory))
        for row in pq.read_table(file).to_pylist()
    ]
