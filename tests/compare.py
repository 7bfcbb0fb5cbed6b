"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from courtstar.sources.inputs import INPUT_SCHEMAS

# Datasets on which every query is checked against its reference SQL, mapped to session fixtures.
DATASETS = {
    "sample_dir": "spark",
    "awkward_dir": "spark_as_if_large",
    "empty_dir": "spark",
}

Result = DataFrame | pa.Table | Iterable[Sequence]


def to_sorted_rows(result: Result) -> list[tuple]:
    """Return the rows as tuples, in a sort order that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=lambda row: list(map(_sort_key, row)))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return 1, value


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return left == pytest.approx(right, rel=1e-9, nan_ok=True)
    return left == right


def assert_same_rows(actual: Result, expected: Result) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = row == expected_row or all(
            _is_close(*pair) for pair in zip(row, expected_row, strict=True)
        )
        assert is_equal, f"\nfound  {row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(statement: str, data_dir: str, *extra_tables: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*INPUT_SCHEMAS, *extra_tables):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_equals_sql(result: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of the SQL statement."""
    expected = run_sql(statement, data_dir)
    assert [(c.name, c.type) for c in result.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(result, expected)


@contextmanager
def started_queries(
    request: pytest.FixtureRequest, queries: Mapping[str, Callable[..., DataFrame]]
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Submit the queries for the module's selected tests and yield futures by ``(name, dataset)``.

    Planning dominates query time on small tables, so running queries concurrently saves minutes.
    """

    def run_query(name, spark, data_dir):
        return queries[name](spark, data_dir).toArrow()

    def submit_query(name, dataset):
        inputs = map(request.getfixturevalue, [DATASETS[dataset], dataset])
        return (name, dataset), pool.submit(run_query, name, *inputs)

    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield dict(
            submit_query(**test.callspec.params)
            for test in request.session.items
            if test.module is request.module
            and request.fixturename in test.fixturenames
        )
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def shuffled_columns(rows: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(rows._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
