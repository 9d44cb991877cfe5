"""Helpers for comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.sources.tables import INPUT_SCHEMAS

TABLES = [name for name in INPUT_SCHEMAS if name != "change_messages"]
_PARALLEL_QUERIES = 6


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query that can reference the input tables and any SQL specification."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(catalog.prepend_dependency_ctes(sql)).to_arrow_table()


def fetch_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return rows(run_duckdb_query(data_dir, sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as sorted tuples, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        ),
        strict=True,
    )
    return sorted(normalized_rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_meets_specification(
    result: DataFrame | pa.Table, spec_name: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb_query(data_dir, f"SELECT * FROM {spec_name}")
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def evaluate_expression(
    spark: SparkSession, expression: str, texts: Sequence[str | None]
) -> list:
    """Evaluate the SQL ``expression`` for each value in ``texts``, exposed as the ``text`` column."""
    table = pa.table({"place": range(len(texts)), "text": pa.array(texts, pa.string())})
    return [
        value
        for _, value in rows(
            spark.createDataFrame(table).selectExpr("place", f"{expression} AS value")
        )
    ]


def run_in_parallel[Key](
    func: Callable[[Key], object], keys: Iterable[Key]
) -> dict[Key, Future]:
    """Run ``func`` per key and return the completed futures. Small Spark jobs mostly wait, so they parallelize well."""
    with ThreadPoolExecutor(_PARALLEL_QUERIES) as pool:
        return {key: pool.submit(func, key) for key in keys}


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, round(value, 6))
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
