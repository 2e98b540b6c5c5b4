"""Comparing query results with their statements in DuckDB's SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.expected_results import load_expected_sql, with_shared_ctes


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a complete statement with the tables of a data folder as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str | Path, query: str) -> list[tuple]:
    """The rows of a query that may use the shared table expressions."""
    return table_to_rows(run_sql(data_dir, with_shared_ctes(query)))


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: DataFrame, name: str, data_dir: str | Path) -> None:
    """The result has the columns, types and rows of the named query's SQL statement."""
    assert_same_table(result.toArrow(), run_sql(data_dir, load_expected_sql()[name]))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal in any order. Doubles may differ in their last digits only."""
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _row_sort_key(row: tuple) -> tuple:
    exact = repr([value for value in row if not isinstance(value, float)])
    return exact, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
