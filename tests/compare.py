"""Helpers for comparing query results regardless of row order."""

import contextlib
import io
import math
from collections.abc import Iterable, Mapping, Sequence

import duckdb
from pyspark.sql import DataFrame

from jobtide.schemas import INPUT_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_rows(df: DataFrame, expected: Iterable[Sequence | Mapping]) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and floating-point rounding."""
    columns = df.columns
    expected_rows = _sort_rows(
        [row[column] for column in columns] if isinstance(row, Mapping) else row
        for row in expected
    )
    actual_rows = collect_sorted_rows(df)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against a dataset's input tables."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns, types and rows as the SQL result."""
    result = run_sql(data_dir, sql)
    expected_dtypes = [
        (name, _to_spark_type(str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, result.fetchall())


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TO_SPARK_TYPES.get(duckdb_type, duckdb_type)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is not None, f"{v:.6e}" if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
