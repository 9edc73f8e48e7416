"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from coursepulse.definitions import expand_includes
from tests.building import FIXTURE_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in FIXTURE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(expand_includes(sql)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as naive UTC."""
    table = _to_naive_utc(result)
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats approximately."""
    actual = _to_naive_utc(actual)
    expected = _to_naive_utc(expected)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}; "
            f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"
        )


def _to_naive_utc(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows_match(left: tuple, right: tuple) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right)
    )
