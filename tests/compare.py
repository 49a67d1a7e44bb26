"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paxlake.catalog import prepend_shared_ctes


def run_sql(folder, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(folder, sql: str) -> list[tuple]:
    """Run a query that may reference the library's shared CTEs and return its sorted rows."""
    return collect_sorted_rows(run_sql(folder, prepend_shared_ctes(sql)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else sorted(expected, key=_sort_key)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, folder, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query."""
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_rows(actual, expected)


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the result has been collected."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
