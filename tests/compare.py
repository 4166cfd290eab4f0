"""Compare a job's output with the result of its reference SQL query."""

from __future__ import annotations

import math
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from faregate.sources.inputs import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB statement with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, order, types and rows match, ignoring row order and floating-point error."""
    table = actual.toArrow()
    assert [(c.name, str(c.type)) for c in table.schema] == [
        (c.name, str(c.type)) for c in expected.schema
    ]
    assert table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(table), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sorted_table = table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_groups(
    df: DataFrame, label_column: str, member_column: str
) -> set[frozenset]:
    """Group members by label and return the groups without their labels."""
    pairs = collect_rows(df, label_column, member_column)
    return {
        frozenset(member for _, member in group)
        for _, group in groupby(pairs, key=lambda pair: pair[0])
    }
