"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from patronlens import plain_sql
from patronlens.sources.feeds import FEEDS
from patronlens.sources.readers import LANDING_TABLE, SEGMENT_TABLE


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in (*(feed.table for feed in FEEDS), LANDING_TABLE, SEGMENT_TABLE):
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def expected_rows(query_name: str, data_dir: str) -> list[dict]:
    return run_sql(plain_sql.build_query(query_name), data_dir).to_pylist()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_table(
        result.toArrow(), run_sql(plain_sql.build_query(query_name), data_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring order. Doubles are compared with a tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    double_columns = [
        name for name, dtype in _column_types(actual).items() if dtype == "double"
    ]
    sort_columns = [name for name in actual.column_names if name not in double_columns]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: repr([row[name] for name in sort_columns]),
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: "list" if pa.types.is_list(field.type) else str(field.type)
        for field in table.schema
    }


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
