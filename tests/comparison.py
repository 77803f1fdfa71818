"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import json
import math
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _in_order(
    rows: list[dict[str, Any]], json_columns: tuple[str, ...]
) -> list[dict[str, Any]]:
    for row in rows:
        row.update({column: json.loads(row[column]) for column in json_columns})
    return sorted(
        rows, key=lambda row: repr([v for v in row.values() if type(v) is not float])
    )


def assert_matches_sql(
    actual: DataFrame,
    sql: str,
    data_dir: str | Path,
    json_columns: tuple[str, ...] = (),
) -> int:
    """Assert that columns, types and rows match, ignoring row order, and return the row count.

    ``json_columns`` are compared as parsed JSON values.
    """
    expected = connect(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _in_order(actual.toArrow().to_pylist(), json_columns)
    expected_rows = _in_order(expected.to_pylist(), json_columns)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)
