"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pillarcard.schema import CELL_HEADERS, SOURCE_ROW_KEY

TABLES = (
    "measurements",
    "resent_measurements",
    "acronym_owners",
    "owner_edits",
    "team_ratings",
    "pillar_config",
    "weight_drafts",
    "run_requests",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Load the Parquet tables in `folder` into an in-memory DuckDB database and return the connection."""
    conn = duckdb.connect()
    for name in TABLES:
        if (path := Path(folder, f"{name}.parquet")).exists():
            conn.register("loaded", pq.read_table(path))
            conn.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
    return conn


def insert_measurements(conn: duckdb.DuckDBPyConnection, rows: list[tuple]) -> None:
    """Insert measurement rows, each consisting of a source path, a row number and nine cell values."""
    columns = [*SOURCE_ROW_KEY, *CELL_HEADERS]
    conn.register(
        "loaded",
        pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows]),
    )
    conn.execute("INSERT INTO measurements BY NAME SELECT * FROM loaded")


def to_tuples(result: DataFrame | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        return list(
            zip(
                *(column.to_pylist() for column in result.toArrow().columns),
                strict=True,
            )
        )
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    left, right = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right, strict=False):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(left) == len(right), (
        len(left),
        len(right),
        left[len(right) :][:3],
        right[len(left) :][:3],
    )


def assert_matches_sql(
    actual: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    cursor = conn.execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert actual.dtypes == expected_dtypes, (actual.dtypes, expected_dtypes)
    assert_same_rows(actual, cursor.fetchall())


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    return non_numeric, [
        _round_for_sorting(value) for value in row if isinstance(value, (int, float))
    ]


def _round_for_sorting(value: float) -> float:
    # The offset moves values with few decimal places away from rounding boundaries.
    return round(value + 1e-7 / 3, 5)
