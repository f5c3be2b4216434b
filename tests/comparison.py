"""Assertions that compare Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spendloom.schema import INPUT_SCHEMAS

# Sums of cents and rounded columns must match exactly. Other floats are compared to nine significant digits.
EXACT_COLUMNS = frozenset("""
    cost total_cost running_total_cost prev_month_cost mom_pct_change pct_of_quarter_spend avg_cost mean_cost
    total_daily_spend total failed_cost repeated_cost expected_cost planned_cost actual_cost variance
    annual_plan event_cost baseline_cost month_to_date daily_cost cost_7d cost_30d prev_cost cost_change
    new_cost retired_cost increase decrease weekend_cost anomaly_cost overprovisioned_cost recent_cost
    idle_cost month_cost late_cost view_cost table_cost prior_year_cost old_total_cost new_total_cost
    direct_cost allocated_cost charged_cost restated_cost daily_commitment covered_cost
    """.split())

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, *, ordered: bool = False
) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows(result, expected.fetchall(), ordered=ordered)


def assert_rows(
    result: DataFrame, expected: Iterable[Sequence], *, ordered: bool = False
) -> None:
    """Assert that the result matches the expected rows, ignoring order unless ``ordered`` is set."""
    actual_rows = [tuple(row) for row in result.collect()]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    exact = [name in EXACT_COLUMNS for name in result.columns]
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert len(row) == len(expected_row) and all(
                map(_values_match, row, expected_row, exact)
            ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _values_match(found, wanted, exact: bool) -> bool:
    if exact or not isinstance(found, float) or wanted is None:
        return found == wanted
    return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)


def _sort_key(row: tuple) -> list:
    """Return a nulls-first sort key, rounding doubles so floating-point noise does not affect the order."""
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 5) if isinstance(value, float) else value)
        )
        for value in row
    ]
