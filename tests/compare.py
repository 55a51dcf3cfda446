"""Helpers for comparing job output with reference SQL run in DuckDB."""

import math
from collections import defaultdict

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from milkrun.schemas import SCHEMAS

# These columns are products rounded for display. On a rounding tie, floating-point summation
# order determines the last digit.
ROUNDING_TOLERANCES = {
    "custo_total_frete_rs": 0.01,
    "taxa_ocupacao_pct": 0.01,
    "custo_por_litro_rs": 0.0001,
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each source table registered as a view."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir, sql: str, **results: DataFrame) -> pa.Table:
    """Run SQL against the source tables and any Spark `results`, registered by keyword name."""
    with connect(data_dir) as connection:
        for name, result in results.items():
            connection.register(name, result.toArrow())
        return connection.sql(sql).to_arrow_table()


def _group_doubles_by_exact_columns(
    table: pa.Table, double_columns: list[str]
) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in table.to_pylist():
        measures = tuple(row.pop(name) for name in double_columns)
        groups[tuple(row.values())].append(measures)
    for rows in groups.values():
        rows.sort(
            key=lambda row: [math.inf if v is None else float(f"{v:.9g}") for v in row]
        )
    return groups


def _is_close(column: str, found: float | None, expected: float | None) -> bool:
    if found is None or expected is None:
        return found is expected
    tolerance = 1.0001 * ROUNDING_TOLERANCES.get(column, 1e-9)
    return math.isclose(found, expected, rel_tol=1e-9, abs_tol=tolerance)


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing floating-point error."""
    schemas = [
        [(field.name, str(field.type)) for field in t.schema] for t in (found, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    double_columns = [name for name, dtype in schemas[0] if dtype == "double"]
    found_groups, expected_groups = (
        _group_doubles_by_exact_columns(table, double_columns)
        for table in (found, expected)
    )
    for key in found_groups.keys() | expected_groups.keys():
        message = (
            f"{key}: found {found_groups[key][:3]}, expected {expected_groups[key][:3]}"
        )
        assert len(found_groups[key]) == len(expected_groups[key]), message
        for found_row, expected_row in zip(
            found_groups[key], expected_groups[key], strict=True
        ):
            assert all(map(_is_close, double_columns, found_row, expected_row)), message
