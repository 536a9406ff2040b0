"""Helpers for comparing Spark results with DuckDB and pure Python reference results."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "flight_reports",
    "flight_messages",
    "api_snapshots",
    "flight_csv_lines",
    "airports",
    "airport_csv_lines",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, normalizing timestamps to UTC."""
    columns = (column.to_pylist() for column in table.columns)
    return [tuple(map(_to_utc, row)) for row in zip(*columns)]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the DuckDB query's columns, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))
    return actual.num_rows


def physical_plan(rows: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def most_rows_in_a_step(rows: DataFrame) -> int:
    """Execute ``rows`` and return the largest output row count of any plan node. AQE must be disabled."""
    rows.collect()
    nodes = [rows._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
    return max_rows


def great_circle_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Compute the haversine distance in km between two (lat, lon) pairs in pure Python."""
    delta_lat = math.radians(end[0] - start[0])
    delta_lon = math.radians(end[1] - start[1])
    cos_lat_product = math.cos(math.radians(start[0])) * math.cos(math.radians(end[0]))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(1, haversine)))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_utc(value):
    return (
        value.astimezone(datetime.UTC)
        if isinstance(value, datetime.datetime)
        else value
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
