"""Helpers for comparing Spark results with the equivalent SQL run in DuckDB."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.sources.schemas import RAW_SCHEMAS


def run_sql(
    sql: str, input_dir: str | Path, tables: Iterable[str] = RAW_SCHEMAS
) -> pyarrow.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            path = Path(input_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def count_rows(table: pyarrow.Table) -> Counter:
    """Count the occurrences of each distinct row."""

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(map(to_hashable, value.values()))
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    return Counter(map(to_hashable, table.to_pylist()))


def assert_same_rows(result: DataFrame, expected: pyarrow.Table | DataFrame) -> None:
    """Assert that column names, types and values (including doubles) match exactly, ignoring row order."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_counts = count_rows(result.toArrow())
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {sorted(extra, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )
