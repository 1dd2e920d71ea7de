"""Compare a DataFrame with the result of DuckDB SQL over the same catalog tables."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(folder: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def plain(value: object) -> object:
    """A hashable form of a value that is the same for both engines."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, list):
        return tuple(map(plain, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return value


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(plain, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def to_multiset(result: DataFrame | pa.Table | list) -> Counter:
    """The rows in no order, with repeats counted."""
    return Counter(result if isinstance(result, list) else to_tuples(result))


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    assert table.column_names == expected.column_names, (
        table.column_names,
        expected.column_names,
    )
    found = to_multiset(table)
    wanted = to_multiset(expected)
    extra, missing = found - wanted, wanted - found
    assert (
        not extra and not missing
    ), f"{extra.total()} extra rows, such as {list(extra)[:3]}; {missing.total()} missing, such as {list(missing)[:3]}"
