"""Helpers for order-insensitive result comparison and running the library's SQL on DuckDB."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kerbside.sqltext import sql_text
from tests.support.tables import SCHEMAS


def run_sql(query_name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            table
        )
    return connection.sql(sql_text(query_name))


def sql_rows(query_name: str, data_dir: str) -> list[dict]:
    result = run_sql(query_name, data_dir)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)],
        repr(row),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(left, right), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows are not {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_sql(query_name, data_dir)
    assert (
        actual.columns == expected.columns
    ), f"{actual.columns} are not {expected.columns}"
    assert_rows(actual, expected.fetchall())


def group_values(
    rows: Iterable[dict], keys: Iterable[str], value_col: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row[value_col])
    return dict(groups)


def round_half_up(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
    )
