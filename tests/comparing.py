"""Helpers for comparing tables, ignoring row order and floating-point rounding errors."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aquagrade.models.tree import TreeModel


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def _is_close(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return type(a) is type(b) and a == b


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _rows(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames, Arrow tables or iterables of tuples contain the same rows, in any order."""
    actual, expected = _rows(actual), _rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "the input gives this query nothing to show"
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def tree_to_rows(tree: TreeModel) -> list[tuple]:
    """Convert a fitted tree to the row format returned by `brute_force.fit_tree`."""
    return [
        (
            node_id,
            node.feature and node.feature.name,
            node.threshold,
            sum(node.class_counts),
            *node.probabilities,
        )
        for node_id, node in tree.nodes.items()
    ]
