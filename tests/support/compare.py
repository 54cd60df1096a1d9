"""Helpers for comparing results regardless of row order and inspecting query plans."""

from __future__ import annotations

import math
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from visionframe.sources.tables import SCHEMAS, get_table_path


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(tables_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not _values_equal(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows passing through shuffle or broadcast exchanges that include the column."""

    def count_rows(node: Any) -> int:
        name = node.nodeName()
        metrics = {
            "Exchange": "shuffleRecordsWritten",
            "BroadcastExchange": "numOutputRows",
        }
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_rows(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        exchanges_column = name in metrics and column in list(
            node.schema().fieldNames()
        )
        child_count = sum(
            count_rows(node.children().apply(index))
            for index in range(node.children().size())
        )
        return child_count + (
            node.metrics().apply(metrics[name]).value() if exchanges_column else 0
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())


def _sort_key(value: Any) -> tuple:
    if isinstance(value, list):
        return 3, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    return (0,) if value is None else (2, value)


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
