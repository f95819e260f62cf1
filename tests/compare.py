"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        pairs = {name: (actual_row[name], expected_row[name]) for name in actual_row}
        mismatches = {
            name: pair for name, pair in pairs.items() if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked fraud-legitimate pairs. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0])) + 1) / 2
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute average precision, using each fraud row's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )

    def sort_key(row: dict) -> list:
        values = (row[field.name] for field in sort_fields)
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
