"""Compute expected results with DuckDB SQL or reference formulas, and compare results ignoring row order."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from candleodds import queries
from candleodds.sources.schemas import INPUT_TABLES


def run_selected_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[tuple, Future]:
    """Run ``check`` with the parameters of each selected test that uses the calling fixture.

    Checks run concurrently because a single check does not saturate the machine. The returned futures
    are keyed by the tuple of parameter values, ordered alphabetically by parameter name.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            tuple(case[name] for name in sorted(case)): pool.submit(check, **case)
            for case in cases
        }


def run_reference_query(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(queries.load_sql(query_name)))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return "list" if pa.types.is_list(data_type) else str(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a tolerance to allow for summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, data_type in actual_schema:
        actual_column, expected_column = actual[name], expected[name].cast(
            actual[name].type
        )
        if data_type == "double":
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                atol=2e-9,
                err_msg=name,
            )
        elif not actual_column.equals(expected_column):
            mismatch_index = next(
                i
                for i in range(len(actual_column))
                if actual_column[i] != expected_column[i]
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def reference_logistic_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features, c=1.0
) -> np.ndarray:
    """Fit an L2-regularized logistic regression in memory and return predicted probabilities for ``test_df``."""
    train_features = train_df[list(features)]

    def build_design_matrix(df):
        scaled = (df[list(features)] - train_features.mean()) / train_features.std(
            ddof=0
        ).replace(0, 1)
        return np.column_stack([np.ones(len(df)), scaled])

    x = build_design_matrix(train_df)
    weights = np.zeros(len(features) + 1)
    ridge = np.diag([0] + [1] * len(features))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = c * x.T @ (p - train_df.resolved_yes) + ridge @ weights
        weights -= np.linalg.solve(c * (x.T * (p * (1 - p))) @ x + ridge, gradient)
    return 1 / (1 + np.exp(-build_design_matrix(test_df) @ weights))


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    num_positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )
