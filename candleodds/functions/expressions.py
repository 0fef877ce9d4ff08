"""Helpers for writing DataFrame transformations with SQL expression strings."""

from __future__ import annotations

import math
from collections.abc import Callable, Container, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def literal(value: str | bool | int | float | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + "".join(
                f"\\u{ord(char):04x}" if char in "'\\$" else char for char in value
            )
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value).lower()


def array_of(values: Iterable[str | bool | int | float | None]) -> str:
    """Build an array of literals."""
    return f"array({', '.join(map(literal, values))})"


def struct_of(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with AND. The predicate is true if there are no conditions."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that checks that all ``columns`` are non-null."""
    return all_of(f"{column} IS NOT NULL" for column in columns)


def first_by(value: str, order: Sequence[str]) -> str:
    """Build an aggregate that returns the first non-null ``value``, sorted by ``order``."""
    return (
        f"min_by({value}, IF(({value}) IS NOT NULL, struct({', '.join(order)}), NULL))"
    )


def last_by(value: str, order: Sequence[str]) -> str:
    """Build an aggregate that returns the last non-null ``value``, sorted by ``order``."""
    return (
        f"max_by({value}, IF(({value}) IS NOT NULL, struct({', '.join(order)}), NULL))"
    )


def project(df: DataFrame, /, *kept: str, **named_exprs: str) -> DataFrame:
    """Select the ``kept`` expressions, followed by ``named_exprs`` aliased to their keyword names."""
    return df.selectExpr(
        *kept, *(f"{sql} AS {name}" for name, sql in named_exprs.items())
    )


def select_existing_columns(df: DataFrame, names: Container[str]) -> DataFrame:
    """Select the columns of ``df`` that appear in ``names``."""
    return df.selectExpr(*(column for column in df.columns if column in names))


def add_columns(df: DataFrame, /, **named_exprs: str) -> DataFrame:
    """Add or replace columns. All expressions are resolved against the input DataFrame."""
    columns = {name: f"`{name}`" for name in df.columns} | named_exprs
    return df.selectExpr(
        *(
            f"{sql} AS {name}" if name in named_exprs else sql
            for name, sql in columns.items()
        )
    )


def add_column_without_inlining(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add an expensive column while preventing Spark from inlining its expression into downstream filters."""
    return df.selectExpr("*", f"explode(array({sql})) AS {name}")


def aggregate(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def aggregate_rows(
    df: DataFrame, keys: Sequence[str], row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Group by ``keys`` and emit one row of aggregates per group for each entry in ``row_specs``, in one pass."""
    structs_sql = ", ".join(struct_of(**spec) for spec in row_specs)
    return aggregate(df, keys, _rows=f"array({structs_sql})").selectExpr(
        *keys, "inline(_rows)"
    )


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def apply_in_arrow(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. Each group must fit in memory.

    Spark accepts only functions with type hints, so ``func`` is wrapped to support any callable.
    """

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)
