"""SQL expressions for bucketing numeric values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from candleodds.functions.expressions import (
    add_columns,
    add_column_without_inlining,
    literal,
)


def floor_to(value: str, width: int) -> str:
    """Round an integer down to a multiple of ``width``."""
    return f"({value} - pmod({value}, {width}))"


def nearest_index(value: str, step_size: float) -> str:
    """Round ``value / step_size`` to the nearest integer, with ties to even."""
    return f"floor(rint({value} / {literal(step_size)}))"


def bin_index(
    value: str, inner_edges: Sequence[str], closed: str, start_index: int = 0
) -> str:
    """Return the bin index of a non-null ``value``, given the inner bin edges in ascending order.

    ``closed`` is the inclusive side of each bin (``left`` or ``right``). Uses binary search over the
    edges, because dividing by a bin width would misassign values that fall exactly on an edge.
    """
    if not inner_edges:
        return str(start_index)
    middle = len(inner_edges) // 2
    comparison_op = {"left": "<", "right": "<="}[closed]
    lower = bin_index(value, inner_edges[:middle], closed, start_index)
    upper = bin_index(
        value, inner_edges[middle + 1 :], closed, start_index + middle + 1
    )
    return f"CASE WHEN {value} {comparison_op} {inner_edges[middle]} THEN {lower} ELSE {upper} END"


def add_bin_index_by_bisection(
    df: DataFrame, name: str, num_edges: int, past_edge: Callable[[str], str]
) -> DataFrame:
    """Add a bin index column by binary search, for when there are too many edges for a single expression.

    The index is the number of ascending edges that the row's value is past. ``past_edge`` builds that
    SQL predicate from a 1-based edge index. Each iteration determines one bit of the result.
    """
    search_df = add_columns(df, _passed="0")
    for bit in reversed(range(num_edges.bit_length())):
        edge = f"(_passed + {2**bit})"
        search_df = add_columns(
            search_df,
            _passed=f"IF({edge} <= {num_edges} AND {past_edge(edge)}, {edge}, _passed)",
        )
    return add_column_without_inlining(search_df, name, "_passed").drop("_passed")
