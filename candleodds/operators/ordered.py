"""Skew-tolerant ordered operations on groups of any size: running sums, forward fills and as-of joins.

A standard window sorts each group in one task. Here, a skewed group is split into consecutive slices, the
window runs per slice, and a one-row summary of each slice is used to combine results across slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    first_by,
    last_by,
    project,
)
from candleodds.operators.skew import IS_HOT_KEY, SLICE_COLUMN, slice_hot_groups
from candleodds.sources.scratch import materialize_for_reuse, estimate_sort_partitions

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class Scan(NamedTuple):
    """A ``sum``, ``first`` or ``last`` over the non-null values in a window frame. Use the factory functions below."""

    function: str
    value: str
    frame: str

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the SQL window expression for this scan."""
        partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
        ignore_nulls = "" if self.function == "sum" else ", true"
        return f"{self.function}({self.value}{ignore_nulls}) OVER ({partition_clause}ORDER BY {', '.join(order)} {self.frame})"

    def summary(self, order: Sequence[str]) -> str:
        """Return the aggregate expression that summarizes one slice."""
        if self.function == "sum":
            return f"sum({self.value})"
        return (first_by if self.function == "first" else last_by)(self.value, order)

    def across_slices(self, summary_column: str) -> Scan:
        """Return the scan over slice summaries that computes each slice's carry-in value."""
        return Scan(
            self.function,
            summary_column,
            _UNBOUNDED_FRAME if self.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME,
        )

    def merge(self, local: str, carry_in: str) -> str:
        """Return an expression that combines the slice-local result with the slice's carry-in value."""
        if self.frame == _UNBOUNDED_FRAME:
            return f"coalesce({carry_in}, {local})"
        if self.function == "sum":
            return f"coalesce({carry_in} + {local}, {local}, {carry_in})"
        return f"coalesce({local}, {carry_in})"


def running_sum(value: str) -> Scan:
    """Sum ``value`` up to and including the current row."""
    return Scan("sum", value, _RUNNING_FRAME)


def running_count(condition: str = "true") -> Scan:
    """Count the rows matching ``condition`` up to and including the current row."""
    return running_sum(f"IF({condition}, 1, 0)")


def group_sum(value: str) -> Scan:
    """Sum ``value`` over the whole group."""
    return Scan("sum", value, _UNBOUNDED_FRAME)


def filled(value: str) -> Scan:
    """Forward-fill with the latest non-null value up to and including the current row."""
    return Scan("last", value, _RUNNING_FRAME)


def previous_non_null(value: str) -> Scan:
    """Select the latest non-null value before the current row."""
    return Scan("last", value, _PRECEDING_FRAME)


def group_first(value: str) -> Scan:
    """Select the group's first non-null value."""
    return Scan("first", value, _UNBOUNDED_FRAME)


def group_last(value: str) -> Scan:
    """Select the group's last non-null value."""
    return Scan("last", value, _UNBOUNDED_FRAME)


def with_scans(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **scans: Scan
) -> DataFrame:
    """Add a column for each of the named ``scans``, partitioned by ``keys`` and sorted by ``order`` ascending.

    The ``order`` columns must uniquely identify a row within its group. A large input is read more than
    once, so pass a table scan, or wrap anything more expensive in ``materialize_for_reuse``.
    """
    sliced = slice_hot_groups(df, keys, order)
    num_partitions = estimate_sort_partitions(df)
    if sliced is None:
        partitioned = (
            df.repartition(num_partitions, *keys) if num_partitions and keys else df
        )
        return add_columns(
            partitioned,
            **{name: scan.over(keys, order) for name, scan in scans.items()},
        )

    carry_in_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
    summaries = aggregate(
        sliced.filter(IS_HOT_KEY),
        [*keys, SLICE_COLUMN],
        **{name: scan.summary(order) for name, scan in carry_in_scans.items()},
    )
    carry_in_values = project(
        summaries,
        SLICE_COLUMN,
        **{
            name: scan.across_slices(name).over(keys, [SLICE_COLUMN])
            for name, scan in carry_in_scans.items()
        },
    )
    # Repartition explicitly, or input already bucketed by its keys would keep all slices of a group in one task.
    partitioned = (
        sliced.repartition(num_partitions, *keys, SLICE_COLUMN)
        if num_partitions
        else sliced.repartition(*keys, SLICE_COLUMN)
    )
    local_results = add_columns(
        partitioned,
        **{
            name: scan.over([*keys, SLICE_COLUMN], order)
            for name, scan in scans.items()
        },
    )
    merged = add_columns(
        local_results.join(broadcast(carry_in_values), SLICE_COLUMN, "left"),
        **{name: scan.merge(name, f"_carried_{name}") for name, scan in scans.items()},
    )
    return merged.selectExpr(*dict.fromkeys([*df.columns, *scans]))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    row_id: str = "0",
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same keys at or before its timestamp.

    ``right`` must have one row per key and timestamp. Unmatched rows get nulls. ``row_id`` breaks ties
    between left rows with the same key and timestamp, so they can also be distributed across slices.
    """
    value_columns = [column for column in right.columns if column not in keys]
    timeline = union_by_name(
        project(
            right,
            *keys,
            _at=right_time,
            _asks="false",
            _right=f"struct({', '.join(value_columns)})",
        ),
        project(
            left,
            *keys,
            _at=left_time,
            _asks="true",
            _id=row_id,
            _left=f"struct({', '.join(left.columns)})",
        ),
    )
    matched = with_scans(
        materialize_for_reuse(timeline),
        keys,
        ["_at", "_asks", "_id"],
        _right=filled("_right"),
    )
    return matched.filter("_asks").selectExpr("_left.*", "_right.*")


def split_into_overlapping_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_size: int,
    lookback: int,
) -> DataFrame:
    """Split each group into numbered blocks of ``block_size`` rows, each prefixed with the preceding ``lookback`` rows.

    Adds ``position`` (1-based within the group), ``block`` and ``borrowed`` (true for overlap rows). A trailing
    window can then run per block, regardless of group size. ``lookback`` must not exceed ``block_size``.
    """
    numbered = with_scans(df, keys, order, position=running_count())
    primary_block = f"(position - 1) DIV {block_size}"
    exploded = numbered.selectExpr(
        "*",
        f"explode(sequence({primary_block}, (position - 1 + {lookback}) DIV {block_size})) AS block",
    )
    return add_columns(exploded, borrowed=f"block != {primary_block}")
