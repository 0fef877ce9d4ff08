"""Binning schemes and histograms.

Each scheme's ``assign`` adds ``<name>``, ``<name>_lo`` and ``<name>_hi`` and drops rows that fall outside all bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Protocol

from pyspark.sql import DataFrame

from candleodds.functions import buckets
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    array_of,
    literal,
    project,
)
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import materialize_for_reuse


class Bins(Protocol):
    def assign(self, df: DataFrame, value: str, name: str = "bin") -> DataFrame: ...


def inclusive_range(first: float, last: float, step: float) -> tuple[float, ...]:
    """Return ``first`` to ``last`` inclusive, using decimal arithmetic to avoid accumulating floating-point error."""
    start, stop, stride = (Decimal(str(number)) for number in (first, last, step))
    return tuple(
        type(step)(start + index * stride)
        for index in range(int((stop - start) / stride) + 1)
    )


@dataclass(frozen=True)
class EdgeBins:
    """Bins between fixed ascending edges, each inclusive on its ``closed`` side."""

    edges: Sequence[float]
    closed: str = "right"

    def assign(self, df: DataFrame, value: str, name: str = "bin") -> DataFrame:
        low, *inner_edges, high = map(literal, self.edges)
        lower_op, upper_op = (">", "<=") if self.closed == "right" else (">=", "<")
        in_range = df.filter(f"{value} {lower_op} {low} AND {value} {upper_op} {high}")
        binned = add_columns(
            in_range, **{name: buckets.bin_index(value, inner_edges, self.closed)}
        )
        edges = array_of(self.edges)
        return add_columns(
            binned,
            **{f"{name}_lo": f"{edges}[{name}]", f"{name}_hi": f"{edges}[{name} + 1]"},
        )


@dataclass(frozen=True)
class FixedWidthBins:
    """Left-closed bins for an integer value, with edges at multiples of ``width``."""

    width: int

    def assign(self, df: DataFrame, value: str, name: str = "bin") -> DataFrame:
        low = buckets.floor_to(value, self.width)
        columns = {
            name: f"int({low} DIV {self.width})",
            f"{name}_lo": low,
            f"{name}_hi": f"{low} + {self.width}",
        }
        return add_columns(df.filter(f"{value} IS NOT NULL"), **columns)


@dataclass(frozen=True)
class AnchoredBins:
    """Right-closed bins of a fixed ``width`` that extend indefinitely in both directions, so no row is dropped.

    Bin 0 starts at the row's ``origin``, or at ``default`` if that is null or infinite. Edges are rounded
    to 9 decimal places. The bin is null if the value is null or its bin index would overflow an int.
    """

    width: float
    origin: str
    default: float

    def assign(self, df: DataFrame, value: str, name: str = "bin") -> DataFrame:
        origin = f"IF(abs({self.origin}) < double('inf'), {self.origin}, {literal(self.default)})"

        def build_edge_expr(index: str) -> str:
            return f"round({origin} + {index} * {literal(self.width)}, 9)"

        # Divide only to find the nearest edge, then compare against it so values exactly on an edge bin correctly.
        nearest_index = f"rint(({value} - {origin}) / {literal(self.width)})"
        binned = add_columns(
            df,
            **{
                name: f"try_cast({nearest_index} - int({value} <= {build_edge_expr(nearest_index)}) AS int)"
            },
        )
        return add_columns(
            binned,
            **{
                f"{name}_lo": build_edge_expr(name),
                f"{name}_hi": build_edge_expr(f"({name} + 1L)"),
            },
        )


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width bins between the minimum and maximum value of each ``per`` group.

    The outer bins include both extremes. A constant group's range is widened by ``pad`` on each side; without
    padding, all its rows fall in bin 0. The range is returned in ``range_lo`` and ``range_hi``.
    """

    count: int
    per: Sequence[str] = ()
    closed: str = "right"
    pad: float = 0.0

    def assign(self, df: DataFrame, value: str, name: str = "bin") -> DataFrame:
        non_null = add_columns(
            df.filter(f"{value} IS NOT NULL"), _scale=f"struct({', '.join(self.per)})"
        )
        padding = f"IF(min({value}) = max({value}), {literal(self.pad)}, 0)"
        range_agg = {
            "_range": f"struct(min({value}) - {padding} AS lo, max({value}) + {padding} AS hi)"
        }
        if self.per:
            with_range = join_by_key(
                non_null,
                materialize_for_reuse(aggregate(non_null, ["_scale"], **range_agg)),
                ["_scale"],
                value,
            )
        else:
            with_range = non_null.withColumn(
                "_range", aggregate(non_null, [], **range_agg).scalar()
            )
        with_range = project(
            with_range, *df.columns, range_lo="_range.lo", range_hi="_range.hi"
        )
        lower_op = ">" if self.closed == "right" else ">="
        binned = buckets.add_bin_index_by_bisection(
            with_range,
            name,
            self.count - 1,
            lambda index: f"range_lo < range_hi AND {value} {lower_op} {self._edge(index)}",
        )
        return self.with_bounds(binned, name)

    def with_bounds(self, df: DataFrame, name: str = "bin") -> DataFrame:
        """Add the lower and upper edges for the bin index in column ``name``."""
        return add_columns(
            df,
            **{
                f"{name}_lo": self._edge(name),
                f"{name}_hi": self._edge(f"({name} + 1)"),
            },
        )

    def _edge(self, index: str) -> str:
        return f"IF({index} = {self.count}, range_hi, range_lo + {index} * ((range_hi - range_lo) / {self.count}))"


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bins: EqualWidthBins,
    keep_empty: bool = False,
) -> DataFrame:
    """Count rows (``n``) per group and bin. Groups with the same ``bins.per`` values share bin edges."""
    group_columns = [*keys, "range_lo", "range_hi"]
    counts = aggregate(bins.assign(df, value), [*group_columns, "bin"], n="count(*)")
    if keep_empty:
        counts_by_bin = aggregate(
            counts,
            group_columns,
            counts="map_from_entries(collect_list(struct(bin, n)))",
        )
        all_bins = counts_by_bin.selectExpr(
            "*", f"explode(sequence(0, {bins.count - 1})) AS bin"
        )
        counts = add_columns(all_bins, n="coalesce(try_element_at(counts, bin), 0)")
    return bins.with_bounds(counts).selectExpr(*keys, "bin", "bin_lo", "bin_hi", "n")
