"""Exact quantiles and summary statistics, computed without collecting a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from candleodds.functions.expressions import aggregate, literal, project
from candleodds.operators.ordered import with_scans, group_first, group_sum, running_sum
from candleodds.sources.scratch import materialize_for_reuse

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

WHISKER_IQR_MULTIPLIER = 1.5
_WHISKER_TOLERANCE = 1e-9

_MOMENTS = {
    "n": "coalesce(sum(copies), 0)",
    "mean_value": "try_divide(sum(value * copies), sum(copies))",
    "std_value": "IF(min(value) = max(value) AND sum(copies) > 1, 0, "
    "sqrt(try_divide(sum(copies * pow(value - try_divide(total, size), 2)), sum(copies) - 1)))",
    "min_value": "min(value)",
    "max_value": "max(value)",
}


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value: str, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the count (``copies``) and cumulative count (``reached``) of each distinct value per group."""
    value_counts = aggregate(
        project(df, *keys, value=f"double({value})", **sum_exprs),
        [*keys, "value"],
        copies="count(value)",
        **{name: f"sum({name})" for name in sum_exprs},
    )
    return with_scans(
        materialize_for_reuse(value_counts),
        keys,
        ["value"],
        reached=running_sum("copies"),
        size=group_sum("copies"),
        total=group_sum("value * copies"),
    )


def _quantile_rank_expr(quantile: float, count_expr: str) -> str:
    return f"({literal(quantile)} * ({count_expr} - 1))"


def _quantile_bound_exprs(quantile: float) -> tuple[str, str]:
    """Return two expressions whose non-null minimums are the quantile's lower and upper interpolation bounds."""
    rank = _quantile_rank_expr(quantile, "size")
    return (
        f"IF(reached > floor({rank}), value, NULL)",
        f"IF(reached > ceil({rank}), value, NULL)",
    )


def _interpolation_expr(
    quantile: float, lower: str, upper: str, count_expr: str
) -> str:
    rank = _quantile_rank_expr(quantile, count_expr)
    return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"


def _statistic_exprs(
    quantiles: Mapping[str, float], sum_exprs: Mapping[str, str]
) -> dict[str, str]:
    quantile_exprs = {
        name: _interpolation_expr(
            quantile,
            *(f"min({bound})" for bound in _quantile_bound_exprs(quantile)),
            "max(size)",
        )
        for name, quantile in quantiles.items()
    }
    return _MOMENTS | quantile_exprs | {name: f"sum({name})" for name in sum_exprs}


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] = QUARTILES,
    /,
    **sum_exprs: str,
) -> DataFrame:
    """Compute ``n``, ``mean_value``, sample ``std_value``, ``min_value``, ``max_value`` and ``quantiles`` per group.

    Nulls are not counted, but an all-null group still produces a row. Quantiles are interpolated linearly.
    ``sum_exprs`` maps output columns to additional expressions to sum in the same pass.
    """
    return aggregate(
        _cumulative_value_counts(df, keys, value, sum_exprs),
        keys,
        **_statistic_exprs(quantiles, sum_exprs),
    )


def describe_columns(
    df: DataFrame,
    columns: Mapping[str, str],
    label_column: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`describe` on several named expressions, identifying each result row in ``label_column``."""
    stack_args = ", ".join(
        f"{literal(name)}, double({sql})" for name, sql in columns.items()
    )
    unpivoted = df.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS ({label_column}, measured)"
    )
    return describe(unpivoted, [*keys, label_column], "measured")


def compute_box_plot_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the :func:`describe` statistics plus whiskers, the most extreme values within the IQR fences."""
    bound_columns = ("_below_q25", "_above_q25", "_below_q75", "_above_q75")
    bound_scans = dict(
        zip(
            bound_columns,
            map(group_first, _quantile_bound_exprs(0.25) + _quantile_bound_exprs(0.75)),
        )
    )
    with_quartiles = with_scans(
        materialize_for_reuse(_cumulative_value_counts(df, keys, value, {})),
        keys,
        ["value"],
        **bound_scans,
    )
    q25 = _interpolation_expr(0.25, *bound_columns[:2], "size")
    q75 = _interpolation_expr(0.75, *bound_columns[2:], "size")
    with_quartiles = project(with_quartiles, "*", _low=q25, _high=q75)
    max_whisker_length = f"({literal(WHISKER_IQR_MULTIPLIER)} * (_high - _low) + {literal(_WHISKER_TOLERANCE)})"
    return aggregate(
        with_quartiles,
        keys,
        **_statistic_exprs(QUARTILES, {}),
        whisker_lo=f"min(least(_low, IF(value >= _low - {max_whisker_length}, value, NULL)))",
        whisker_hi=f"max(greatest(_high, IF(value <= _high + {max_whisker_length}, value, NULL)))",
    )


def correlation_expr(a: str, b: str) -> str:
    """Return an aggregate expression for the Pearson correlation of two non-null columns; null if either is constant."""
    correlation = f"try_divide(covar_pop({a}, {b}), sqrt(covar_pop({a}, {a}) * covar_pop({b}, {b})))"
    return f"IF(min({a}) < max({a}) AND min({b}) < max({b}), {correlation}, NULL)"
