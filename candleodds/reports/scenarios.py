"""What-if analysis of the trade ledger using filter scenarios."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candleodds.functions import pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    all_of,
    union_by_name,
    literal,
    project,
)
from candleodds.operators.binning import AnchoredBins, Bins
from candleodds.operators.distributions import describe
from candleodds.operators.skew import salted_join
from candleodds.reports.candles import (
    candle_curve,
    aggregate_candle_results,
    candle_summary,
)
from candleodds.reports.trades import breakdown
from candleodds.sources.schemas import FILTER_SCENARIOS

SCENARIO_STRATEGY_KEY = ("scenario_id", "strategy_id")

# Bins anchored at each scenario's lower bound and extended to cover all its trades.
SCENARIO_EDGE_BINS = AnchoredBins(0.01, "min_edge", default=0.0)
SCENARIO_PRICE_BINS = AnchoredBins(0.05, "min_price", default=0.04)

# Maps each dimension to its bins and the default upper bound for scenarios that set none.
_BIN_RANGES = {"edge": (SCENARIO_EDGE_BINS, 0.20), "price": (SCENARIO_PRICE_BINS, 0.97)}

_FILTER_COLUMNS = {
    "edge": "edge",
    "time": "time_remaining",
    "price": "yes_price",
    "move": "pct_change_binance",
}

# Grid cell widths for the range join of trades to scenarios. Each axis has ten cells; the outer two are unbounded.
_CELL_WIDTHS = {"edge": 0.02, "price": 0.1}

# Maximum number of scenarios for a broadcast join. Each scenario expands to at most 100 cells.
MAX_BROADCAST_SCENARIOS = 1_000


def _filter_predicate(setting_exprs: Mapping[str, str]) -> str:
    """Build the SQL filter predicate. Null settings are ignored; null values fail all checks except ``nonzero_move``."""
    templates = {
        "side": "side = {}",
        "nonzero_move": "NOT ({} AND pct_change_binance <=> 0)",
    }
    for name, column in _FILTER_COLUMNS.items():
        templates |= {
            f"min_{name}": column + " >= {}",
            f"max_{name}": column + " <= {}",
        }
    return all_of(
        f"{setting_exprs[name]} IS NULL OR {template.format(setting_exprs[name])}"
        for name, template in templates.items()
    )


def filter_trades(trades: DataFrame, **settings: str | float | bool) -> DataFrame:
    """Filter trades using settings named after scenario columns, such as ``min_edge=0.05``."""
    if unknown_keys := settings.keys() - FILTER_SCENARIOS.keys():
        raise TypeError(f"Unknown filter settings: {sorted(unknown_keys)}")
    setting_exprs = {
        name: f"CAST({literal(settings.get(name))} AS {sql_type})"
        for name, sql_type in FILTER_SCENARIOS.items()
    }
    return trades.filter(_filter_predicate(setting_exprs))


def _cell_index_expr(axis: str, value_expr: str) -> str:
    """Build the SQL expression for a value's grid cell index along ``axis``. Null maps to the first cell."""
    return f"int(least(greatest({value_expr} / {literal(_CELL_WIDTHS[axis])}, 0), 9))"


def join_matching_scenarios(
    trades: DataFrame, scenarios: DataFrame, *setting_cols: str
) -> DataFrame:
    """Join each trade to every scenario it matches, adding ``scenario_id`` and ``setting_cols``.

    This is a binned range join: each scenario is exploded into the edge and price cells that its bounds
    overlap, so a trade is only checked against the scenarios in its own cell.
    """
    scenario_cells = project(scenarios, _scenario="struct(*)")
    for axis in _CELL_WIDTHS:
        first_cell = _cell_index_expr(axis, f"_scenario.min_{axis}")
        last_cell = _cell_index_expr(axis, f"nvl(_scenario.max_{axis}, double('inf'))")
        scenario_cells = add_columns(
            scenario_cells,
            **{
                f"_{axis}": f"explode(sequence({first_cell}, greatest({first_cell}, {last_cell})))"
            },
        )
    join_keys = {
        f"_{axis}": _cell_index_expr(axis, _FILTER_COLUMNS[axis])
        for axis in _CELL_WIDTHS
    }
    keyed_trades = add_columns(trades, **join_keys)
    if scenarios.count() <= MAX_BROADCAST_SCENARIOS:
        candidates = keyed_trades.join(broadcast(scenario_cells), list(join_keys))
    else:
        candidates = salted_join(
            keyed_trades, scenario_cells.hint("merge"), list(join_keys), "trade_id"
        )
    matched_trades = candidates.filter(
        _filter_predicate({name: f"_scenario.{name}" for name in FILTER_SCENARIOS})
    )
    return matched_trades.select(
        *trades.columns,
        *(f"_scenario.{name}" for name in ("scenario_id", *setting_cols)),
    )


def scenario_curves(closed_trades: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute per-candle results and running P&L for each scenario and strategy."""
    candles = aggregate_candle_results(
        join_matching_scenarios(closed_trades, scenarios), SCENARIO_STRATEGY_KEY
    )
    return candle_curve(candles, SCENARIO_STRATEGY_KEY)


def scenario_breakdown(
    closed_trades: DataFrame, scenarios: DataFrame, value_expr: str, bins: Bins
) -> DataFrame:
    """Aggregate results by scenario, strategy and non-empty bin of ``value_expr``.

    ``bins`` may refer to the scenario's ``min_edge`` and ``min_price``.
    """
    return breakdown(
        join_matching_scenarios(closed_trades, scenarios, "min_edge", "min_price"),
        value_expr,
        bins,
        SCENARIO_STRATEGY_KEY,
    )


def compute_range_breakdown(
    closed_trades: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Aggregate trade count and P&L by scenario, strategy, ``dimension`` and bin within the scenario's range.

    The last bin ends less than half a bin width above the upper bound. Unlike in
    :func:`scenario_breakdown`, out-of-range trades are excluded from that dimension.
    """

    def bin_trades(
        dimension: str, bins: AnchoredBins, default_upper_bound: float
    ) -> DataFrame:
        matched_trades = join_matching_scenarios(
            closed_trades, scenarios, f"min_{dimension}", f"max_{dimension}"
        )
        cutoff_expr = f"IF(abs(max_{dimension}) < double('inf'), max_{dimension}, {literal(default_upper_bound)}) + {literal(bins.width / 2)}"
        in_range_trades = bins.assign(
            matched_trades, _FILTER_COLUMNS[dimension]
        ).filter(f"bin >= 0 AND bin_hi < round({cutoff_expr}, 9)")
        return project(
            in_range_trades,
            *SCENARIO_STRATEGY_KEY,
            f"'{dimension}' AS dimension",
            "bin",
            "bin_lo",
            "bin_hi",
            "pnl",
        )

    binned_trades = union_by_name(
        *(
            bin_trades(dimension, *bin_range)
            for dimension, bin_range in _BIN_RANGES.items()
        )
    )
    return aggregate(
        binned_trades,
        binned_trades.columns[:-1],
        trades="count(*)",
        total_pnl=pricing.round_float_noise("sum(pnl)"),
    )


def scenario_report(closed_trades: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Summarize results for every scenario and strategy, including pairs with no matching trades."""
    strategies = aggregate(
        closed_trades, [], strategies="collect_set(struct(strategy_id))"
    ).scalar()
    all_pairs = scenarios.select(
        "scenario_id", strategies.alias("strategies")
    ).selectExpr("*", "inline(strategies)")
    zero_totals = project(
        all_pairs, *SCENARIO_STRATEGY_KEY, trades="0L", wins="0L", pnl="0D"
    )
    candles = union_by_name(
        aggregate_candle_results(
            join_matching_scenarios(closed_trades, scenarios), SCENARIO_STRATEGY_KEY
        ),
        zero_totals,
    )
    return candle_summary(candles, SCENARIO_STRATEGY_KEY).selectExpr(
        *SCENARIO_STRATEGY_KEY,
        "trades",
        "candles",
        "win_rate",
        "total_pnl",
        "roi",
        "mean_candle_pnl",
        "median_candle_pnl",
    )


def compute_percentile_range(
    trades: DataFrame, value_expr: str = "pct_change_binance"
) -> DataFrame:
    """Compute default filter bounds from the 1st and 99th percentiles, rounded outwards to three decimal places."""
    return project(
        describe(trades, [], value_expr, {"p01": 0.01, "p99": 0.99}),
        "n",
        "p01",
        "p99",
        range_lo="floor(p01 * 1000) / 1000",
        range_hi="ceil(p99 * 1000) / 1000",
    )
