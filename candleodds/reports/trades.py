"""Trade performance reports per strategy: summaries, breakdowns, threshold sweeps and equity curves.

Functions take conformed trades. ``win`` selects a win definition from ``pricing.WIN_RULES``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from candleodds.functions import buckets, pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    array_of,
    first_by,
    literal,
    project,
)
from candleodds.operators.binning import (
    Bins,
    EdgeBins,
    EqualWidthBins,
    FixedWidthBins,
    inclusive_range,
)
from candleodds.operators.ordered import with_scans, running_count, running_sum
from candleodds.operators.trading import IS_OPEN
from candleodds.settings import FEE
from candleodds.sources.schemas import TRADE_ORDER
from candleodds.sources.scratch import materialize_for_reuse

STRATEGY_KEY = ("strategy_id",)
STRATEGY_SIDE_KEY = ("strategy_id", "side")
HAS_SIDE = "side IN ('YES', 'NO')"

# Default thresholds for the entry filters being evaluated: minimum edge and minimum probability.
MIN_EDGE = 0.02
MIN_PROBABILITY = 0.7

EDGE_THRESHOLDS = inclusive_range(0.0, 0.29, 0.01)
PROBABILITY_THRESHOLDS = inclusive_range(0.0, 0.90, 0.05)
PRICE_BINS = EdgeBins(inclusive_range(0.04, 0.99, 0.05))
EDGE_BINS = EdgeBins(inclusive_range(0.0, 0.15, 0.01))
TIME_BINS = EdgeBins(inclusive_range(15, 285, 15))
GRID_TIME_BINS = EdgeBins(inclusive_range(100, 280, 30))
GRID_EDGE_BINS = EdgeBins(inclusive_range(0.01, 0.15, 0.02))

RESULT_COUNTS = {
    "trades": "count(*)",
    "wins": "count_if(pnl > 0)",
    "stopped": "count_if(exit_reason = 'stop_loss')",
}


def _metric_exprs(win: str) -> dict[str, str]:
    total_pnl = "coalesce(sum(pnl), 0)"
    return {
        "trades": "count(*)",
        "wins": f"count_if({pricing.WIN_RULES[win]})",
        "win_rate": f"avg(int({pricing.WIN_RULES[win]}))",
        "total_pnl": total_pnl,
        "roi": pricing.roi(total_pnl, "count(*)"),
        "trades_with_pnl": "count(pnl)",
    } | {
        f"avg_{name}": f"avg({name})"
        for name in ("pnl", "edge", "yes_price", "predicted_prob")
    }


def summary(
    trades: DataFrame, by: Sequence[str] = STRATEGY_KEY, win: str = "pnl"
) -> DataFrame:
    """Compute counts, win rate, ROI, averages, trades per side and time range for each group."""
    return aggregate(
        trades,
        by,
        **_metric_exprs(win),
        markets="count(DISTINCT market_id)",
        yes_trades="count_if(side = 'YES')",
        no_trades="count_if(side = 'NO')",
        first_opened_at="min(opened_at)",
        last_opened_at="max(opened_at)",
    )


def side_breakdown(trades: DataFrame) -> DataFrame:
    """Summarize each strategy's trades by side (YES or NO), with an ALL row for the total."""
    scoped = add_columns(
        trades, scope=f"explode(IF({HAS_SIDE}, array(side, 'ALL'), array('ALL')))"
    )
    return summary(scoped, [*STRATEGY_KEY, "scope"], "side").selectExpr(
        *STRATEGY_KEY,
        "scope AS side",
        "trades",
        "trades / max(trades) OVER (PARTITION BY strategy_id) AS trade_share",
        "markets",
        "win_rate",
        "total_pnl",
        "roi",
        "avg_edge",
        "avg_predicted_prob",
    )


def with_overall_scope(trades: DataFrame, scope: str, keys: Sequence[str]) -> DataFrame:
    """Emit each trade twice: in ``scope`` with its own ``keys``, and in ``overall`` with every key set to ALL."""
    scoped = trades.selectExpr("*", f"explode(array('{scope}', 'overall')) AS scope")
    return add_columns(
        scoped, **{key: f"IF(scope = 'overall', 'ALL', {key})" for key in keys}
    )


def overall_summary(closed: DataFrame) -> DataFrame:
    """Compute trade, win and stop-loss counts, P&L and ROI per strategy and overall. Supports streaming input."""
    scoped = with_overall_scope(closed, "strategy", STRATEGY_KEY)
    totals = aggregate(
        scoped, ["scope", *STRATEGY_KEY], **RESULT_COUNTS, total_pnl="sum(pnl)"
    )
    return add_columns(totals, roi=pricing.roi())


def settlement_summary(closed: DataFrame) -> DataFrame:
    """Compute the ``overall_summary`` metrics per (market, strategy) and overall, with each market's outcome."""
    keys = ("market_id", "strategy_id")
    totals = aggregate(
        with_overall_scope(closed, "market", keys),
        ["scope", *keys],
        resolved_yes=first_by("IF(scope = 'market', resolved_yes, NULL)", TRADE_ORDER),
        **RESULT_COUNTS,
        total_pnl=pricing.round_float_noise("sum(pnl)"),
    )
    return add_columns(totals, roi=pricing.roi())


def summarize_open_positions(trades: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Summarize open trades per strategy and market, flagging those with an outcome available for settlement."""
    positions = aggregate(
        trades.filter(IS_OPEN),
        ["strategy_id", "market_id"],
        open_trades="count(*)",
        trade_ids="sort_array(collect_list(struct(opened_at, trade_id))).trade_id",
        total_stake="coalesce(sum(stake), 0)",
        first_opened_at="min(opened_at)",
    )
    return project(
        positions.join(outcomes, "market_id", "left"),
        *positions.columns,
        signal_waiting="resolved_yes IS NOT NULL",
    )


def breakdown(
    trades: DataFrame,
    value: str,
    bins: Bins,
    by: Sequence[str] = STRATEGY_KEY,
    win: str = "pnl",
) -> DataFrame:
    """Compute counts, win rate, P&L and averages per group and non-empty bin of ``value``."""
    return aggregate(
        bins.assign(trades, value),
        [*by, "bin", "bin_lo", "bin_hi"],
        **_metric_exprs(win),
    )


def calibration(
    trades: DataFrame,
    bins: Bins = PRICE_BINS,
    by: Sequence[str] = STRATEGY_KEY,
    win: str = "yes",
) -> DataFrame:
    """Compare predicted probability with actual outcomes. Unresolved trades are excluded, not counted as losses."""
    return breakdown(
        trades.filter("resolved_yes IS NOT NULL"), "predicted_prob", bins, by, win
    )


def pnl_by_edge(trades: DataFrame, bins: int = 15) -> DataFrame:
    """Compute metrics per side over equal-width edge bins, fitted separately for each strategy and side."""
    return breakdown(
        trades.filter(HAS_SIDE),
        "edge",
        EqualWidthBins(bins, STRATEGY_SIDE_KEY),
        STRATEGY_SIDE_KEY,
        "side",
    )


def pnl_by_move(trades: DataFrame, bins: int = 20) -> DataFrame:
    """Compute metrics per side over equal-width bins of the price change at entry, fitted per strategy."""
    strategy_bins = EqualWidthBins(bins, STRATEGY_KEY)
    return breakdown(
        trades, "pct_change_binance", strategy_bins, STRATEGY_SIDE_KEY, "side"
    ).filter(HAS_SIDE)


def edge_realisation(trades: DataFrame, bins: int = 12) -> DataFrame:
    """Compare mean predicted edge with mean realised P&L per strategy and edge bin."""
    return (
        breakdown(trades, "edge", EqualWidthBins(bins, STRATEGY_KEY))
        .filter("trades_with_pnl > 0")
        .selectExpr(
            *STRATEGY_KEY,
            "bin",
            "bin_lo",
            "bin_hi",
            "trades_with_pnl AS trades",
            "avg_edge",
            "avg_pnl",
        )
    )


def win_rate_grid(
    trades: DataFrame,
    time_bins: Bins = FixedWidthBins(30),
    edge_bins: Bins = EqualWidthBins(8, STRATEGY_KEY),
) -> DataFrame:
    """Compute the win rate of the traded side for each non-empty (time remaining, edge) cell."""
    binned = time_bins.assign(
        edge_bins.assign(trades, "edge", "edge_bin"), "time_remaining", "time"
    )
    group_keys = (*STRATEGY_KEY, "time_lo", "edge_bin", "edge_bin_lo", "edge_bin_hi")
    return aggregate(
        binned,
        group_keys,
        trades="count(*)",
        win_rate=_metric_exprs("side")["win_rate"],
    )


def edge_time_grid(
    trades: DataFrame,
    time_bins: Bins = GRID_TIME_BINS,
    edge_bins: EdgeBins = GRID_EDGE_BINS,
) -> DataFrame:
    """Pivot mean P&L into one row per time-remaining bin and one column per edge bin, named by its lower bound."""
    binned = time_bins.assign(
        edge_bins.assign(trades, "edge", "edge_bin"), "time_remaining", "time"
    )
    pivot_exprs = {
        f"edge_{round(100 * lower_bound):02d}": f"avg(IF(edge_bin = {bin_index}, pnl, NULL))"
        for bin_index, lower_bound in enumerate(edge_bins.edges[:-1])
    }
    return aggregate(
        binned, [*STRATEGY_KEY, "time_lo"], trades="count(*)", **pivot_exprs
    )


def sweep_thresholds(
    trades: DataFrame, value: str, thresholds: Sequence[float], predicate: str = "true"
) -> DataFrame:
    """Compute metrics for trades that match ``predicate`` and have ``value`` at or above each ascending threshold.

    Trades are pre-aggregated by the number of thresholds they meet, so only the aggregates are exploded.
    """
    thresholds_met = buckets.bin_index(
        value, [literal(threshold) for threshold in thresholds], "left"
    )
    totals = aggregate(
        add_columns(
            trades,
            cleared=f"IF({predicate} AND {value} IS NOT NULL, {thresholds_met}, 0)",
        ),
        [*STRATEGY_KEY, "cleared"],
        trades="count(*)",
        yes="count_if(resolved_yes)",
        total_pnl="coalesce(sum(pnl), 0)",
    )
    threshold_totals = aggregate(
        totals.selectExpr(
            "*", f"posexplode({array_of(thresholds)}) AS (step, threshold)"
        ),
        [*STRATEGY_KEY, "step", "threshold"],
        **{
            name: f"sum(IF(cleared > step, {name}, 0))"
            for name in ("trades", "yes", "total_pnl")
        },
    )
    return project(
        threshold_totals,
        *STRATEGY_KEY,
        "step",
        "threshold",
        "trades",
        yes_rate="try_divide(yes, trades)",
        total_pnl="total_pnl",
        roi=pricing.roi(),
    )


def edge_sweep(
    trades: DataFrame, thresholds: Sequence[float] = EDGE_THRESHOLDS, best: int = 5
) -> DataFrame:
    """Sweep the minimum edge and rank each strategy's top ``best`` thresholds by total P&L."""
    rank_expr = "row_number() OVER (PARTITION BY strategy_id ORDER BY round(total_pnl, 6) DESC, step)"
    ranked = add_columns(
        sweep_thresholds(trades, "edge", thresholds), best_rank=rank_expr
    )
    return add_columns(ranked, best_rank=f"IF(best_rank <= {best}, best_rank, NULL)")


def probability_sweep(
    trades: DataFrame,
    thresholds: Sequence[float] = PROBABILITY_THRESHOLDS,
    min_edge: float = MIN_EDGE,
) -> DataFrame:
    """Sweep the minimum predicted probability, with the minimum edge held fixed."""
    return sweep_thresholds(
        trades, "predicted_prob", thresholds, f"edge >= {literal(min_edge)}"
    )


def probability_split(
    trades: DataFrame, floor: float = MIN_PROBABILITY, min_edge: float = MIN_EDGE
) -> DataFrame:
    """Compute metrics for all trades, those meeting ``min_edge``, and the latter split at probability ``floor``."""
    edge_filter = f"edge >= {literal(min_edge)}"
    segments = {
        "all": "true",
        "any_prob": edge_filter,
        "low_prob": f"{edge_filter} AND predicted_prob < {literal(floor)}",
        "high_prob": f"{edge_filter} AND predicted_prob >= {literal(floor)}",
    }
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in segments.items()
    )
    segment_filter = "FILTER (WHERE belongs)"
    total_pnl = f"coalesce(sum(pnl) {segment_filter}, 0)"
    return aggregate(
        trades.selectExpr(
            "*", f"stack({len(segments)}, {stack_args}) AS (segment, belongs)"
        ),
        [*STRATEGY_KEY, "segment"],
        trades="count_if(belongs)",
        yes_rate=f"avg(int(resolved_yes)) {segment_filter}",
        total_pnl=total_pnl,
        roi=pricing.roi(total_pnl, "count_if(belongs)"),
        avg_edge=f"avg(edge) {segment_filter}",
        avg_predicted_prob=f"avg(predicted_prob) {segment_filter}",
    )


def breakeven_audit(
    trades: DataFrame,
    floor: float = MIN_PROBABILITY,
    min_edge: float = MIN_EDGE,
    fee: float = FEE,
) -> DataFrame:
    """Count trades that pass both entry filters, and those among them that do not exceed breakeven after fees."""
    passes_filters = (
        f"edge >= {literal(min_edge)} AND predicted_prob >= {literal(floor)}"
    )
    above_breakeven = f"coalesce(predicted_prob > {pricing.breakeven_probability('yes_price', fee)}, false)"
    return aggregate(
        trades,
        STRATEGY_KEY,
        trades="count(*)",
        pass_gates=f"count_if({passes_filters})",
        pass_share=f"count_if({passes_filters}) / count(*)",
        fail_breakeven=f"count_if({passes_filters} AND NOT {above_breakeven})",
    )


def no_side_opportunities(
    scored: DataFrame,
    floor: float = MIN_PROBABILITY,
    min_edge: float = MIN_EDGE,
    fee: float = FEE,
) -> DataFrame:
    """Simulate buying NO wherever it passes both entry filters. Accepts trades or scored ticks with outcomes."""
    is_candidate = f"1 - predicted_prob - no_price >= {literal(min_edge)} AND 1 - predicted_prob >= {literal(floor)}"
    pnl = pricing.settled_pnl("NOT resolved_yes", "no_price", fee=fee)
    return aggregate(
        scored,
        STRATEGY_KEY,
        candidates=f"count_if({is_candidate})",
        win_rate=f"avg(int(NOT resolved_yes)) FILTER (WHERE {is_candidate})",
        total_pnl=f"coalesce(sum({pnl}) FILTER (WHERE {is_candidate}), 0)",
    )


def cumulative_pnl(closed: DataFrame, by: Sequence[str] = STRATEGY_KEY) -> DataFrame:
    """Compute each group's equity curve: running P&L after each trade, overall and per side."""
    running_totals = with_scans(
        closed.selectExpr("trade_id", *by, "side", "opened_at", "pnl"),
        by,
        TRADE_ORDER,
        trades=running_count(),
        running_pnl=running_sum("pnl"),
    )
    return project(
        with_scans(
            materialize_for_reuse(running_totals),
            [*by, "side"],
            TRADE_ORDER,
            side_running_pnl=running_sum("pnl"),
        ),
        "trade_id",
        *by,
        "side",
        "opened_at",
        trade_index="trades - 1",
        pnl="pnl",
        running_pnl=pricing.round_float_noise("running_pnl"),
        side_running_pnl=pricing.round_float_noise("side_running_pnl"),
    )


def filter_since_first_trade(trades: DataFrame, strategy_id: str) -> DataFrame:
    """Return trades opened at or after the given strategy's first trade, or all trades if it has none."""
    start = aggregate(
        trades.filter(f"strategy_id = {literal(strategy_id)}"),
        [],
        start="min(opened_at)",
    ).scalar()
    return trades.filter(col("opened_at") >= coalesce(start, "opened_at"))
